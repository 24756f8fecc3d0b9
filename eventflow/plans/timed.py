"""Jobs over ``timed_lines``: socket-style lines ``<epoch ms> <word> <word> ...``.

Lines arrive in ``line_seq`` order with a processing time ``arrival_ts``.  The
first token is the event time; a line whose first token is not a whole decimal
number cannot be processed and goes to the dead-letter output.  Watermarks are
computed exactly over arrival order with the distributed prefix scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import split_dropping_trailing, whole_number
from eventflow.operators.ordering import BUCKET_COL, Scan, scan, with_order_buckets
from eventflow.operators.watermark import (
    TOO_LATE,
    is_late,
    lateness_status,
    window_firings,
    window_start,
    with_bounded_watermark,
    with_punctuated_watermark,
)
from eventflow.operators.words import tokenize
from eventflow.sources.tables import read_table

# Parsed timed lines: tokens, the event time of lines whose first token is a
# whole number, and the word list after it.
PARSED_TIMED_SQL = """
WITH split_lines AS (
  SELECT line_seq, arrival_ts, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM timed_lines)
SELECT line_seq, arrival_ts, line, toks,
       CASE WHEN regexp_full_match(toks[1], '[0-9]+') THEN TRY_CAST(toks[1] AS BIGINT) END AS t
FROM split_lines
"""


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Add ``toks`` (the split line) and ``t`` (event time, null when unparsable)."""
    toks = split_dropping_trailing(F.col("line"), " ")
    return (lines.withColumn("toks", toks)
            .withColumn("t", whole_number(F.get(F.col("toks"), 0))))


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_lines(read_table(spark, base_dir, "timed_lines"))


# ---------------------------------------------------------------- parse / dead letter
PARSE_TIMED_LINES_SQL = f"""
SELECT line_seq, t AS ts_ms, toks[2:] AS words FROM ({PARSED_TIMED_SQL}) WHERE t IS NOT NULL
"""


def parse_timed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows ``line_seq, ts_ms, words`` for every line whose event time parses."""
    p = _parsed(spark, base_dir).where(F.col("t").isNotNull())
    return p.select("line_seq", F.col("t").alias("ts_ms"),
                    F.slice("toks", 2, F.greatest(F.size("toks") - 1, F.lit(0))).alias("words"))


DEAD_LETTER_TIMED_LINES_SQL = f"""
SELECT line_seq, arrival_ts, line FROM ({PARSED_TIMED_SQL}) WHERE t IS NULL
"""


def dead_letter_timed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose event time is missing or not a whole number, unchanged.

    Together with :func:`parse_timed_lines` they cover the input exactly once;
    the job keeps running instead of failing on them.
    """
    p = _parsed(spark, base_dir).where(F.col("t").isNull())
    return p.select("line_seq", "arrival_ts", "line")


# ---------------------------------------------------------------- event-time word windows
def _window_word_sql(wm_expr: str) -> str:
    return f"""
WITH p AS (SELECT * FROM ({PARSED_TIMED_SQL}) WHERE t IS NOT NULL),
w AS (SELECT *, {wm_expr} AS wm, (t // 10000) * 10000 AS ws FROM p),
kept AS (SELECT * FROM w WHERE wm IS NULL OR wm < ws + 9999),
words AS (SELECT ws, unnest(toks[2:]) AS word FROM kept)
SELECT CAST(ws AS BIGINT) AS window_start_ms, CAST(ws + 10000 AS BIGINT) AS window_end_ms,
       word, count(*) AS cnt
FROM words GROUP BY ws, word
"""


EVENT_TIME_WORD_WINDOW_SQL = _window_word_sql(
    "max(t) OVER (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1")
BOUNDED_WATERMARK_WORD_WINDOW_SQL = _window_word_sql(
    "max(t) OVER (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000")
PUNCTUATED_WATERMARK_WORD_WINDOW_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_TIMED_SQL}) WHERE t IS NOT NULL),
m AS (SELECT *, max(t) OVER (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                AS max_so_far,
             coalesce(toks[2] = '001', false) AS marker FROM p),
w AS (SELECT *, max(CASE WHEN marker THEN max_so_far END)
                  OVER (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000
                AS wm,
             (t // 10000) * 10000 AS ws FROM m),
kept AS (SELECT * FROM w WHERE wm IS NULL OR wm < ws + 9999),
words AS (SELECT ws, unnest(toks[2:]) AS word FROM kept)
SELECT CAST(ws AS BIGINT) AS window_start_ms, CAST(ws + 10000 AS BIGINT) AS window_end_ms,
       word, count(*) AS cnt
FROM words GROUP BY ws, word
"""


def _count_kept_words(with_wm: DataFrame, size_ms: int) -> DataFrame:
    staged = with_wm.withColumn("ws", window_start(F.col("t"), size_ms))
    kept = staged.where(~is_late(F.col("wm_before"), F.col("ws"), size_ms))
    words = tokenize(kept, keep=["ws"], token_col="word", skip_first=True, line_col="line")
    return (words.groupBy("ws", "word").agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("ws").alias("window_start_ms"),
                    (F.col("ws") + size_ms).alias("window_end_ms"), "word", "cnt"))


def event_time_word_window(spark: SparkSession, base_dir: str, size_ms: int = 10_000
                           ) -> DataFrame:
    """Word count per event-time window under an ascending-timestamp watermark.

    Columns ``window_start_ms, window_end_ms, word, cnt``.  The watermark is the
    largest event time seen so far minus 1 ms; words of a line arriving after its
    window closed are dropped, and end of input closes every window.
    """
    p = _parsed(spark, base_dir).where(F.col("t").isNotNull())
    return _count_kept_words(with_bounded_watermark(p, "line_seq", "t", 1), size_ms)


def bounded_watermark_word_window(spark: SparkSession, base_dir: str, size_ms: int = 10_000,
                                  delay_ms: int = 3_000) -> DataFrame:
    """Word count per event-time window with a watermark ``delay_ms`` behind the maximum."""
    p = _parsed(spark, base_dir).where(F.col("t").isNotNull())
    return _count_kept_words(with_bounded_watermark(p, "line_seq", "t", delay_ms), size_ms)


def punctuated_watermark_word_window(spark: SparkSession, base_dir: str,
                                     size_ms: int = 10_000, delay_ms: int = 3_000,
                                     marker: str = "001") -> DataFrame:
    """Word count per event-time window; the watermark moves only on marker lines.

    A marker line has ``marker`` as its second token; it is still counted as a
    word.  After it the watermark becomes the largest event time so far minus
    ``delay_ms``.
    """
    p = _parsed(spark, base_dir).where(F.col("t").isNotNull())
    is_marker = F.coalesce(F.get(F.col("toks"), 1) == F.lit(marker), F.lit(False))
    with_wm = with_punctuated_watermark(p, "line_seq", "t", is_marker, delay_ms)
    return _count_kept_words(with_wm, size_ms)


# ---------------------------------------------------------------- allowed lateness
_LATENESS_CLASSES_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_TIMED_SQL}) WHERE t IS NOT NULL AND len(toks) >= 2),
w AS (SELECT line_seq, t, toks[2] AS label, (t // 5000) * 5000 AS ws,
             max(t) OVER (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - 2000 AS wm
      FROM p)
SELECT *, CASE WHEN wm IS NULL OR wm < ws + 4999 THEN 'on_time'
               WHEN wm < ws + 4999 + 3000 THEN 'late_accepted'
               ELSE 'too_late' END AS status
FROM w
"""

ALLOWED_LATENESS_FIRINGS_SQL = f"""
WITH c AS ({_LATENESS_CLASSES_SQL}),
n_on AS (SELECT ws, count(*) AS n FROM c WHERE status = 'on_time' GROUP BY ws),
late AS (SELECT c.ws, c.line_seq,
                row_number() OVER (PARTITION BY c.ws ORDER BY c.line_seq)
                  + CASE WHEN n_on.n > 0 THEN 1 ELSE 0 END AS firing
         FROM c LEFT JOIN n_on ON c.ws = n_on.ws WHERE c.status = 'late_accepted'),
firings AS (SELECT ws, 1 AS firing, NULL::BIGINT AS fire_seq FROM n_on
            UNION ALL SELECT ws, firing, line_seq FROM late)
SELECT CAST(m.ws AS BIGINT) AS window_start_ms, CAST(m.ws + 5000 AS BIGINT) AS window_end_ms,
       CAST(f.firing AS INTEGER) AS firing, m.line_seq, m.t AS t_ms, m.label
FROM c m JOIN firings f ON m.ws = f.ws
WHERE m.status = 'on_time'
   OR (m.status = 'late_accepted' AND f.fire_seq IS NOT NULL AND m.line_seq <= f.fire_seq)
"""

LATE_ROW_SIDE_OUTPUT_SQL = f"""
SELECT line_seq, t AS t_ms, label, CAST(ws AS BIGINT) AS window_start_ms
FROM ({_LATENESS_CLASSES_SQL}) WHERE status = 'too_late'
"""


def _lateness_classes(spark: SparkSession, base_dir: str, size_ms: int, delay_ms: int,
                      lateness_ms: int) -> DataFrame:
    p = (_parsed(spark, base_dir)
         .where(F.col("t").isNotNull() & (F.size("toks") >= 2))
         .select("line_seq", "t", F.get(F.col("toks"), 1).alias("label")))
    with_wm = with_bounded_watermark(p, "line_seq", "t", delay_ms)
    ws = window_start(F.col("t"), size_ms)
    return (with_wm.withColumn("ws", ws)
            .withColumn("status", lateness_status(F.col("wm_before"), F.col("ws"), size_ms,
                                                  lateness_ms)))


def allowed_lateness_firings(spark: SparkSession, base_dir: str, size_ms: int = 5_000,
                             delay_ms: int = 2_000, lateness_ms: int = 3_000) -> DataFrame:
    """Every firing of unkeyed event-time windows with allowed lateness, with all member lines.

    Columns ``window_start_ms, window_end_ms, firing, line_seq, t_ms, label``.
    A window fires once its watermark passes, then again for each late line it
    still accepts; too-late lines go to :func:`late_row_side_output` instead.
    """
    classes = _lateness_classes(spark, base_dir, size_ms, delay_ms, lateness_ms)
    fired = window_firings(classes, "ws", "line_seq", "status", ["line_seq", "t", "label"])
    return fired.select(F.col("ws").alias("window_start_ms"),
                        (F.col("ws") + size_ms).alias("window_end_ms"), "firing", "line_seq",
                        F.col("t").alias("t_ms"), "label")


def late_row_side_output(spark: SparkSession, base_dir: str, size_ms: int = 5_000,
                         delay_ms: int = 2_000, lateness_ms: int = 3_000) -> DataFrame:
    """Lines too late even for the allowed lateness: ``line_seq, t_ms, label, window_start_ms``."""
    classes = _lateness_classes(spark, base_dir, size_ms, delay_ms, lateness_ms)
    return (classes.where(F.col("status") == TOO_LATE)
            .select("line_seq", F.col("t").alias("t_ms"), "label",
                    F.col("ws").alias("window_start_ms")))


# ---------------------------------------------------------------- processing time
PROCESSING_TIME_WORD_WINDOW_SQL = f"""
WITH p AS (SELECT (epoch_us(arrival_ts) // 1000) AS pt, toks FROM ({PARSED_TIMED_SQL})),
words AS (SELECT (pt // 10000) * 10000 AS ws, unnest(toks[2:]) AS word FROM p)
SELECT CAST(ws AS BIGINT) AS window_start_ms, CAST(ws + 10000 AS BIGINT) AS window_end_ms,
       word, count(*) AS cnt
FROM words GROUP BY ws, word
"""


def processing_time_word_window(spark: SparkSession, base_dir: str, size_ms: int = 10_000
                                ) -> DataFrame:
    """Word count per processing-time window of ``arrival_ts``: ``window_start_ms, window_end_ms, word, cnt``.

    The first token of a line, whatever it holds, is its event time and not a
    word.  No line is late under processing time.
    """
    lines = read_table(spark, base_dir, "timed_lines")
    staged = lines.withColumn("ws", window_start(F.unix_millis("arrival_ts"), size_ms))
    words = tokenize(staged, keep=["ws"], token_col="word", skip_first=True)
    return (words.groupBy("ws", "word").agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("ws").alias("window_start_ms"),
                    (F.col("ws") + size_ms).alias("window_end_ms"), "word", "cnt"))


# ---------------------------------------------------------------- sessions
SESSION_ALL_LINES_SQL = """
WITH p AS (SELECT line_seq, line, (epoch_us(arrival_ts) // 1000) AS pt FROM timed_lines),
g AS (SELECT *, CASE WHEN lag(pt) OVER (ORDER BY line_seq) IS NULL
                       OR abs(pt - lag(pt) OVER (ORDER BY line_seq)) > 10000
                     THEN 1 ELSE 0 END AS is_start FROM p),
s AS (SELECT *, sum(is_start) OVER (ORDER BY line_seq) AS sid FROM g)
SELECT line_seq,
       first_value(pt) OVER (PARTITION BY sid ORDER BY line_seq) AS session_start_ms,
       last_value(pt) OVER (PARTITION BY sid ORDER BY line_seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) + 10000
         AS session_end_ms,
       line
FROM s
"""


def sessionize_in_order(df: DataFrame, seq_col: str, t_col: str, gap_ms: int,
                        keys=(), buckets: int | None = None) -> DataFrame:
    """Sessions over consecutive rows in ``seq_col`` order that are at most ``gap_ms`` apart.

    Adds ``session_start_ms`` (time of the session's first row) and
    ``session_end_ms`` (time of its last row plus the gap).  Both come from
    forward and reverse prefix scans, so a session spanning the whole input is
    still computed by many tasks.
    """
    staged = with_order_buckets(df, seq_col, buckets)
    t = F.col(t_col)
    neighbours = scan(staged, [seq_col], [
        Scan("_prev_t", "nearest", t, inclusive=False),
        Scan("_next_t", "nearest", t, inclusive=False, reverse=True),
    ], partition_by=keys, bucketed=True)
    starts = F.col("_prev_t").isNull() | (F.abs(t - F.col("_prev_t")) > gap_ms)
    ends = F.col("_next_t").isNull() | (F.abs(F.col("_next_t") - t) > gap_ms)
    bounds = scan(neighbours, [seq_col], [
        Scan("session_start_ms", "nearest", F.when(starts, t)),
        Scan("_last_t", "nearest", F.when(ends, t), reverse=True),
    ], partition_by=keys, bucketed=True)
    return (bounds.withColumn("session_end_ms", F.col("_last_t") + gap_ms)
            .drop("_prev_t", "_next_t", "_last_t", BUCKET_COL))


def session_all_lines(spark: SparkSession, base_dir: str, gap_ms: int = 10_000) -> DataFrame:
    """Unkeyed processing-time sessions closed by ``gap_ms`` of silence, with every member line.

    Columns ``line_seq, session_start_ms, session_end_ms, line``.
    """
    lines = read_table(spark, base_dir, "timed_lines").select(
        "line_seq", "line", F.unix_millis("arrival_ts").alias("pt"))
    sessions = sessionize_in_order(lines, "line_seq", "pt", gap_ms)
    return sessions.select("line_seq", "session_start_ms", "session_end_ms", "line")
