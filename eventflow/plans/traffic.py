"""Traffic-camera jobs over ``car_passes`` (and the raw ``camera_log`` export).

A pass is one vehicle seen by one checkpoint camera.  ``pass_seq`` gives arrival
order, ``event_time`` is the camera's ``yyyy-MM-dd HH:mm:ss`` UTC text (rows in
any other form carry no usable event time), and ``arrival_ts`` is processing
time.  Per-vehicle running results use the distributed ordered scan, so frequent
plates (buses, unread plates) are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import (
    WHOLE_NUMBER_PATTERN,
    exact_time_ms,
    split_dropping_trailing,
    strict_long,
)
from eventflow.operators.lookups import (
    DEFAULT_CITY,
    last_value_per_key,
    lookup,
    lookup_as_of,
    parse_key_value_lines,
    validity_intervals,
)
from eventflow.operators.ordering import Scan, default_buckets, gap_sessions, running_lists, scan
from eventflow.operators.watermark import TOO_LATE, lateness_status, with_bounded_watermark
from eventflow.operators.windows import merge_panes, rank_in_windows, tumbling_start
from eventflow.sources.tables import read_table

UNREAD_PLATE = "00000000"
SPEEDING_KMH = 120
# Passes that one task sorts into trips.
PASSES_PER_TASK = 250_000

# Shared oracle fragments: passes with a parsed event time, and the first city file.
TIMED_PASSES_SQL = """
SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN epoch_ms(TRY_STRPTIME(event_time, '%Y-%m-%d %H:%M:%S')) END AS t
FROM car_passes
"""

# Split of a city line: one trailing carriage return removed, then split at spaces
# with trailing empty fields dropped.
_CITY_FIELDS_SQL = """
CASE WHEN regexp_replace(line, '\\r$', '') = '' THEN ['']
     WHEN rtrim(regexp_replace(line, '\\r$', ''), ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(regexp_replace(line, '\\r$', ''), ' '), ' ') END
"""

FIRST_CITY_FILE_SQL = f"""
WITH f AS (
  SELECT line_no, {_CITY_FIELDS_SQL} AS raw
  FROM city_files WHERE loaded_ts = (SELECT min(loaded_ts) FROM city_files))
SELECT raw[1] AS city_id, arg_max(raw[2], line_no) AS city FROM f WHERE len(raw) >= 2
GROUP BY raw[1]
"""


def passes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw pass records."""
    return read_table(spark, base_dir, "car_passes")


def timed_passes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passes whose event time has the exact camera form, with epoch ms ``t``."""
    p = passes(spark, base_dir).withColumn("t", exact_time_ms(F.col("event_time")))
    return p.where(F.col("t").isNotNull())


def city_names(files: DataFrame) -> DataFrame:
    """``city_id, city`` from one version of the city file; a repeated id keeps its last line."""
    parsed = parse_key_value_lines(files)
    return last_value_per_key(parsed, "city_id", "city", F.col("line_no"))


def first_city_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city file as loaded at start: the version with the smallest ``loaded_ts``."""
    files = read_table(spark, base_dir, "city_files")
    first = files.select(F.min("loaded_ts")).scalar()
    return files.where(F.col("loaded_ts") == first)


# ---------------------------------------------------------------- lookups
STATIC_CITY_LOOKUP_SQL = f"""
SELECT p.pass_seq, p.city_id, coalesce(c.city, '{DEFAULT_CITY}') AS city
FROM car_passes p LEFT JOIN ({FIRST_CITY_FILE_SQL}) c ON p.city_id = c.city_id
"""


def static_city_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """City name for every pass from the city file loaded once at start.

    Columns ``pass_seq, city_id, city``; unknown or null ids get ``not found city``.
    The dimension is broadcast to every task after its size is checked.
    """
    facts = passes(spark, base_dir).select("pass_seq", "city_id")
    return lookup(facts, city_names(first_city_file(spark, base_dir)), "city_id", "city")


CITY_SPEEDING_COUNTS_SQL = f"""
WITH fast AS (SELECT city_id, CAST(to_timestamp(t / 1000) AS DATE) AS day
              FROM ({TIMED_PASSES_SQL}) WHERE t IS NOT NULL AND speed > 120)
SELECT f.city_id, coalesce(c.city, '{DEFAULT_CITY}') AS city, f.day, count(*) AS speeding
FROM fast f LEFT JOIN ({FIRST_CITY_FILE_SQL}) c ON f.city_id = c.city_id
GROUP BY f.city_id, c.city, f.day
"""


def city_speeding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily count of passes above 120 km/h per city: ``city_id, city, day, speeding``.

    Passes are counted per city and UTC day first; only the small aggregate is
    joined with the city names.
    """
    fast = timed_passes(spark, base_dir).where(F.col("speed") > SPEEDING_KMH)
    daily = (fast.withColumn("day", F.date_from_unix_date(
        F.floor(F.col("t") / F.lit(86_400_000)).cast("int")))
        .groupBy("city_id", "day").agg(F.count(F.lit(1)).alias("speeding")))
    named = lookup(daily, city_names(first_city_file(spark, base_dir)), "city_id", "city")
    return named.select("city_id", "city", "day", "speeding")


REFRESHING_CITY_LOOKUP_SQL = f"""
WITH f AS (
  SELECT loaded_ts, line_no, {_CITY_FIELDS_SQL} AS raw
  FROM city_files),
v AS (SELECT raw[1] AS city_id, loaded_ts, arg_max(raw[2], line_no) AS city
      FROM f WHERE len(raw) >= 2 GROUP BY raw[1], loaded_ts),
iv AS (SELECT city_id, city, loaded_ts AS valid_from,
              lead(loaded_ts) OVER (PARTITION BY city_id ORDER BY loaded_ts) AS valid_to FROM v)
SELECT p.pass_seq, p.city_id, coalesce(iv.city, '{DEFAULT_CITY}') AS city
FROM car_passes p LEFT JOIN iv ON p.city_id = iv.city_id AND p.arrival_ts >= iv.valid_from
     AND (iv.valid_to IS NULL OR p.arrival_ts < iv.valid_to)
"""


def refreshing_city_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """City name for every pass from a city file that is reloaded over time.

    A pass sees every version loaded at or before its ``arrival_ts``; each version
    overwrites the names it lists and ids dropped from a later version keep their
    last name.  Columns ``pass_seq, city_id, city``.
    """
    files = read_table(spark, base_dir, "city_files")
    parsed = parse_key_value_lines(files)
    per_version = parsed.groupBy("city_id", "loaded_ts").agg(
        F.max_by("city", "line_no").alias("city"))
    intervals = validity_intervals(per_version, "city_id", "city", "loaded_ts", "loaded_ts")
    facts = passes(spark, base_dir).select("pass_seq", "city_id", "arrival_ts")
    return lookup_as_of(facts, intervals, "city_id", "arrival_ts", "city").select(
        "pass_seq", "city_id", "city")


def _feed_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_table(spark, base_dir, "city_feed")
    return parse_key_value_lines(feed, strip_cr=False).select(
        "city_id", "city", "feed_offset", "feed_ts")


BROADCAST_CITY_LOOKUP_SQL = f"""
WITH m AS (
  SELECT feed_offset, feed_ts,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS raw
  FROM city_feed),
u AS (SELECT raw[1] AS city_id, raw[2] AS city, feed_offset, feed_ts FROM m WHERE len(raw) >= 2)
SELECT p.pass_seq, p.city_id,
       coalesce((SELECT arg_max(u.city, u.feed_offset) FROM u
                 WHERE u.city_id = p.city_id AND u.feed_ts <= p.arrival_ts), '{DEFAULT_CITY}') AS city
FROM car_passes p
"""


def broadcast_city_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """City name for every pass from a topic of city upserts.

    A pass sees the messages published at or before its ``arrival_ts``; for each
    id the message latest in topic order wins, and later messages never revise
    earlier passes.  Columns ``pass_seq, city_id, city``.
    """
    intervals = validity_intervals(_feed_updates(spark, base_dir), "city_id", "city",
                                   "feed_ts", "feed_offset")
    facts = passes(spark, base_dir).select("pass_seq", "city_id", "arrival_ts")
    return lookup_as_of(facts, intervals, "city_id", "arrival_ts", "city").select(
        "pass_seq", "city_id", "city")


# ---------------------------------------------------------------- windows
MONITOR_FLOW_WINDOW_SQL = f"""
SELECT monitor_id, CAST((t // 300000) * 300000 AS BIGINT) AS window_start_ms,
       CAST((t // 300000) * 300000 + 300000 AS BIGINT) AS window_end_ms,
       count(*) AS passes, count(*) FILTER (WHERE speed > 120) AS speeding,
       max(speed) AS max_speed
FROM ({TIMED_PASSES_SQL}) WHERE t IS NOT NULL
GROUP BY monitor_id, t // 300000
"""


def monitor_flow_window(spark: SparkSession, base_dir: str, size_ms: int = 300_000
                        ) -> DataFrame:
    """Traffic per checkpoint and 5-minute event-time window.

    Columns ``monitor_id, window_start_ms, window_end_ms, passes, speeding,
    max_speed``.  Counting is combined map-side, so the busiest checkpoint does
    not overload one task.
    """
    p = timed_passes(spark, base_dir).withColumn("ws", tumbling_start(F.col("t"), size_ms))
    return (p.groupBy("monitor_id", "ws")
            .agg(F.count(F.lit(1)).alias("passes"),
                 F.count(F.when(F.col("speed") > SPEEDING_KMH, 1)).alias("speeding"),
                 F.max("speed").alias("max_speed"))
            .select("monitor_id", F.col("ws").alias("window_start_ms"),
                    (F.col("ws") + size_ms).alias("window_end_ms"),
                    "passes", "speeding", "max_speed"))


LATE_PASS_ROUTING_SQL = f"""
WITH w AS (
  SELECT pass_seq, monitor_id, (t // 60000) * 60000 AS ws,
         max(t) OVER (ORDER BY pass_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000
           AS wm
  FROM ({TIMED_PASSES_SQL}) WHERE t IS NOT NULL)
SELECT pass_seq, monitor_id, CAST(ws AS BIGINT) AS window_start_ms,
       CASE WHEN wm IS NULL OR wm < ws + 59999 THEN 'on_time'
            WHEN wm < ws + 59999 + 300000 THEN 'late_accepted' ELSE 'too_late' END AS status
FROM w
"""


def late_pass_routing(spark: SparkSession, base_dir: str, size_ms: int = 60_000,
                      delay_ms: int = 10_000, lateness_ms: int = 300_000) -> DataFrame:
    """Classify each pass as ``on_time``, ``late_accepted`` or ``too_late`` for its window.

    The watermark is the largest event time of earlier passes (any checkpoint)
    minus ``delay_ms``; windows are per checkpoint and ``size_ms`` long.  Columns
    ``pass_seq, monitor_id, window_start_ms, status``; :func:`route` splits the
    too-late rows into their own output.
    """
    p = timed_passes(spark, base_dir).select("pass_seq", "monitor_id", "t")
    with_wm = with_bounded_watermark(p, "pass_seq", "t", delay_ms)
    ws = tumbling_start(F.col("t"), size_ms)
    return with_wm.select("pass_seq", "monitor_id", ws.alias("window_start_ms"),
                          lateness_status(F.col("wm_before"), ws, size_ms, lateness_ms)
                          .alias("status"))


def too_late_passes(routed: DataFrame) -> DataFrame:
    """The side output of :func:`late_pass_routing`."""
    return routed.where(F.col("status") == TOO_LATE)


WINDOW_SPEED_EXTREMES_SQL = f"""
WITH p AS (SELECT pass_seq, car_id, speed, t FROM ({TIMED_PASSES_SQL})
           WHERE t IS NOT NULL AND speed IS NOT NULL AND car_id <> '{UNREAD_PLATE}'),
w AS (SELECT p.*, unnest(range((t - 1800000) // 5000 * 5000 + 5000, t // 5000 * 5000 + 1, 5000))
             AS ws FROM p)
SELECT ws AS window_start_ms, ws + 1800000 AS window_end_ms, count(*) AS passes,
       min(speed) AS min_speed, max(speed) AS max_speed,
       arg_min(car_id, (speed, pass_seq)) AS slowest_car,
       arg_max(car_id, (speed, pass_seq)) AS fastest_car
FROM w GROUP BY ws
"""


def _sliding_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return (timed_passes(spark, base_dir)
            .where(F.col("speed").isNotNull() & (F.col("car_id") != UNREAD_PLATE))
            .select("pass_seq", "car_id", "speed", "t"))


# Time chunk that owns a group of sliding windows: small enough that the chunks
# spread evenly over the tasks, large enough that a row is copied to few chunks.
SLIDING_CHUNK_MS = 1_800_000


def window_speed_extremes(spark: SparkSession, base_dir: str, size_ms: int = 1_800_000,
                          slide_ms: int = 5_000) -> DataFrame:
    """Slowest and fastest vehicle of every sliding window over all traffic.

    Columns ``window_start_ms, window_end_ms, passes, min_speed, max_speed,
    slowest_car, fastest_car``; ties go to the earliest (slowest) and latest
    (fastest) arrival.  Rows are first reduced to one summary per slide-sized pane
    (combined map-side), and each window joins two running summaries of panes.
    """
    rows = _sliding_input(spark, base_dir)
    key = F.struct("speed", "pass_seq")
    reading = F.struct(key.alias("k"), F.col("car_id").alias("car"))
    panes = (rows.groupBy(tumbling_start(F.col("t"), slide_ms).alias("pane"))
             .agg(F.count(F.lit(1)).alias("n"), F.min_by(reading, key).alias("lo"), F.max_by(reading, key).alias("hi")))
    windows = merge_panes(panes, "pane", size_ms, slide_ms, {"n": "sum", "lo": "min", "hi": "max"})
    return windows.select("window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                          F.col("n").alias("passes"), F.col("lo.k.speed").alias("min_speed"),
                          F.col("hi.k.speed").alias("max_speed"),
                          F.col("lo.car").alias("slowest_car"), F.col("hi.car").alias("fastest_car"))


WINDOW_SPEED_SORTED_SQL = f"""
WITH p AS (SELECT pass_seq, car_id, speed, t FROM ({TIMED_PASSES_SQL})
           WHERE t IS NOT NULL AND speed IS NOT NULL AND car_id <> '{UNREAD_PLATE}'),
w AS (SELECT p.*, unnest(range((t - 1800000) // 5000 * 5000 + 5000, t // 5000 * 5000 + 1, 5000))
             AS ws FROM p)
SELECT ws AS window_start_ms, ws + 1800000 AS window_end_ms, pass_seq, car_id, speed,
       row_number() OVER (PARTITION BY ws ORDER BY speed, pass_seq) AS rank
FROM w
"""


def window_speed_sorted(spark: SparkSession, base_dir: str, size_ms: int = 1_800_000,
                        slide_ms: int = 5_000, chunk_ms: int = SLIDING_CHUNK_MS) -> DataFrame:
    """Every reading of every sliding window, ranked by speed (ties by arrival).

    Columns ``window_start_ms, window_end_ms, pass_seq, car_id, speed, rank``.
    """
    ranked = rank_in_windows(_sliding_input(spark, base_dir), "t", "speed", "pass_seq", size_ms, slide_ms, chunk_ms)
    return ranked.select("window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                         "pass_seq", "car_id", "speed", "rank")


# ---------------------------------------------------------------- per-vehicle state
SPEED_JUMP_SQL = """
WITH p AS (SELECT pass_seq, car_id, speed,
                  coalesce(lag(speed) OVER (PARTITION BY car_id ORDER BY pass_seq), 0) AS prev_speed
           FROM car_passes WHERE speed IS NOT NULL)
SELECT pass_seq, car_id, prev_speed, speed, prev_speed <> 0 AND speed - prev_speed > 30 AS jump
FROM p
"""


def speed_jump(spark: SparkSession, base_dir: str, threshold: int = 30) -> DataFrame:
    """Flag readings whose speed rose by more than ``threshold`` since the car's previous one.

    Columns ``pass_seq, car_id, prev_speed, speed, jump``; the first reading has
    previous speed 0 and readings after a 0 never flag.
    """
    p = passes(spark, base_dir).where(F.col("speed").isNotNull()).select(
        "pass_seq", "car_id", "speed")
    prev = scan(p, ["pass_seq"], [Scan("prev", "nearest", F.col("speed"), inclusive=False)],
                partition_by=["car_id"])
    prev_speed = F.coalesce(F.col("prev"), F.lit(0)).cast("long")
    return prev.select("pass_seq", "car_id", prev_speed.alias("prev_speed"), "speed",
                       ((prev_speed != 0) & (F.col("speed") - prev_speed > threshold))
                       .alias("jump"))


RUNNING_MAX_SPEED_SQL = """
SELECT pass_seq, car_id, speed,
       max(speed) OVER (PARTITION BY car_id ORDER BY pass_seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_speed
FROM car_passes WHERE speed IS NOT NULL
"""


def running_max_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the car's highest speed so far: ``pass_seq, car_id, speed, max_speed``."""
    p = passes(spark, base_dir).where(F.col("speed").isNotNull()).select(
        "pass_seq", "car_id", "speed")
    return scan(p, ["pass_seq"], [Scan("max_speed", "max", F.col("speed"))],
                partition_by=["car_id"])


RUNNING_SPEED_TOTAL_SQL = """
SELECT pass_seq, car_id, speed,
       sum(speed) OVER (PARTITION BY car_id ORDER BY pass_seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_speed
FROM car_passes WHERE speed IS NOT NULL
"""


def running_speed_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the sum of the car's speeds so far: ``pass_seq, car_id, speed, total_speed``."""
    p = passes(spark, base_dir).where(F.col("speed").isNotNull()).select(
        "pass_seq", "car_id", "speed")
    return scan(p, ["pass_seq"], [Scan("total_speed", "sum", F.col("speed"))],
                partition_by=["car_id"])


SPEED_ALERT_SQL = """
SELECT DISTINCT car_id,
       make_timestamp(epoch_us(arrival_ts) // 1000 * 1000) + INTERVAL 2 SECOND AS fire_ts
FROM car_passes WHERE speed > 120
"""


def speed_alert(spark: SparkSession, base_dir: str, delay_seconds: int = 2) -> DataFrame:
    """A warning per car two seconds (processing time) after any reading above 120 km/h.

    Columns ``car_id, fire_ts``; warnings of one car due at the same instant merge.
    """
    fast = passes(spark, base_dir).where(F.col("speed") > SPEEDING_KMH)
    fire = (F.date_trunc("millisecond", F.col("arrival_ts"))
            + F.make_dt_interval(secs=F.lit(delay_seconds)))
    return fast.select("car_id", fire.alias("fire_ts")).distinct()


def _trajectory_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return (timed_passes(spark, base_dir).where(F.col("car_id") != UNREAD_PLATE)
            .select("pass_seq", "car_id", "monitor_id", "t"))


CAR_TRAJECTORY_SQL = f"""
SELECT car_id, list(monitor_id ORDER BY t, pass_seq) AS path, count(*) AS passes
FROM ({TIMED_PASSES_SQL}) WHERE t IS NOT NULL AND car_id <> '{UNREAD_PLATE}'
GROUP BY car_id
"""


def car_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vehicle, the checkpoints it passed in event-time order: ``car_id, path, passes``."""
    p = _trajectory_input(spark, base_dir)
    entry = F.struct("t", "pass_seq", "monitor_id")
    return (p.groupBy("car_id")
            .agg(F.array_sort(F.collect_list(entry)).alias("_entries"),
                 F.count(F.lit(1)).alias("passes"))
            .select("car_id", F.transform("_entries", lambda e: e["monitor_id"]).alias("path"),
                    "passes"))


CAR_TRAJECTORY_UPDATES_SQL = f"""
SELECT pass_seq, car_id,
       list_transform(list_sort(list((t, pass_seq, monitor_id)) OVER (
           PARTITION BY car_id ORDER BY pass_seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), lambda x: x[3]) AS path
FROM ({TIMED_PASSES_SQL}) WHERE t IS NOT NULL AND car_id <> '{UNREAD_PLATE}'
"""


def car_trajectory_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every pass, the vehicle's path so far in event-time order: ``pass_seq, car_id, path``.

    Output grows with the square of a plate's passes, so the paths of a frequent plate
    are dealt over many tasks, which make them one at a time.
    """
    return running_lists(_trajectory_input(spark, base_dir), "car_id", "pass_seq", ["t", "pass_seq"], "monitor_id", "path")


CAR_TRIPS_SQL = f"""
WITH p AS (SELECT car_id, t, speed, pass_seq FROM ({TIMED_PASSES_SQL})
           WHERE t IS NOT NULL AND car_id <> '{UNREAD_PLATE}'),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY car_id ORDER BY t, pass_seq) <= 1800000
                     THEN 0 ELSE 1 END AS is_start FROM p),
s AS (SELECT *, sum(is_start) OVER (PARTITION BY car_id ORDER BY t, pass_seq) AS trip FROM g)
SELECT car_id, min(t) AS trip_start_ms, max(t) + 1800000 AS trip_end_ms, count(*) AS passes,
       max(speed) AS max_speed
FROM s GROUP BY car_id, trip
"""


def car_trips(spark: SparkSession, base_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Per vehicle, event-time sessions closed by ``gap_ms`` without a pass.

    Columns ``car_id, trip_start_ms, trip_end_ms, passes, max_speed``; the end is
    the last pass plus the gap.  Trip starts come from the gap-session pass
    per car in event-time order (``ordering.gap_sessions``, one
    shuffle of the passes), then trips are aggregated.  The number of tasks grows with the
    passes, so the memory of a task does not.
    """
    tasks = max(default_buckets(passes(spark, base_dir)), -(-passes(spark, base_dir).count() // PASSES_PER_TASK))
    p = (timed_passes(spark, base_dir).where(F.col("car_id") != UNREAD_PLATE)
         .select("pass_seq", "car_id", "t", "speed"))
    marked = gap_sessions(p, ["car_id"], "t", "pass_seq", gap_ms, start_col="trip_start_ms", tasks=tasks)
    return (marked.repartition(tasks, "car_id", "trip_start_ms").groupBy("car_id", "trip_start_ms")
            .agg((F.max("t") + gap_ms).alias("trip_end_ms"), F.count(F.lit(1)).alias("passes"),
                 F.max("speed").alias("max_speed")))


# ---------------------------------------------------------------- topic parsing
TRAFFIC_TOPIC_PARSE_SQL = """
WITH r AS (
  SELECT pass_seq AS "offset",
         concat_ws(chr(9), coalesce(monitor_id, ''), coalesce(car_id, ''),
                   coalesce(event_time, ''), coalesce(CAST(speed AS VARCHAR), '')) AS value
  FROM car_passes),
s AS (SELECT "offset",
             CASE WHEN value = '' THEN [''] WHEN rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS f FROM r),
c AS (SELECT "offset", f,
             len(f) = 4
             AND coalesce(regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                          AND TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
             AND coalesce(regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL,
                          false) AS ok
      FROM s)
SELECT "offset", ok,
       CASE WHEN ok THEN f[1] END AS monitor_id, CASE WHEN ok THEN f[2] END AS car_id,
       CASE WHEN ok THEN epoch_ms(TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S')) END AS event_ms,
       CASE WHEN ok THEN TRY_CAST(f[4] AS BIGINT) END AS speed
FROM c
"""


def traffic_records(df: DataFrame) -> DataFrame:
    """Render passes as traffic-topic records: ``offset, value`` with tab-joined fields."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(""))
              for c in ("monitor_id", "car_id", "event_time", "speed")]
    return df.select(F.col("pass_seq").alias("offset"), F.concat_ws("\t", *fields).alias("value"))


def parse_traffic_records(records: DataFrame) -> DataFrame:
    """Parse tab-separated traffic records; ``ok`` is false for records that do not parse.

    A record is ok with exactly four fields, an exact ``yyyy-MM-dd HH:mm:ss`` time
    and an integer speed.  Columns ``offset, ok, monitor_id, car_id, event_ms, speed``
    (the last four null when not ok).
    """
    f = split_dropping_trailing(F.col("value"), "\t")
    staged = records.withColumn("_f", f).withColumns({
        "_ms": exact_time_ms(F.get(F.col("_f"), 2)),
        "_speed": strict_long(F.get(F.col("_f"), 3)),
    })
    ok = (F.size("_f") == 4) & F.col("_ms").isNotNull() & F.col("_speed").isNotNull()
    staged = staged.withColumn("ok", ok)
    def when_ok(c):
        return F.when(F.col("ok"), c)

    return staged.select("offset", "ok",
                         when_ok(F.get(F.col("_f"), 0)).alias("monitor_id"),
                         when_ok(F.get(F.col("_f"), 1)).alias("car_id"),
                         when_ok(F.col("_ms")).alias("event_ms"),
                         when_ok(F.col("_speed")).alias("speed"))


def traffic_topic_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the traffic topic (one record per pass, read from the earliest offset).

    Records that are not ok belong to the dead-letter output (``ok = false``).
    """
    return parse_traffic_records(traffic_records(passes(spark, base_dir)))


# ---------------------------------------------------------------- layout and loops
ITERATE_UNTIL_EVEN_SQL = """
SELECT pass_seq, CASE WHEN speed % 2 = 0 THEN speed ELSE speed - 1 END AS value
FROM car_passes WHERE speed IS NOT NULL
"""


def iterate_until_even(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loop speeds through ``odd -> x - 1`` until they leave as even values: ``pass_seq, value``."""
    from eventflow.operators.iterate import iterate

    speeds = passes(spark, base_dir).where(F.col("speed").isNotNull()).select(
        "pass_seq", F.col("speed").alias("value"))
    odd = F.pmod(F.col("value"), F.lit(2)) == 1
    return iterate(speeds,
                   step=lambda df: df.withColumn("value", F.when(odd, F.col("value") - 1)
                                                 .otherwise(F.col("value"))),
                   leaves=F.pmod(F.col("value"), F.lit(2)) == 0)


# ---------------------------------------------------------------- raw export ETL
TRAFFIC_FEED_ETL_SQL = """
WITH s AS (
  SELECT file_name, line_no, line,
         CASE WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM camera_log WHERE line <> ''),
c AS (SELECT *, len(f) >= 7 AND regexp_full_match(trim(f[7], ' '), '[0-9]+') AS ok FROM s
      WHERE f[1] IS DISTINCT FROM 'monitor_id')
SELECT file_name, line_no, line, coalesce(ok, false) AS ok,
       CASE WHEN ok THEN replace(f[1], '''', '') || chr(9) || replace(f[3], '''', '') || chr(9)
                         || replace(f[5], '''', '') || chr(9) || trim(f[7], ' ') END AS record
FROM c
"""

# Header field that marks the first line of an export file.
EXPORT_HEADER_FIELD = "monitor_id"


def clean_export_lines(lines: DataFrame) -> DataFrame:
    """Classify raw camera export lines and build traffic records from the usable ones.

    Empty lines and header lines are skipped.  A line is ok with at least seven
    comma-separated fields and a whole-number speed in field 6 (spaces trimmed);
    its record is monitor, plate and time with quotes removed, then the speed,
    joined by tabs.  Other lines are kept with ``ok = false`` for quarantine.
    """
    f = split_dropping_trailing(F.col("line"), ",")
    staged = lines.where(F.col("line") != "").withColumn("_f", f)
    staged = staged.where(~F.coalesce(F.get(F.col("_f"), 0) == EXPORT_HEADER_FIELD, F.lit(False)))
    speed = F.trim(F.get(F.col("_f"), 6))
    ok = F.coalesce((F.size("_f") >= 7) & speed.rlike(WHOLE_NUMBER_PATTERN), F.lit(False))

    def unquoted(i):
        return F.regexp_replace(F.get(F.col("_f"), i), "'", "")

    record = F.concat_ws("\t", unquoted(0), unquoted(2), unquoted(4), speed)
    return (staged.withColumn("ok", ok)
            .withColumn("record", F.when(F.col("ok"), record))
            .drop("_f"))


def traffic_feed_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw camera export lines turned into tab-separated traffic records.

    Columns ``file_name, line_no, line, ok, record``; rows with ``ok`` false are
    the quarantine output, the others are published to the traffic topic.
    """
    lines = read_table(spark, base_dir, "camera_log")
    return clean_export_lines(lines).select("file_name", "line_no", "line", "ok", "record")


# ---------------------------------------------------------------- added reports
MONITOR_TOP_SPEEDS_SQL = f"""
WITH p AS (SELECT monitor_id, CAST(to_timestamp(t / 1000) AS DATE) AS day, pass_seq, car_id, speed
           FROM ({TIMED_PASSES_SQL}) WHERE t IS NOT NULL AND speed IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY monitor_id, day
                                   ORDER BY speed DESC, pass_seq) AS rank FROM p)
SELECT monitor_id, day, rank, pass_seq, car_id, speed FROM r WHERE rank <= 3
"""


def monitor_top_speeds(spark: SparkSession, base_dir: str, k: int = 3,
                       salt_buckets: int = 64) -> DataFrame:
    """The ``k`` fastest passes per checkpoint and UTC day (ties: earlier arrival first).

    Columns ``monitor_id, day, rank, pass_seq, car_id, speed``.  Each checkpoint-day
    is first cut into ``salt_buckets`` slices by a hash of the pass; every slice
    keeps its own top ``k``, and only those candidates are ranked together, so a
    busy checkpoint never sorts all its passes in one task.
    """
    from pyspark.sql import Window

    p = (timed_passes(spark, base_dir).where(F.col("speed").isNotNull())
         .select("monitor_id", "pass_seq", "car_id", "speed",
                 F.date_from_unix_date(F.floor(F.col("t") / F.lit(86_400_000)).cast("int"))
                 .alias("day")))
    order = [F.col("speed").desc(), F.col("pass_seq")]
    salted = p.withColumn("_slice", F.pmod(F.xxhash64("pass_seq"), F.lit(salt_buckets)))
    w_slice = Window.partitionBy("monitor_id", "day", "_slice").orderBy(*order)
    candidates = (salted.withColumn("_r", F.row_number().over(w_slice))
                  .where(F.col("_r") <= k).drop("_r", "_slice"))
    w_group = Window.partitionBy("monitor_id", "day").orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(w_group).cast("long"))
            .where(F.col("rank") <= k)
            .select("monitor_id", "day", "rank", "pass_seq", "car_id", "speed"))


CHECKPOINT_TRANSITIONS_SQL = f"""
WITH p AS (SELECT car_id, monitor_id, t, pass_seq FROM ({TIMED_PASSES_SQL})
           WHERE t IS NOT NULL AND car_id <> '{UNREAD_PLATE}'),
s AS (SELECT car_id, lag(monitor_id) OVER (PARTITION BY car_id ORDER BY t, pass_seq) AS from_monitor,
             monitor_id AS to_monitor FROM p)
SELECT from_monitor, to_monitor, count(*) AS moves, count(DISTINCT car_id) AS cars
FROM s WHERE from_monitor IS NOT NULL GROUP BY from_monitor, to_monitor
"""


def checkpoint_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flows between consecutive checkpoints of each vehicle's event-time path.

    Columns ``from_monitor, to_monitor, moves, cars``: how often a vehicle passed
    ``to_monitor`` right after ``from_monitor`` and how many distinct vehicles did.
    The previous checkpoint per plate comes from the distributed ordered scan, so
    frequent plates are spread over many tasks.
    """
    p = _trajectory_input(spark, base_dir)
    prev = scan(p, ["t", "pass_seq"], [Scan("from_monitor", "nearest", F.col("monitor_id"),
                                            inclusive=False)], partition_by=["car_id"])
    return (prev.where(F.col("from_monitor").isNotNull())
            .groupBy("from_monitor", F.col("monitor_id").alias("to_monitor"))
            .agg(F.count(F.lit(1)).alias("moves"), F.countDistinct("car_id").alias("cars")))


REPEAT_SPEEDERS_SQL = f"""
WITH fast AS (SELECT car_id, monitor_id, t, CAST(to_timestamp(t / 1000) AS DATE) AS day
              FROM ({TIMED_PASSES_SQL})
              WHERE t IS NOT NULL AND speed > 120 AND car_id <> '{UNREAD_PLATE}')
SELECT car_id, day, count(DISTINCT monitor_id) AS checkpoints, count(*) AS speeding_passes,
       min(t) AS first_ms, max(t) AS last_ms
FROM fast GROUP BY car_id, day HAVING count(DISTINCT monitor_id) >= 3
"""


def repeat_speeders(spark: SparkSession, base_dir: str, min_checkpoints: int = 3) -> DataFrame:
    """Vehicles caught above 120 km/h at ``min_checkpoints`` or more checkpoints in one UTC day.

    Columns ``car_id, day, checkpoints, speeding_passes, first_ms, last_ms``; unread
    plates are left out.  Distinct checkpoints are counted per (plate, day) with a
    map-side partial aggregation, so busy plates do not gather their rows in one task.
    """
    fast = (timed_passes(spark, base_dir)
            .where((F.col("speed") > SPEEDING_KMH) & (F.col("car_id") != UNREAD_PLATE))
            .select("car_id", "monitor_id", "t",
                    F.date_from_unix_date(F.floor(F.col("t") / F.lit(86_400_000)).cast("int"))
                    .alias("day")))
    per_checkpoint = fast.groupBy("car_id", "day", "monitor_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi"))
    return (per_checkpoint.groupBy("car_id", "day")
            .agg(F.count(F.lit(1)).alias("checkpoints"), F.sum("n").alias("speeding_passes"),
                 F.min("lo").alias("first_ms"), F.max("hi").alias("last_ms"))
            .where(F.col("checkpoints") >= min_checkpoints))
