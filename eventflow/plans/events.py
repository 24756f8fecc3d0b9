"""Order and login event jobs: payment timeouts, failed-login patterns, login windows.

Orders are handled per ``oid`` in arrival order (``event_seq``) with a global
event-time watermark (largest ``event_ms`` so far minus 1 ms); logins are counted
in event-time windows under a bounded watermark or matched per user in event
time.  All order-dependent steps use the distributed ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators.ordering import BUCKET_COL, Scan, scan, with_order_buckets
from eventflow.operators.watermark import is_late, window_start, with_bounded_watermark
from eventflow.sources.tables import read_table

# ---------------------------------------------------------------- order_timeout
PAID_ON_TIME = "paid_on_time"
PAID_LATE = "paid_late"
TIMEOUT = "timeout"

ORDER_TIMEOUT_SQL = """
WITH e AS (
  SELECT event_seq, oid, event_ms,
         CASE WHEN event_type = 'create' THEN 'C' WHEN event_type = 'pay' THEN 'P' ELSE 'O' END AS k,
         max(event_ms) OVER (ORDER BY event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS prior_max
  FROM order_events),
s1 AS (
  SELECT *, sum(CASE WHEN k = 'O' THEN 1 ELSE 0 END) OVER w AS seg,
         min(CASE WHEN k <> 'P' THEN event_seq END) OVER (
           PARTITION BY oid ORDER BY event_seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
           AS next_co
  FROM e WINDOW w AS (PARTITION BY oid ORDER BY event_seq ROWS UNBOUNDED PRECEDING)),
s2 AS (
  SELECT *, sum(CASE WHEN k = 'C' THEN 1 ELSE 0 END) OVER w AS n_c,
         last_value(CASE WHEN k = 'C' THEN event_ms END IGNORE NULLS) OVER w AS c
  FROM s1 WINDOW w AS (PARTITION BY oid, seg ORDER BY event_seq ROWS UNBOUNDED PRECEDING)),
pays AS (
  SELECT oid, CASE WHEN event_ms < c + 9000 THEN 'paid_on_time' ELSE 'paid_late' END AS status,
         c AS create_ms, event_ms AS pay_ms
  FROM s2 WHERE k = 'P' AND n_c % 2 = 1),
episodes AS (
  SELECT oid, seg, n_c, max(c) AS c, arg_min(next_co, event_seq) AS next_co,
         min(CASE WHEN k = 'P' AND event_ms < c + 9000 THEN event_seq END) AS first_ontime
  FROM s2 WHERE n_c % 2 = 1 GROUP BY oid, seg, n_c),
ends AS (
  SELECT ep.*, least(first_ontime, next_co) AS end_seq FROM episodes ep),
timeouts AS (
  SELECT en.oid, 'timeout' AS status, en.c AS create_ms, NULL::BIGINT AS pay_ms
  FROM ends en LEFT JOIN e ON e.event_seq = en.end_seq
  WHERE en.end_seq IS NULL OR e.prior_max - 1 >= en.c + 9000)
SELECT * FROM pays UNION ALL SELECT * FROM timeouts
"""


def order_timeout(spark: SparkSession, base_dir: str, timeout_ms: int = 9_000) -> DataFrame:
    """Pair order creation with payment: ``oid, status, create_ms, pay_ms``.

    Events of an order are handled in arrival order.  A ``create`` without held
    state holds the order and arms a timeout at ``create + timeout_ms``; a ``pay``
    with state emits ``paid_on_time`` (before the deadline, disarming the timeout)
    or ``paid_late``; every other event clears state and timeout.  When the
    watermark (largest event time so far minus 1 ms, unbounded at end of input)
    reaches an armed deadline, ``timeout`` is emitted with a null ``pay_ms``.

    The per-order state machine is solved with scans instead of a sequential
    loop: state is held exactly when an odd number of ``create`` events followed
    the last clearing event, and an armed timeout fires when the watermark just
    before the event that disarms it (or end of input) has passed its deadline.
    """
    events = read_table(spark, base_dir, "order_events")
    kind = (F.when(F.col("event_type") == "create", "C")
            .when(F.col("event_type") == "pay", "P").otherwise("O"))
    e = events.select("event_seq", "oid", "event_ms", kind.alias("k"))
    # One set of arrival-order buckets serves the watermark and both per-order scans.
    staged = with_wm = with_bounded_watermark(with_order_buckets(e, "event_seq"), "event_seq",
                                              "event_ms", 1, wm_col="wm_before", bucketed=True)
    s1 = scan(staged, ["event_seq"], [
        Scan("seg", "sum", F.when(F.col("k") == "O", 1).otherwise(0).cast("long")),
        Scan("next_co", "nearest", F.when(F.col("k") != "P", F.col("event_seq")),
             inclusive=False, reverse=True),
    ], partition_by=["oid"], bucketed=True)
    s2 = scan(s1, ["event_seq"], [
        Scan("n_c", "sum", F.when(F.col("k") == "C", 1).otherwise(0).cast("long")),
        Scan("c", "nearest", F.when(F.col("k") == "C", F.col("event_ms"))),
    ], partition_by=["oid", "seg"], bucketed=True).drop(BUCKET_COL)
    holding = s2.where(F.col("n_c") % 2 == 1)
    deadline = F.col("c") + timeout_ms

    pays = holding.where(F.col("k") == "P").select(
        "oid", F.when(F.col("event_ms") < deadline, PAID_ON_TIME).otherwise(PAID_LATE)
        .alias("status"), F.col("c").alias("create_ms"), F.col("event_ms").alias("pay_ms"))

    episodes = holding.groupBy("oid", "seg", "n_c").agg(
        F.max("c").alias("c"),
        F.min_by("next_co", "event_seq").alias("next_co"),
        F.min(F.when((F.col("k") == "P") & (F.col("event_ms") < deadline), F.col("event_seq")))
        .alias("first_on_time"))
    ends = episodes.withColumn("end_seq", F.least("first_on_time", "next_co"))
    marks = with_wm.select(F.col("event_seq").alias("_end_seq"), F.col("wm_before").alias("_wm"))
    fired = (ends.join(marks, ends["end_seq"] == marks["_end_seq"], "left")
             .where(F.col("end_seq").isNull() | (F.col("_wm") >= F.col("c") + timeout_ms)))
    timeouts = fired.select("oid", F.lit(TIMEOUT).alias("status"), F.col("c").alias("create_ms"),
                            F.lit(None).cast("long").alias("pay_ms"))
    return pays.unionByName(timeouts)


def order_timeouts_only(result: DataFrame) -> DataFrame:
    """The side output of :func:`order_timeout`: the ``timeout`` rows."""
    return result.where(F.col("status") == TIMEOUT)


# ---------------------------------------------------------------- failed logins
FAILED_LOGIN_DETECTION_SQL = """
WITH f AS (
  SELECT user_name, event_seq, event_ms,
         lead(event_ms, 1) OVER w AS second_ms, lead(event_ms, 2) OVER w AS third_ms
  FROM login_events WHERE event_type = 'failed'
  WINDOW w AS (PARTITION BY user_name ORDER BY event_ms, event_seq))
SELECT user_name, event_seq AS first_seq, event_ms AS first_ms, second_ms, third_ms
FROM f WHERE third_ms IS NOT NULL AND third_ms - event_ms < 10000
"""


def failed_login_detection(spark: SparkSession, base_dir: str, times: int = 3,
                           within_ms: int = 10_000) -> DataFrame:
    """Every run of ``times`` consecutive failures of a user spanning less than ``within_ms``.

    Columns ``user_name, first_seq, first_ms, second_ms, third_ms``.  Failures are
    ordered by event time (ties by arrival), rows of other types in between are
    ignored and matches overlap.  The following failures are found by a reverse
    scan per user and a join on the unique arrival sequence.
    """
    if times != 3:
        raise ValueError("the report has columns for exactly three failures")
    logins = read_table(spark, base_dir, "login_events")
    fails = logins.where(F.col("event_type") == "failed").select(
        "user_name", "event_seq", "event_ms")
    nxt = scan(fails, ["event_ms", "event_seq"], [
        Scan("nxt", "nearest", F.struct("event_ms", "event_seq"), inclusive=False, reverse=True)
    ], partition_by=["user_name"])
    second = nxt.select(F.col("event_seq").alias("_s2_seq"), F.col("nxt").alias("_after_second"))
    pairs = nxt.join(second, nxt["nxt.event_seq"] == second["_s2_seq"], "inner")
    third = F.col("_after_second")
    return (pairs.where(third.isNotNull() & (third["event_ms"] - F.col("event_ms") < within_ms))
            .select("user_name", F.col("event_seq").alias("first_seq"),
                    F.col("event_ms").alias("first_ms"),
                    F.col("nxt.event_ms").alias("second_ms"),
                    third["event_ms"].alias("third_ms")))


# ---------------------------------------------------------------- account takeover
ACCOUNT_TAKEOVER_SQL = """
SELECT s.event_seq, s.user_name, s.event_ms AS success_ms, count(*) AS failures, min(f.event_ms) AS first_failed_ms
FROM login_events s JOIN login_events f
  ON f.user_name = s.user_name AND f.event_type = 'failed' AND f.event_ms > s.event_ms - 10000
 AND (f.event_ms < s.event_ms OR (f.event_ms = s.event_ms AND f.event_seq < s.event_seq))
WHERE s.event_type = 'success' GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""


def account_takeover(spark: SparkSession, base_dir: str, min_failures: int = 3, within_ms: int = 10_000
                     ) -> DataFrame:
    """Successful logins that follow ``min_failures`` or more failed ones of the user within ``within_ms``.

    Columns ``event_seq, user_name, success_ms, failures, first_failed_ms``.  Attempts are ordered by event
    time, then arrival.  They are dealt by user and time slot, and failures are also shown to the next slot,
    so an account under steady attack spreads over its slots.
    """
    logins = (read_table(spark, base_dir, "login_events").where(F.col("event_type").isin("failed", "success"))
              .select("event_seq", "user_name", "event_ms", (F.col("event_type") == "failed").alias("failed")))
    slot = F.floor(F.col("event_ms") / within_ms)
    dealt = logins.withColumn("slot", F.explode(F.when(F.col("failed"), F.array(slot, slot + 1))
                                                .otherwise(F.array(slot))))
    failed_ms = F.when(F.col("failed"), F.col("event_ms"))
    before = Window.partitionBy("user_name", "slot").orderBy("event_ms").rangeBetween(1 - within_ms, -1)
    # Attempts in the same millisecond count by arrival.
    same = (Window.partitionBy("user_name", "slot", "event_ms").orderBy("event_seq")
            .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("failures", F.count(failed_ms).over(before) + F.count(failed_ms).over(same))
            .withColumn("first_failed_ms", F.coalesce(F.min(failed_ms).over(before), F.min(failed_ms).over(same)))
            .where(~F.col("failed") & (F.col("failures") >= min_failures))
            .select("event_seq", "user_name", F.col("event_ms").alias("success_ms"), "failures", "first_failed_ms"))


# ---------------------------------------------------------------- login windows
def _login_window_sql(where: str) -> str:
    return f"""
WITH w AS (
  SELECT *, max(event_ms) OVER (ORDER BY event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - 2000 AS wm,
         (event_ms // 5000) * 5000 AS ws
  FROM login_events)
SELECT user_name, count(*) AS cnt, CAST(ws AS BIGINT) AS window_start_ms,
       CAST(ws + 5000 AS BIGINT) AS window_end_ms
FROM w WHERE {where} (wm IS NULL OR wm < ws + 4999)
GROUP BY user_name, ws
"""


LOGIN_SUCCESS_WINDOW_SQL = _login_window_sql("event_type = 'success' AND")
LOGIN_SQL_WINDOW_SQL = _login_window_sql("")


def _logins_with_watermark(spark: SparkSession, base_dir: str, delay_ms: int) -> DataFrame:
    logins = read_table(spark, base_dir, "login_events").select(
        "event_seq", "user_name", "event_ms", "event_type")
    return with_bounded_watermark(logins, "event_seq", "event_ms", delay_ms)


def login_success_window(spark: SparkSession, base_dir: str, size_ms: int = 5_000,
                         delay_ms: int = 2_000) -> DataFrame:
    """Successful logins per user and event-time window: ``user_name, cnt, window_start_ms, window_end_ms``.

    The watermark trails the largest event time of all earlier logins by
    ``delay_ms``; success rows arriving after their window closed are dropped.
    """
    rows = _logins_with_watermark(spark, base_dir, delay_ms)
    ws = window_start(F.col("event_ms"), size_ms)
    kept = rows.where((F.col("event_type") == "success") &
                      ~is_late(F.col("wm_before"), ws, size_ms))
    return (kept.groupBy("user_name", ws.alias("ws")).agg(F.count(F.lit(1)).alias("cnt"))
            .select("user_name", "cnt", F.col("ws").alias("window_start_ms"),
                    (F.col("ws") + size_ms).alias("window_end_ms")))


# The windowed count as SQL text over the registered login table.
LOGIN_WINDOW_QUERY = """
SELECT user_name, cnt, unix_millis(w.start) AS window_start_ms, unix_millis(w.end) AS window_end_ms
FROM (
  SELECT user_name, window(timestamp_millis(event_ms), '5 seconds') AS w, count(1) AS cnt
  FROM logins
  WHERE wm_before IS NULL OR wm_before < floor(event_ms / 5000) * 5000 + 4999
  GROUP BY user_name, window(timestamp_millis(event_ms), '5 seconds'))
"""


def login_sql_window(spark: SparkSession, base_dir: str, delay_ms: int = 2_000) -> DataFrame:
    """All login attempts per user and 5-second window, written as an SQL group-by.

    The stream (with its watermark) is registered as table ``logins`` and the
    windowed count runs as SQL text; late attempts are dropped.
    """
    _logins_with_watermark(spark, base_dir, delay_ms).createOrReplaceTempView("logins")
    return spark.sql(LOGIN_WINDOW_QUERY)
