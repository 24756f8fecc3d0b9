"""Service, congestion and security reports that are restated as data comes in."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.text import exact_time_ms
from eventflow.operators.ordering import Scan, aggregate_changelog, scan
from eventflow.operators.windows import tumbling_start
from eventflow.plans.traffic import SPEEDING_KMH, TIMED_PASSES_SQL, UNREAD_PLATE, timed_passes
from eventflow.session import checkpoint_root, scratch_path
from eventflow.sources.tables import read_table
from eventflow.streaming.sinks import is_written

DAY_MS = 86_400_000
PASS = ["monitor_id", "car_id", "event_time", "speed"]


def utc_day(ms: Column) -> Column:
    """The UTC day of epoch milliseconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int"))


# ---------------------------------------------------------------- congestion
CONGESTION_RANKING_SQL = f"""
WITH p AS (SELECT DISTINCT monitor_id, car_id, t, speed FROM ({TIMED_PASSES_SQL}) WHERE t IS NOT NULL AND speed > 0),
w AS (SELECT *, unnest(range(t // 300000 * 300000 - 1500000, t // 300000 * 300000 + 1, 300000)) AS ws FROM p),
m AS (SELECT ws, monitor_id, count(*) AS passes, sum(speed) / count(*) AS avg_speed FROM w
      GROUP BY ws, monitor_id HAVING count(*) >= 3)
SELECT ws AS window_start_ms, CAST(row_number() OVER (PARTITION BY ws ORDER BY avg_speed, monitor_id) AS INTEGER) AS place,
       ws + 1800000 AS window_end_ms, monitor_id, passes, avg_speed
FROM m QUALIFY place <= 5
"""


def congestion_ranking(spark: SparkSession, base_dir: str, size_ms: int = 1_800_000, slide_ms: int = 300_000,
                       places: int = 5, least: int = 3) -> DataFrame:
    """The checkpoints with the slowest traffic in every sliding window.

    Columns ``window_start_ms, place, window_end_ms, monitor_id, passes, avg_speed``.  Only checkpoints with
    ``least`` passes or more are ranked.  Passes are summed per slide first, and only these sums are put into windows.
    """
    once = timed_passes(spark, base_dir).where("speed > 0").select("monitor_id", "car_id", "t", "speed").distinct()
    panes = once.groupBy("monitor_id", tumbling_start(F.col("t"), slide_ms).alias("pane")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("speed").alias("km"))
    starts = F.sequence(F.col("pane") - size_ms + slide_ms, F.col("pane"), F.lit(slide_ms).cast("long"))
    windows = (panes.withColumn("window_start_ms", F.explode(starts)).groupBy("window_start_ms", "monitor_id")
               .agg(F.sum("n").alias("passes"), (F.sum("km") / F.sum("n")).alias("avg_speed")).where(F.col("passes") >= least))
    order = Window.partitionBy("window_start_ms").orderBy("avg_speed", "monitor_id")
    return (windows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
            .select("window_start_ms", "place", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                    "monitor_id", "passes", "avg_speed"))


# ---------------------------------------------------------------- camera quality
CAMERA_QUALITY_REPORT_SQL = f"""
WITH p AS (SELECT *, CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS day, epoch_us(arrival_ts) // 1000 - t AS delay,
                  t IS NOT NULL AND row_number() OVER (PARTITION BY monitor_id, car_id, event_time, speed ORDER BY pass_seq) > 1
                  AS again FROM ({TIMED_PASSES_SQL})),
d AS (SELECT monitor_id, day, delay, row_number() OVER w AS place, count(*) OVER (PARTITION BY monitor_id, day) AS n
      FROM p WHERE t IS NOT NULL AND NOT again WINDOW w AS (PARTITION BY monitor_id, day ORDER BY delay)),
q AS (SELECT monitor_id, day, min(delay) AS p95_delay_ms FROM d WHERE place * 100 >= 95 * n GROUP BY monitor_id, day)
SELECT monitor_id, day, count(*) AS records, count(*) FILTER (car_id = '{UNREAD_PLATE}') AS unread,
       count(*) FILTER (t IS NULL) AS bad_time, count(*) FILTER (speed IS NULL OR speed = 0) AS no_speed,
       count(*) FILTER (t * 1000 > epoch_us(arrival_ts)) AS ahead, count(*) FILTER (again) AS redelivered,
       any_value(p95_delay_ms) AS p95_delay_ms
FROM p LEFT JOIN q USING (monitor_id, day) GROUP BY monitor_id, day
"""


def camera_quality_report(spark: SparkSession, base_dir: str, percent: int = 95) -> DataFrame:
    """Daily faults of every checkpoint camera, and how late its records come in.

    Columns ``monitor_id, day, records, unread, bad_time, no_speed, ahead, redelivered, p95_delay_ms``.
    Delays are counted per value and ranked by a distributed scan, so a busy camera's day is spread over tasks.
    """
    again = F.row_number().over(Window.partitionBy(*PASS).orderBy("pass_seq")) > 1
    arrived = F.unix_millis("arrival_ts")
    rows = (read_table(spark, base_dir, "car_passes").withColumn("t", exact_time_ms("event_time"))
            .select("monitor_id", "car_id", "speed", "t", utc_day(arrived).alias("day"), (arrived - F.col("t")).alias("delay"),
                    (F.col("t") * 1000 > F.unix_micros("arrival_ts")).alias("ahead"),
                    (F.col("t").isNotNull() & again).alias("again")))
    key = ["monitor_id", "day"]
    report = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("car_id") == UNREAD_PLATE).alias("unread"),
        F.count_if(F.col("t").isNull()).alias("bad_time"), F.count_if(F.coalesce("speed", F.lit(0)) == 0).alias("no_speed"),
        F.count_if("ahead").alias("ahead"), F.count_if("again").alias("redelivered"),
        F.count_if(F.col("t").isNotNull() & ~F.col("again")).alias("timed"))
    delays = rows.where("t is not null and not again").groupBy(*key, "delay").agg(F.count(F.lit(1)).alias("n"))
    ranked = scan(delays, ["delay"], [Scan("so_far", "sum", F.col("n"))], partition_by=key)
    slow = (ranked.join(report.select(*key, "timed"), key).where(F.col("so_far") * 100 >= F.col("timed") * percent)
            .groupBy(*key).agg(F.min("delay").alias("p95_delay_ms")))
    return report.drop("timed").join(slow, key, "left")


# ---------------------------------------------------------------- daily loads
CITY_DAY_REVISIONS_SQL = f"""
WITH p AS (SELECT city_id, car_id, speed, CAST(make_timestamp(t * 1000) AS DATE) AS day,
                  CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS load_day
           FROM ({TIMED_PASSES_SQL}) WHERE t IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY monitor_id, car_id, event_time, speed ORDER BY pass_seq) = 1),
l AS (SELECT city_id, day, load_day, CAST(row_number() OVER (PARTITION BY city_id, day ORDER BY load_day) AS INTEGER) AS revision
      FROM (SELECT DISTINCT city_id, day, load_day FROM p))
SELECT l.city_id, l.day, l.load_day, any_value(revision) AS revision, count(*) AS passes,
       count(DISTINCT CASE WHEN car_id <> '{UNREAD_PLATE}' THEN car_id END) AS vehicles,
       count(*) FILTER (speed > 120) AS speeding
FROM l JOIN p ON l.city_id IS NOT DISTINCT FROM p.city_id AND l.day = p.day AND p.load_day <= l.load_day
GROUP BY l.city_id, l.day, l.load_day
"""


def load_arrival_day(passes: DataFrame, day: date, root: str) -> None:
    """Add the records that arrived on ``day`` to the passes below ``root``, and restate the totals they change.

    ``<root>/passes`` is partitioned by event day and load, ``<root>/revisions`` by load.  A load
    adds passes that no earlier load holds and reads only the event days that it adds to.
    Loading a day again writes the same files again.
    """
    spark = passes.sparkSession
    write = lambda rows, name, *keys: (rows.withColumn("load_day", F.lit(day)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(*keys, "load_day").parquet(f"{root}/{name}"))
    # Files and row groups without a record of the day are skipped, and no other record's time is parsed.
    midnight = (day - date(1970, 1, 1)).days * DAY_MS
    arrived = passes.where((F.col("arrival_ts") >= F.timestamp_millis(F.lit(midnight)))
                           & (F.col("arrival_ts") < F.timestamp_millis(F.lit(midnight + DAY_MS))))
    timed = arrived.withColumn("t", exact_time_ms("event_time")).where(F.col("t").isNotNull())
    new = timed.groupBy(*PASS).agg(F.min_by("city_id", "pass_seq").alias("city_id"), utc_day(F.first("t")).alias("day"))
    days = [r["day"] for r in timed.select(utc_day(F.col("t")).alias("day")).distinct().collect()]
    if is_written(spark, f"{root}/passes"):
        old = spark.read.parquet(f"{root}/passes").where((F.col("load_day") < F.lit(day)) & F.col("day").isin(days))
        new = new.join(old, [new[c].eqNullSafe(old[c]) for c in PASS], "left_anti")
    write(new, "passes", "day")
    loaded = spark.read.parquet(f"{root}/passes").where((F.col("load_day") <= F.lit(day)) & F.col("day").isin(days))
    totals = loaded.groupBy("city_id", "day").agg(
        F.count_distinct("load_day").cast("int").alias("revision"), F.max("load_day").alias("latest"),
        F.count(F.lit(1)).alias("passes"),
        F.count_distinct(F.when(F.col("car_id") != UNREAD_PLATE, F.col("car_id"))).alias("vehicles"),
        F.count_if(F.col("speed") > SPEEDING_KMH).alias("speeding"))
    write(totals.where(F.col("latest") == F.lit(day)).drop("latest"), "revisions")


def city_day_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily city totals, restated by each day's load of the feed, late records included.

    Columns ``city_id, day, load_day, revision, passes, vehicles, speeding``.
    """
    root = scratch_path(spark, "city-days")
    passes = read_table(spark, base_dir, "car_passes")
    arrived = passes.select(utc_day(F.unix_millis("arrival_ts")).alias("day")).distinct()
    for row in arrived.orderBy("day").collect():
        load_arrival_day(passes, row["day"], root)
    return spark.read.parquet(f"{root}/revisions").select(
        "city_id", "day", "load_day", "revision", "passes", "vehicles", "speeding")


# ---------------------------------------------------------------- lockouts
ACCOUNT_LOCKOUTS_SQL = """
WITH RECURSIVE f AS (
  SELECT user_name, event_ms, event_seq,
         lag(event_ms, 2) OVER (PARTITION BY user_name ORDER BY event_ms, event_seq) AS start_ms
  FROM login_events WHERE event_type = 'failed'),
c AS (SELECT user_name, start_ms, {'ms': event_ms, 'seq': event_seq} AS hit FROM f WHERE event_ms - start_ms < 10000),
l AS (SELECT user_name, min(hit) AS hit FROM c GROUP BY user_name
      UNION ALL
      SELECT l.user_name, min(c.hit) FROM l JOIN c ON c.user_name = l.user_name AND c.start_ms >= l.hit.ms + 900000
      GROUP BY l.user_name)
SELECT l.user_name, l.hit.ms AS locked_ms, count(*) FILTER (e.event_type = 'failed') AS failed_blocked,
       count(*) FILTER (e.event_type = 'success') AS success_blocked
FROM l LEFT JOIN login_events e ON e.user_name = l.user_name AND e.event_ms < l.hit.ms + 900000
     AND (e.event_ms > l.hit.ms OR (e.event_ms = l.hit.ms AND e.event_seq > l.hit.seq))
GROUP BY l.user_name, l.hit.ms
"""


def account_lockouts(spark: SparkSession, base_dir: str, within_ms: int = 10_000, lock_ms: int = 900_000) -> DataFrame:
    """Locks that three failed logins within ``within_ms`` would cause, and the attempts they would turn away.

    Columns ``user_name, locked_ms, failed_blocked, success_blocked``.  Each possible lock points to
    the first possible one after it ends.  The locks that really happen are those that a user's first one
    leads to; following pointers twice as far each round finds them in few rounds, for busy accounts too.
    """
    checkpoint_root(spark)
    logins = read_table(spark, base_dir, "login_events").where(
        F.col("event_type").isin("failed", "success")).select("user_name", "event_ms", "event_seq", "event_type")
    order, by_user = ["event_ms", "event_seq"], {"partition_by": ["user_name"]}
    before = lambda rows, name, value: scan(rows, order, [Scan(name, "nearest", F.col(value), inclusive=False)], **by_user)
    failed = before(before(logins.where("event_type = 'failed'"), "last", "event_ms"), "start", "last")
    locks = failed.where(F.col("event_ms") - F.col("start") < within_ms).select("user_name", "event_ms", "event_seq", "start")
    locks = locks.checkpoint()

    # A lock's end stands before the possible locks that start at the same time.
    ends = locks.select("user_name", (F.col("event_ms") + lock_ms).alias("time"), F.lit(0).alias("kind"), "event_ms", "event_seq")
    starts = locks.select("user_name", F.col("start").alias("time"), F.lit(1).alias("kind"), "event_ms", "event_seq")
    after = scan(ends.union(starts), ["time", "kind", *order], [Scan(
        "next", "nearest", F.when(F.col("kind") == 1, F.col("event_seq")), inclusive=False, reverse=True)], **by_user)
    steps = after.where("kind = 0 and next is not null").select(F.col("event_seq").alias("at"), "next").checkpoint()
    real = locks.groupBy("user_name").agg(F.min_by("event_seq", F.struct(*order)).alias("at")).select("at").checkpoint()
    while not steps.isEmpty():
        real = real.union(real.join(steps, "at").select("next")).checkpoint()
        further = steps.select(F.col("at").alias("next"), F.col("next").alias("further"))
        steps = steps.join(further, "next").select("at", F.col("further").alias("next")).checkpoint()

    real = real.select(F.col("at").alias("event_seq"), F.lit(True).alias("locks"))
    marked = logins.join(real, "event_seq", "left").withColumn("lock", F.when(F.col("locks"), F.col("event_ms")))
    held = before(marked, "locked_ms", "lock")
    turned = held.where(F.col("event_ms") < F.col("locked_ms") + lock_ms).groupBy("user_name", "locked_ms").agg(
        F.count_if(F.col("event_type") == "failed").alias("failed_blocked"),
        F.count_if(F.col("event_type") == "success").alias("success_blocked"))
    every = marked.where("locks").select("user_name", F.col("lock").alias("locked_ms"))
    return every.join(turned, ["user_name", "locked_ms"], "left").na.fill(0, ["failed_blocked", "success_blocked"])


# ---------------------------------------------------------------- speed records
CHECKPOINT_SPEED_RECORDS_SQL = f"""
WITH p AS (SELECT pass_seq, monitor_id, car_id, speed, max(speed) OVER (
                    PARTITION BY monitor_id ORDER BY pass_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
           FROM car_passes WHERE speed IS NOT NULL AND car_id <> '{UNREAD_PLATE}'),
r AS (SELECT * FROM p WHERE held IS NULL OR speed > held)
SELECT pass_seq, monitor_id, car_id, false AS is_add, held AS top_speed FROM r WHERE held IS NOT NULL
UNION ALL SELECT pass_seq, monitor_id, car_id, true, speed FROM r
"""


def checkpoint_speed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the speed record of each checkpoint changed: the record taken back and the one that replaces it.

    Columns ``pass_seq, monitor_id, car_id, is_add, top_speed``; ``car_id`` is the car that set the new record.
    """
    rows = read_table(spark, base_dir, "car_passes").where(F.col("speed").isNotNull() & (F.col("car_id") != UNREAD_PLATE))
    return aggregate_changelog(rows.select("pass_seq", "monitor_id", "car_id", "speed"), ["pass_seq"],
                               [Scan("top_speed", "max", F.col("speed"))], ["monitor_id"]).drop("speed")
