"""Jobs on the live traffic and order feeds, run as streams that can be stopped and resumed.

Each job has a ``start_`` function for a stream of feed records in arrival order, and a function of
``(spark, base_dir)`` that runs it over the recorded feed to its end and returns what is stored.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.text import exact_time_ms
from eventflow.operators.lookups import DEFAULT_CITY, parse_key_value_lines
from eventflow.operators.ordering import Scan
from eventflow.operators.watermark import window_start
from eventflow.plans.traffic import BROADCAST_CITY_LOOKUP_SQL, SPEEDING_KMH, TIMED_PASSES_SQL, UNREAD_PLATE
from eventflow.session import scratch_path
from eventflow.sources.files import watch_table_files
from eventflow.sources.tables import read_table
from eventflow.streaming.dimensions import VersionedDimension
from eventflow.streaming.running import RunningBlocks, RunningScan, RunningSessions, start_steps, write_batches
from eventflow.streaming.sinks import UpsertLog, is_written

HOUR_MS = 3_600_000


def _timed(passes: DataFrame) -> DataFrame:
    return passes.withColumn("t", exact_time_ms("event_time")).where("t is not null")


# ---------------------------------------------------------------- figures per car
LIVE_RUNNING_SPEEDS_SQL = """
SELECT pass_seq, car_id, speed, lag(speed) OVER w AS prev_speed, max(speed) OVER w AS max_speed,
       CAST(sum(speed) OVER w AS BIGINT) AS total_speed
FROM car_passes WHERE speed IS NOT NULL
WINDOW w AS (PARTITION BY car_id ORDER BY pass_seq)
"""


def start_running_speeds(passes: DataFrame, root: str, available_now: bool = False) -> StreamingQuery:
    """After each reading, the car's previous, highest and total speed, stored below ``<root>/speeds``.

    Columns ``pass_seq, car_id, speed, prev_speed, max_speed, total_speed``.
    """
    speed = F.col("speed")
    figures = RunningScan(f"{root}/state", ["pass_seq"], [
        Scan("prev_speed", "nearest", speed, inclusive=False), Scan("max_speed", "max", speed),
        Scan("total_speed", "sum", speed)], ["car_id"])
    store = write_batches(f"{root}/speeds")
    readings = passes.where("speed is not null").select("pass_seq", "car_id", "speed")
    return start_steps(readings, lambda batch, i: store(figures.apply(batch, i), i), f"{root}/checkpoint", available_now)


def live_running_speeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous, highest and total speed of the car after each reading of the recorded feed."""
    root = scratch_path(spark, "running-speeds")
    start_running_speeds(watch_table_files(spark, base_dir, "car_passes"), root, available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/speeds").drop("batch_id")


# ---------------------------------------------------------------- hourly archive
LIVE_TRAFFIC_ARCHIVE_SQL = f"""
WITH p AS (SELECT *, max(t) OVER (ORDER BY pass_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
           FROM ({TIMED_PASSES_SQL}) WHERE t IS NOT NULL),
m AS (SELECT *, coalesce(newest >= t // {HOUR_MS} * {HOUR_MS} + {HOUR_MS} + 5000, false) AS late FROM p)
SELECT pass_seq, monitor_id, car_id, event_time, speed, city_id,
       strftime(make_timestamp(t * 1000), '%Y-%m-%d--%H') AS bucket, late
FROM m QUALIFY late OR row_number() OVER (PARTITION BY late, monitor_id, car_id, event_time, speed ORDER BY pass_seq) = 1
"""


def start_traffic_archive(passes: DataFrame, root: str, delay_ms: int = 5_000, available_now: bool = False
                          ) -> StreamingQuery:
    """Archive readings by the hour of their event time, each once, in ``<root>/hours/bucket=<hour>``.

    An hour closes once a reading ``delay_ms`` past its end has come in.  Readings for a closed hour go
    to ``<root>/late`` instead, redelivered ones too.
    """
    newest = RunningScan(f"{root}/state", ["pass_seq"], [Scan("newest", "max", F.col("t"), inclusive=False)])
    same = ["monitor_id", "car_id", "event_time"]
    keep_hours, keep_late = write_batches(f"{root}/hours", ["bucket"]), write_batches(f"{root}/late")

    def archive(batch: DataFrame, batch_id: int) -> None:
        # The ordered scan goes over the batch several times.  On disk, the batch takes no memory from its tasks.
        batch.persist(StorageLevel.DISK_ONLY)
        end = window_start(F.col("t"), HOUR_MS) + HOUR_MS
        bucket = F.date_format(F.timestamp_millis("t"), "yyyy-MM-dd--HH")
        marked = newest.apply(batch, batch_id).select(
            *batch.columns, bucket.alias("bucket"), F.coalesce(F.col("newest") >= end + delay_ms, F.lit(False)).alias("late"))
        marked.persist()
        columns = [c for c in marked.columns if c not in {"t", "late"}]
        keep_late(marked.where("late").select(columns), batch_id)
        batch.unpersist()
        first = F.min_by(F.struct(*columns), "pass_seq").alias("first")
        readings = marked.where("not late").groupBy(*same, "speed").agg(first).select("first.*")
        if batch_id and is_written(batch.sparkSession, f"{root}/hours"):
            # Only folders of hours that this batch adds to are read again.
            before = batch.sparkSession.read.parquet(f"{root}/hours").where(F.col("batch_id") < batch_id)
            before = before.select(F.col("bucket").cast("string").alias("bucket"), *same, "speed")
            readings = readings.join(before, [readings[c] == before[c] for c in ("bucket", *same)]
                                     + [readings["speed"].eqNullSafe(before["speed"])], "left_anti")
        keep_hours(readings, batch_id)
        marked.unpersist()

    return start_steps(_timed(passes).drop("arrival_ts"), archive, f"{root}/checkpoint", available_now)


def live_traffic_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the recorded feed and return all archived and late readings.

    Columns ``pass_seq, monitor_id, car_id, event_time, speed, city_id, bucket, late``.
    """
    root = scratch_path(spark, "traffic-archive")
    start_traffic_archive(watch_table_files(spark, base_dir, "car_passes"), root, available_now=True).awaitTermination()
    columns = ["pass_seq", "monitor_id", "car_id", "event_time", "speed", "city_id", F.col("bucket").cast("string").alias("bucket")]
    return (spark.read.parquet(f"{root}/hours").select(*columns, F.lit(False).alias("late"))
            .unionByName(spark.read.parquet(f"{root}/late").select(*columns, F.lit(True).alias("late"))))


# ---------------------------------------------------------------- last sighting
VEHICLE_LAST_SEEN_SQL = f"""
WITH p AS (SELECT * FROM ({TIMED_PASSES_SQL}) WHERE t IS NOT NULL AND car_id <> '{UNREAD_PLATE}'),
f AS (SELECT car_id, min(t) AS first_ms, max(speed) AS top_speed, count(DISTINCT monitor_id) AS checkpoints
      FROM p GROUP BY car_id),
l AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY t DESC, monitor_id DESC, pass_seq) = 1)
SELECT car_id, t AS last_ms, monitor_id, city_id, speed, first_ms, top_speed, checkpoints FROM l JOIN f USING (car_id)
"""


def start_last_seen(passes: DataFrame, root: str, available_now: bool = False) -> tuple[StreamingQuery, UpsertLog]:
    """Keep a table with one row per car: its latest sighting and its figures so far.

    The figures live in the stream's state store; each micro-batch updates the rows of the cars
    it saw.  Returns the query and the table.
    """
    columns = ["last_ms", "monitor_id", "city_id", "speed", "first_ms", "top_speed", "checkpoints"]
    table = UpsertLog(f"{root}/cars", ["car_id"], columns)
    seen = _timed(passes).where(F.col("car_id") != UNREAD_PLATE)
    latest = F.max(F.struct("t", "monitor_id", (-F.col("pass_seq")).alias("order"), "city_id", "speed")).alias("latest")
    cars = seen.groupBy("car_id").agg(latest, F.min("t").alias("first_ms"), F.max("speed").alias("top_speed"),
                                      F.size(F.collect_set("monitor_id")).cast("long").alias("checkpoints"))
    rows = cars.select("car_id", F.col("latest.t").alias("last_ms"), "latest.monitor_id", "latest.city_id", "latest.speed",
                       "first_ms", "top_speed", "checkpoints")
    writer = (rows.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
              .foreachBatch(table.write))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start(), table


def vehicle_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where and when each car was last seen once the recorded feed has been read, and its figures."""
    query, table = start_last_seen(watch_table_files(spark, base_dir, "car_passes"), scratch_path(spark, "last-seen"),
                                   available_now=True)
    query.awaitTermination()
    return table.current(spark)


# ---------------------------------------------------------------- orders per status
STATUSES = ("create", "pay", "cancel")

ORDER_STATUS_COUNTS_SQL = """
WITH e AS (SELECT event_seq, oid, list_position(['create', 'pay', 'cancel'], event_type) AS rank FROM order_events
           WHERE event_type IN ('create', 'pay', 'cancel')),
b AS (SELECT *, coalesce(max(rank) OVER (PARTITION BY oid ORDER BY event_seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held FROM e),
m AS (SELECT event_seq, rank AS place, 1 AS change FROM b WHERE rank > held
      UNION ALL SELECT event_seq, held, -1 FROM b WHERE rank > held AND held > 0),
c AS (SELECT *, sum(change) OVER (PARTITION BY place ORDER BY event_seq) AS n FROM m),
o AS (SELECT event_seq, place, false AS is_add, n - change AS orders FROM c
      UNION ALL SELECT event_seq, place, true, n FROM c)
SELECT event_seq, ['create', 'pay', 'cancel'][place] AS status, is_add, CAST(orders AS BIGINT) AS orders FROM o WHERE orders > 0
"""


def start_status_counts(events: DataFrame, root: str, available_now: bool = False) -> StreamingQuery:
    """Count orders per status, as a changelog below ``<root>/changes``.

    An order has the furthest status it has reached.  Each move takes back the counts it changes and adds the new
    ones: ``event_seq, status, is_add, orders``.  Counts of zero are neither taken back nor added.
    """
    step = F.array_position(F.array(*[F.lit(s) for s in STATUSES]), F.col("event_type"))
    reached = RunningScan(f"{root}/orders", ["event_seq"], [Scan("held", "max", F.col("step"), inclusive=False)], ["oid"])
    counted = RunningScan(f"{root}/counts", ["event_seq"], [Scan("orders", "sum", F.col("change"))], ["status"])
    store = write_batches(f"{root}/changes")

    def count(batch: DataFrame, batch_id: int) -> None:
        moved = reached.apply(batch, batch_id).where(F.col("step") > F.coalesce("held", F.lit(0)))
        move = lambda at, change: F.struct(F.get(F.array(*[F.lit(s) for s in STATUSES]), at.cast("int") - 1).alias("status"),
                                           F.lit(change).cast("long").alias("change"))
        changes = moved.select("event_seq", F.explode(F.filter(F.array(
            move(F.col("step"), 1), move(F.col("held"), -1)), lambda x: x["status"].isNotNull())).alias("move")).select(
            "event_seq", "move.*")
        counts = counted.apply(changes, batch_id)
        line = lambda is_add, orders: F.struct(F.lit(is_add).alias("is_add"), orders.alias("orders"))
        store(counts.select("event_seq", "status", F.explode(F.array(
            line(False, F.col("orders") - F.col("change")), line(True, F.col("orders")))).alias("line"))
            .select("event_seq", "status", "line.*").where("orders > 0"), batch_id)

    known = events.select("event_seq", "oid", step.alias("step")).where("step > 0")
    return start_steps(known, count, f"{root}/checkpoint", available_now)


def order_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog of the number of orders per status over the recorded order events."""
    root = scratch_path(spark, "status-counts")
    start_status_counts(watch_table_files(spark, base_dir, "order_events"), root, available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/changes").drop("batch_id")


# ---------------------------------------------------------------- speeding notices
LIVE_SPEEDING_NOTICES_SQL = f"""
SELECT p.pass_seq, p.monitor_id, p.car_id, p.speed, b.city
FROM car_passes p JOIN ({BROADCAST_CITY_LOOKUP_SQL}) b USING (pass_seq)
WHERE p.speed > {SPEEDING_KMH} AND p.car_id <> '{UNREAD_PLATE}'
"""


def start_speeding_notices(passes: DataFrame, messages: DataFrame, root: str, available_now: bool = False
                           ) -> StreamingQuery:
    """A notice for each speeding reading, with its city's name of that time, below ``<root>/notices``.

    ``messages`` is the stream of city names, read from its earliest message.  Both streams share one
    checkpoint, so a micro-batch that runs again has the same readings and the same names.  Columns
    ``pass_seq, monitor_id, car_id, speed, city``.
    """
    names = VersionedDimension(f"{root}/names", "city_id", "city", "feed_ts", "feed_offset")
    store = write_batches(f"{root}/notices")
    fast = passes.where((F.col("speed") > SPEEDING_KMH) & (F.col("car_id") != UNREAD_PLATE)).select(
        F.lit(False).alias("is_name"), "pass_seq", "monitor_id", "car_id", "speed", "city_id", "arrival_ts")
    updates = parse_key_value_lines(messages, strip_cr=False).select(
        F.lit(True).alias("is_name"), "city_id", "city", "feed_ts", "feed_offset")

    def notify(batch: DataFrame, batch_id: int) -> None:
        readings = batch.where("not is_name").drop("city")
        named = names.attach(readings, batch.where("is_name"), batch_id, "arrival_ts", DEFAULT_CITY)
        store(named.select("pass_seq", "monitor_id", "car_id", "speed", "city"), batch_id)

    return start_steps(fast.unionByName(updates, allowMissingColumns=True), notify, f"{root}/checkpoint", available_now)


def live_speeding_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speeding notices of the recorded feed, each with the city name that held when the reading came in."""
    root = scratch_path(spark, "speeding-notices")
    start_speeding_notices(watch_table_files(spark, base_dir, "car_passes"), watch_table_files(spark, base_dir, "city_feed"),
                           root, available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/notices").drop("batch_id")


# ---------------------------------------------------------------- login sessions
LIVE_LOGIN_SESSIONS_SQL = """
WITH e AS (SELECT *, coalesce(abs(event_ms - lag(event_ms) OVER w) <= 600000, false) AS goes_on FROM login_events
           WHERE event_ms IS NOT NULL WINDOW w AS (PARTITION BY user_name ORDER BY event_seq)),
n AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY user_name ORDER BY event_seq) AS session_no FROM e)
SELECT user_name, session_no, arg_min(event_ms, event_seq) AS start_ms, arg_max(event_ms, event_seq) + 600000 AS end_ms,
       count(*) AS attempts, count(*) FILTER (event_type = 'failed') AS failures
FROM n GROUP BY user_name, session_no
"""


def start_login_sessions(events: DataFrame, root: str, gap_ms: int = 600_000, available_now: bool = False
                         ) -> tuple[StreamingQuery, RunningSessions]:
    """Keep a table of each user's login sessions: attempts with pauses of at most ``gap_ms``.

    Returns the query and the sessions; the open ones grow with each micro-batch.
    """
    one = F.lit(1).cast("long")
    sessions = RunningSessions(f"{root}/state", ["event_seq"], "event_ms", gap_ms, {
        "attempts": one, "failures": F.when(F.col("event_type") == "failed", one).otherwise(0)}, ["user_name"])
    known = events.where("event_ms is not null").select("event_seq", "user_name", "event_ms", "event_type")
    return start_steps(known, sessions.apply, f"{root}/checkpoint", available_now), sessions


def live_login_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login sessions per user over the recorded events, to tell bursts of attempts from single ones.

    Columns ``user_name, session_no, start_ms, end_ms, attempts, failures``; a session ends ten minutes
    after its last attempt.
    """
    query, sessions = start_login_sessions(watch_table_files(spark, base_dir, "login_events"),
                                           scratch_path(spark, "login-sessions"), available_now=True)
    query.awaitTermination()
    return login_session_rows(sessions.sessions(spark))


def login_session_rows(sessions: DataFrame) -> DataFrame:
    """The stored sessions with the columns of :func:`live_login_sessions`."""
    return sessions.select("user_name", "session_no", F.col("session_start").alias("start_ms"),
                           F.col("session_end").alias("end_ms"), "attempts", "failures")


# ---------------------------------------------------------------- blocks of readings
LIVE_READING_BLOCKS_SQL = f"""
WITH p AS (SELECT *, (row_number() OVER (ORDER BY pass_seq) - 1) // 100 + 1 AS block_no FROM car_passes)
SELECT block_no, min(pass_seq) AS first_pass, max(pass_seq) AS last_pass, count(DISTINCT monitor_id) AS checkpoints,
       count(*) FILTER (car_id = '{UNREAD_PLATE}') AS unread, count(*) FILTER (speed > {SPEEDING_KMH}) AS speeding
FROM p GROUP BY block_no HAVING count(*) = 100
"""


def start_reading_blocks(passes: DataFrame, root: str, size: int = 100, available_now: bool = False) -> StreamingQuery:
    """A summary of every ``size`` consecutive readings, below ``<root>/blocks``, once the block is complete.

    Columns ``block_no, first_pass, last_pass, checkpoints, unread, speeding``.
    """
    blocks, store = RunningBlocks(f"{root}/state", ["pass_seq"], size), write_batches(f"{root}/blocks")

    def summarise(batch: DataFrame, batch_id: int) -> None:
        store(blocks.apply(batch, batch_id).groupBy("block_no").agg(
            F.min("pass_seq").alias("first_pass"), F.max("pass_seq").alias("last_pass"),
            F.countDistinct("monitor_id").alias("checkpoints"), F.count_if(F.col("car_id") == UNREAD_PLATE).alias("unread"),
            F.count_if(F.col("speed") > SPEEDING_KMH).alias("speeding")), batch_id)

    return start_steps(passes.select("pass_seq", "monitor_id", "car_id", "speed"), summarise, f"{root}/checkpoint",
                       available_now)


def live_reading_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summaries of every 100 readings of the recorded feed, to see unread plates and speeding at even load."""
    root = scratch_path(spark, "reading-blocks")
    start_reading_blocks(watch_table_files(spark, base_dir, "car_passes"), root, available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/blocks").drop("batch_id")
