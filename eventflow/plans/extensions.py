"""Jobs built on the extension points: inline tables, scalar functions, caller code.

Every job here runs over the traffic, text or order tables, so its work grows
with them; the caller-supplied pieces (accumulators, resources, window functions,
stateful processors, split readers) are small and defined next to the job.
"""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import exact_time_ms, split_dropping_trailing, strict_long
from eventflow.operators import udf
from eventflow.operators.joins import broadcast_if_bounded
from eventflow.operators.udf import Accumulator, aggregate_with, apply_per_window
from eventflow.operators.windows import tumbling_start
from eventflow.plans.events import ORDER_TIMEOUT_SQL
from eventflow.plans.traffic import STATIC_CITY_LOOKUP_SQL, first_city_file
from eventflow.plans.words import TOKENIZE_LINES_SQL
from eventflow.session import scratch_path, table_path
from eventflow.sources.tables import read_table

# ---------------------------------------------------------------- inline table
# Speed bands used to classify passes: name, lowest and highest speed (km/h; None: no limit).
SPEED_BANDS = [
    ("stopped", None, 0),
    ("slow", 1, 59),
    ("normal", 60, 100),
    ("fast", 101, 120),
    ("speeding", 121, None),
]

INLINE_TABLE_SQL = """
WITH bands(band, lo, hi) AS (VALUES ('stopped', NULL, 0), ('slow', 1, 59), ('normal', 60, 100),
                                    ('fast', 101, 120), ('speeding', 121, NULL))
SELECT b.band, b.lo, b.hi, count(p.pass_seq) AS passes
FROM bands b LEFT JOIN car_passes p ON p.speed >= coalesce(b.lo, p.speed) AND p.speed <= coalesce(b.hi, p.speed)
GROUP BY b.band, b.lo, b.hi
"""


def inline_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passes per speed band, the bands given as literal rows in the job.

    Columns ``band, lo, hi, passes``; bands without passes count 0.  Passes are
    counted per speed first, so only one row per distinct speed meets the bands.
    """
    bands = spark.createDataFrame(SPEED_BANDS, "band string, lo long, hi long")
    per_speed = (read_table(spark, base_dir, "car_passes").where(F.col("speed").isNotNull())
                 .groupBy("speed").agg(F.count(F.lit(1)).alias("n")))
    joined = bands.join(broadcast_if_bounded(per_speed),
                        (F.col("speed") >= F.coalesce("lo", "speed"))
                        & (F.col("speed") <= F.coalesce("hi", "speed")), "left")
    return joined.groupBy("band", "lo", "hi").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("passes"))


# ---------------------------------------------------------------- scalar functions
SCALAR_FUNCTIONS_SQL = """
WITH r AS (
  SELECT file_name, line_no, line,
         CASE WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM camera_log WHERE line <> '' AND NOT starts_with(line, 'monitor_id')),
p AS (
  SELECT file_name, line_no, len(f) AS n_fields,
         replace(f[1], '''', '') AS monitor_id, replace(f[3], '''', '') AS car,
         CASE WHEN regexp_full_match(replace(f[5], '''', ''),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN epoch_ms(TRY_STRPTIME(replace(f[5], '''', ''), '%Y-%m-%d %H:%M:%S')) END AS t,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS speed
  FROM r)
SELECT file_name, line_no, n_fields, monitor_id, car, t AS event_ms,
       speed, speed % 7 AS speed_mod_7,
       coalesce(contains(car, '00000000'), false) AS unread_plate,
       coalesce(monitor_id = '0417', false) AS busy_checkpoint,
       CASE WHEN speed > 120 THEN 'speeding' WHEN speed IS NULL THEN 'unknown' ELSE 'ok' END AS verdict,
       CAST(t // 10000 * 10000 AS BIGINT) AS window_start_ms,
       CAST(t // 10000 * 10000 + 10000 AS BIGINT) AS window_end_ms,
       'car ' || coalesce(car, '') || ' at ' || coalesce(monitor_id, '') || ' speed '
         || coalesce(CAST(speed AS VARCHAR), 'n/a') AS message
FROM p
"""


def scalar_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scalar operation the jobs use, applied to the raw camera export lines.

    Splitting (trailing empty fields dropped), quote removal, strict casts,
    text-to-time parsing, integer arithmetic with the dividend's sign, literal
    containment and equality tests, conditionals, window bounds and message
    building.  Columns ``file_name, line_no, n_fields, monitor_id, car, event_ms,
    speed, speed_mod_7, unread_plate, busy_checkpoint, verdict, window_start_ms,
    window_end_ms, message``.
    """
    lines = read_table(spark, base_dir, "camera_log")
    rows = (lines.where((F.col("line") != "") & ~F.col("line").startswith("monitor_id"))
            .withColumn("f", split_dropping_trailing(F.col("line"), ",")))

    def unquote(i):
        return F.regexp_replace(F.get(F.col("f"), i), "'", "")

    parsed = rows.select(
        "file_name", "line_no", F.size("f").alias("n_fields"),
        unquote(0).alias("monitor_id"), unquote(2).alias("car"),
        exact_time_ms(unquote(4)).alias("event_ms"),
        strict_long(F.get(F.col("f"), 6)).alias("speed"))
    window_start = tumbling_start(F.col("event_ms"), 10_000)
    return parsed.select(
        "file_name", "line_no", "n_fields", "monitor_id", "car", "event_ms", "speed",
        (F.col("speed") % 7).alias("speed_mod_7"),
        F.coalesce(F.col("car").contains("00000000"), F.lit(False)).alias("unread_plate"),
        F.coalesce(F.col("monitor_id") == "0417", F.lit(False)).alias("busy_checkpoint"),
        F.when(F.col("speed") > 120, "speeding").when(F.col("speed").isNull(), "unknown")
        .otherwise("ok").alias("verdict"),
        window_start.alias("window_start_ms"),
        (window_start + 10_000).alias("window_end_ms"),
        F.concat(F.lit("car "), F.coalesce("car", F.lit("")), F.lit(" at "),
                 F.coalesce("monitor_id", F.lit("")), F.lit(" speed "),
                 F.coalesce(F.col("speed").cast("string"), F.lit("n/a"))).alias("message"))


# ---------------------------------------------------------------- custom aggregate
def _add_speeds(acc: tuple, rows: pa.RecordBatch) -> tuple:
    speeds = rows.column("speed").drop_null().to_numpy().astype(object)  # whole numbers of any size
    return (acc[0] + len(speeds), acc[1] + sum(speeds), acc[2] + sum(speeds * speeds))


def _speed_result(acc: tuple) -> tuple:
    n, total, squares = acc
    if n == 0:
        return (0, None, None)
    return (n, total / n, math.sqrt(float(squares * n - total * total) / float(n * n)))


# Mean and standard deviation of speeds, as a mergeable accumulator of exact
# integer (count, sum, sum of squares); partial accumulators merge by adding.
SPEED_MOMENTS = Accumulator(
    create=lambda: (0, 0, 0),
    add=None,
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1], a[2] + b[2]),
    result=_speed_result,
    add_rows=_add_speeds,
)

CUSTOM_AGGREGATE_SQL = """
WITH m AS (
  SELECT monitor_id, count(speed) AS n, CAST(sum(speed) AS HUGEINT) AS s,
         CAST(sum(CAST(speed AS HUGEINT) * speed) AS HUGEINT) AS q
  FROM car_passes GROUP BY monitor_id)
SELECT monitor_id, n AS readings,
       CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END AS mean_speed,
       CASE WHEN n > 0 THEN sqrt(CAST(q * n - s * s AS DOUBLE) / CAST(n * n AS DOUBLE)) END
         AS sd_speed
FROM m
"""


def custom_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed moments per checkpoint with a caller-defined accumulator.

    Columns ``monitor_id, readings, mean_speed, sd_speed``.  Each partition folds
    its rows into one accumulator per checkpoint before the shuffle, so the busiest
    checkpoint moves a handful of accumulators rather than its rows.
    """
    rows = read_table(spark, base_dir, "car_passes").select("monitor_id", "speed")
    return aggregate_with(rows, ["monitor_id"], ["speed"], SPEED_MOMENTS,
                          "readings long, mean_speed double, sd_speed double")


# ---------------------------------------------------------------- custom source
CUSTOM_SOURCE_SQL = "SELECT pass_seq, monitor_id, car_id, speed FROM car_passes"

SPLIT_SOURCE_NAME = "eventflow_row_ranges"


def custom_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the traffic table through a caller-supplied split reader (batch form).

    The table is a parquet file or a folder of part files; each row group is read by a
    task of its own.  The same source streams the part files as they arrive.  A table in
    a store that only Spark can open is first copied to the shared checkpoint folder.
    Columns ``pass_seq, monitor_id, car_id, speed``.
    """
    from eventflow.sources.custom import (
        make_split_source,
        open_store,
        parquet_batches,
        parquet_files,
        parquet_row_groups,
    )

    columns = ["pass_seq", "monitor_id", "car_id", "speed"]
    path = table_path(base_dir, "car_passes")
    try:
        open_store(path)
    except (OSError, ValueError):
        path = scratch_path(spark, "split-source")
        read_table(spark, base_dir, "car_passes").select(columns).write.parquet(path)
    source = make_split_source(SPLIT_SOURCE_NAME,
                               "pass_seq long, monitor_id string, car_id string, speed long",
                               parquet_files, parquet_row_groups, parquet_batches)
    spark.dataSource.register(source)
    return (spark.read.format(SPLIT_SOURCE_NAME)
            .option("path", path).option("columns", ",".join(columns)).load())


# ---------------------------------------------------------------- map with resource
def _city_file_resource(path: str):
    def open_resource() -> dict:
        import pyarrow.parquet as pq

        from eventflow.sources.custom import open_store

        store, folder = open_store(path)
        first = pq.read_table(folder, filesystem=store).to_pandas().sort_values("line_no")
        names: dict = {}
        for line in first["line"]:
            text = line[:-1] if line.endswith("\r") else line
            fields = text.rstrip(" ").split(" ") if text.rstrip(" ") else ([""] if text == "" else [])
            if len(fields) >= 2:
                names[fields[0]] = fields[1]
        return names
    return open_resource


def _attach_city(names: dict, batch: pd.DataFrame) -> pd.DataFrame:
    city = batch["city_id"].map(lambda c: names.get(c, "not found city") if c is not None
                                else "not found city")
    return pd.DataFrame({"pass_seq": batch["pass_seq"], "city_id": batch["city_id"], "city": city})


MAP_WITH_RESOURCE_SQL = STATIC_CITY_LOOKUP_SQL


def map_with_resource(spark: SparkSession, base_dir: str) -> DataFrame:
    """City names attached by a row function that loads the city file once per task.

    Columns ``pass_seq, city_id, city``; the same result as the static lookup,
    computed the way a per-task cached file is used.  Tasks open a copy of the first
    load only and need the memory to hold it; for a dimension too large for that, use the static lookup.
    """
    path = scratch_path(spark, "city-file")
    first_city_file(spark, base_dir).select("line_no", "line").coalesce(1).write.parquet(path)
    passes = read_table(spark, base_dir, "car_passes").select("pass_seq", "city_id")
    return udf.map_with_resource(passes, _city_file_resource(path),
                             _attach_city, "pass_seq long, city_id string, city string")


# ---------------------------------------------------------------- table function
TABLE_FUNCTION_SQL = f"SELECT line_no, token AS word, 1 AS cnt FROM ({TOKENIZE_LINES_SQL})"


def table_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """One (word, 1) per word of every line, from a caller's table function.

    Columns ``line_no, word, cnt``; words are split as in all word jobs.
    """
    from pyspark.sql.functions import udtf

    @udtf(returnType="word string, cnt int")
    class WordPairs:
        def eval(self, line: str):
            words = line.split(" ")
            while len(words) > 1 and words[-1] == "":
                words.pop()
            if words != [""] or line == "":
                for word in words:
                    yield word, 1

    return udf.table_function(read_table(spark, base_dir, "text_lines"), WordPairs, ["line"], keep=["line_no"])


# ---------------------------------------------------------------- window apply
WINDOW_APPLY_SQL = """
WITH p AS (
  SELECT city_id, speed,
         epoch_ms(TRY_STRPTIME(event_time, '%Y-%m-%d %H:%M:%S')) AS t
  FROM car_passes
  WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT city_id, CAST(t // 86400000 * 86400000 AS BIGINT) AS window_start_ms,
       CAST(t // 86400000 * 86400000 + 86400000 AS BIGINT) AS window_end_ms,
       count(*) AS passes, median(speed) AS median_speed
FROM p WHERE t IS NOT NULL GROUP BY city_id, t // 86400000
"""


def _window_summary(key: tuple, start: int, end: int, rows: pd.DataFrame) -> pd.DataFrame:
    speeds = rows["speed"].dropna()
    return pd.DataFrame([{
        "city_id": key[0], "window_start_ms": start, "window_end_ms": end,
        "passes": len(rows), "median_speed": float(speeds.median()) if len(speeds) else None,
    }])


def window_apply(spark: SparkSession, base_dir: str, size_ms: int = 86_400_000) -> DataFrame:
    """Daily windows per city handed whole to a function computing the median speed.

    Columns ``city_id, window_start_ms, window_end_ms, passes, median_speed`` (passes
    without a city form their own group).
    """
    passes = read_table(spark, base_dir, "car_passes")
    timed = (passes.withColumn("t", exact_time_ms(F.col("event_time")))
             .where(F.col("t").isNotNull()).select("city_id", "t", "speed"))
    return apply_per_window(timed, ["city_id"], "t", size_ms, _window_summary,
                            "city_id string, window_start_ms long, window_end_ms long, "
                            "passes long, median_speed double")


# ---------------------------------------------------------------- keyed process
# State store that keyed processors with timers run on.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Order events that share a key, and so the calls that a key takes.
EVENTS_PER_BLOCK = 1_000


KEYED_PROCESS_SQL = ORDER_TIMEOUT_SQL


def keyed_process(spark: SparkSession, base_dir: str, timeout_ms: int = 9_000) -> DataFrame:
    """Payment timeouts by a stateful processor with event-time timers over the order stream.

    Columns ``oid, status, create_ms, pay_ms``, the same rows as ``order_timeout``.  The recorded
    events are replayed as a stream; per order the processor keeps the creation time in keyed state
    until a timer passes its deadline.  Orders are keyed in blocks of about ``EVENTS_PER_BLOCK`` events,
    so the number of keys grows with the feed.  The end of the feed passes all deadlines that are left.
    """
    from eventflow.sources.files import watch_parquet_folder
    from eventflow.streaming.keyed import (
        ORDER_OUTPUT_SCHEMA,
        OrderTimeoutProcessor,
        order_block,
        recorded_order_feed,
        run_keyed,
    )
    from eventflow.streaming.word_count import start_with_conf

    root = scratch_path(spark, "keyed-process")
    feed = recorded_order_feed(read_table(spark, base_dir, "order_events"), timeout_ms)
    feed.write.parquet(f"{root}/feed")
    n_blocks = spark.read.schema(feed.schema).parquet(f"{root}/feed").count() // EVENTS_PER_BLOCK + 1
    events = (watch_parquet_folder(spark, f"{root}/feed", feed.schema)
              .withColumn("block", order_block("oid", n_blocks)))
    out = run_keyed(events, "block", OrderTimeoutProcessor(timeout_ms), ORDER_OUTPUT_SCHEMA,
                    event_time_col="feed_ts")
    writer = (out.writeStream.format("parquet").option("path", f"{root}/out")
              .option("checkpointLocation", f"{root}/checkpoint").outputMode("append")
              .trigger(availableNow=True))
    query = start_with_conf(writer, spark, {
        "spark.sql.shuffle.partitions": 2 * spark.sparkContext.defaultParallelism,
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    })
    query.awaitTermination()
    return spark.read.schema(ORDER_OUTPUT_SCHEMA).parquet(f"{root}/out")
