"""Live jobs: stopped, resumed and repeated micro-batches give the rows of one pass over the whole feed."""

import glob
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventflow.plans import live
from eventflow.plans.timed import SESSION_ALL_LINES_SQL
from eventflow.sources.files import watch_parquet_folder
from eventflow.streaming.dimensions import ReloadingDimension
from eventflow.streaming.keyed import delayed_alerts
from eventflow.streaming.running import RunningSessions, start_steps, write_batches
from eventflow.streaming.word_count import start_with_conf
from helpers import assert_same_rows, duck

HOURS = ["pass_seq", "monitor_id", "car_id", "event_time", "speed", "city_id", "bucket"]


def stored_archive(spark, root):
    rows = [spark.read.parquet(f"{root}/{part}").select(*HOURS[:-1], F.col("bucket").cast("string"), F.lit(part == "late"))
            for part in ("hours", "late")]
    return rows[0].union(rows[1])


JOBS = {
    "running_speeds": ("car_passes", "pass_seq", live.start_running_speeds, live.LIVE_RUNNING_SPEEDS_SQL,
                       lambda spark, root: spark.read.parquet(f"{root}/speeds").drop("batch_id")),
    "archive": ("car_passes", "pass_seq", live.start_traffic_archive, live.LIVE_TRAFFIC_ARCHIVE_SQL, stored_archive),
    "last_seen": ("car_passes", "pass_seq", lambda *args, **kw: live.start_last_seen(*args, **kw)[0],
                  live.VEHICLE_LAST_SEEN_SQL, None),
    "status_counts": ("order_events", "event_seq", live.start_status_counts, live.ORDER_STATUS_COUNTS_SQL,
                      lambda spark, root: spark.read.parquet(f"{root}/changes").drop("batch_id")),
    "login_sessions": ("login_events", "event_seq", lambda *args, **kw: live.start_login_sessions(*args, **kw)[0],
                       live.LIVE_LOGIN_SESSIONS_SQL, lambda spark, root: live.login_session_rows(live.UpsertLog(
                           f"{root}/state/sessions", ["user_name", "session_no"],
                           ["session_start", "session_end", "attempts", "failures"]).current(spark))),
    "reading_blocks": ("car_passes", "pass_seq", live.start_reading_blocks, live.LIVE_READING_BLOCKS_SQL,
                       lambda spark, root: spark.read.parquet(f"{root}/blocks").drop("batch_id")),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_restarts_and_repeated_batches_change_nothing(spark, small_dir, scratch_dir, name):
    table, order, start, sql, stored = JOBS[name]
    feed = pq.read_table(os.path.join(small_dir, f"{table}.parquet")).sort_by(order)
    watched, root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    os.makedirs(watched)
    step = -(-feed.num_rows // 4)
    schema = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).schema
    for upto in (2, 4):
        for i in range(upto - 2, upto):
            path = os.path.join(watched, f"part-{i}.parquet")
            pq.write_table(feed.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        for again in range(2):
            if again:
                # As after a crash between writing the last micro-batch and recording it.
                last = max(int(os.path.basename(p)) for p in glob.glob(f"{root}/checkpoint/commits/[0-9]*"))
                for name_of_last in (f"{last}", f".{last}.crc"):
                    os.remove(f"{root}/checkpoint/commits/{name_of_last}")
            rows = watch_parquet_folder(spark, watched, schema, max_files_per_trigger=1)
            start(rows, root, available_now=True).awaitTermination()
    if stored is None:
        columns = ["last_ms", "monitor_id", "city_id", "speed", "first_ms", "top_speed", "checkpoints"]
        stored = lambda spark, root: live.UpsertLog(f"{root}/cars", ["car_id"], columns).current(spark)
    assert_same_rows(stored(spark, root), duck(small_dir), sql)


def test_archive_reads_each_record_once(spark, scratch_dir):
    # Passes made up for the test: a redelivered one, null fields, a time that can't be read, and one for a closed hour.
    rows = [(1, "1", "A", "2024-05-06 10:00:00", 50, "7"), (2, "1", "A", "2024-05-06 10:00:00", 50, None),
            (3, "1", "B", "2024-05-06 10:59:59", None, "7"), (4, "1", "B", "2024-05-06 10:59:59", None, "7"),
            (5, "2", None, None, 60, "7"), (6, "2", "C", "no time", 60, "7"), (7, "2", "C", "2024-05-06 11:00:05", 60, None),
            (8, "2", None, "2024-05-06 10:30:00", 60, "7"), (9, "2", None, "2024-05-06 11:30:00", None, None)]
    watched, root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    schema = "pass_seq long, monitor_id string, car_id string, event_time string, speed long, city_id string"
    spark.createDataFrame(rows, schema).withColumn("arrival_ts", F.current_timestamp()).coalesce(1).write.parquet(watched)
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    feed = watch_parquet_folder(spark, watched, f"{schema}, arrival_ts timestamp")
    feed = feed.withColumn("event_time", F.udf(counted, "string").asNondeterministic()("event_time"))
    live.start_traffic_archive(feed, root, available_now=True).awaitTermination()
    assert sorted((r[0], r[-2], r[-1]) for r in stored_archive(spark, root).collect()) == [
        (1, "2024-05-06--10", False), (3, "2024-05-06--10", False), (7, "2024-05-06--11", False),
        (8, "2024-05-06--10", True), (9, "2024-05-06--11", False)]
    assert read.value == len(rows)


def test_later_names_never_change_earlier_notices(spark, small_dir, scratch_dir):
    """Two streams, cut at the same times, give the rows of the whole feeds; a name that comes too late is too late."""
    feeds = {"car_passes": "arrival_ts", "city_feed": "feed_ts"}
    tables = {name: spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")) for name in feeds}
    root = os.path.join(scratch_dir, "out")

    def run():
        passes, messages = (watch_parquet_folder(spark, os.path.join(scratch_dir, name), tables[name].schema) for name in feeds)
        live.start_speeding_notices(passes, messages, root, available_now=True).awaitTermination()
        return spark.read.parquet(f"{root}/notices").drop("batch_id")

    for since, until in (("2024-01-01", "2024-05-08 12:00:00"), ("2024-05-08 12:00:00", "2025-01-01")):
        for name, at in feeds.items():
            part = tables[name].where((F.col(at) >= since) & (F.col(at) < until))
            part.coalesce(1).write.mode("append").parquet(os.path.join(scratch_dir, name))
        found = run()
    assert_same_rows(found, duck(small_dir), live.LIVE_SPEEDING_NOTICES_SQL)
    # A message made up for the test: it renames every city from the first day on, but arrives last.
    renamed = tables["car_passes"].select("city_id").distinct().where("city_id is not null").select(
        F.lit(1 << 40).alias("feed_offset"), F.to_timestamp(F.lit("2024-05-06")).alias("feed_ts"),
        F.concat("city_id", F.lit(" Renamed")).alias("line"))
    renamed = renamed.select(*[F.col(c.name).cast(c.dataType) for c in tables["city_feed"].schema])
    renamed.coalesce(1).write.mode("append").parquet(os.path.join(scratch_dir, "city_feed"))
    last = tables["car_passes"].where("speed > 120 and city_id is not null and car_id <> '00000000'").limit(1)
    last.withColumn("pass_seq", F.lit(-1).cast("long")).coalesce(1).write.mode("append").parquet(
        os.path.join(scratch_dir, "car_passes"))
    found = run()
    assert [r["city"] for r in found.where("pass_seq = -1").collect()] == ["Renamed"]
    assert_same_rows(found.where("pass_seq <> -1"), duck(small_dir), live.LIVE_SPEEDING_NOTICES_SQL)


def test_sessions_of_all_lines_over_several_batches(spark, small_dir, scratch_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "timed_lines.parquet")).select(
        "line_seq", "line", F.unix_millis("arrival_ts").alias("pt")).orderBy("line_seq").toPandas()
    sessions = RunningSessions(os.path.join(scratch_dir, "state"), ["line_seq"], "pt", 10_000, {"n": F.lit(1).cast("long")})
    store = write_batches(os.path.join(scratch_dir, "rows"))
    cuts = [0, 7, 8, len(lines) // 2, len(lines) // 2, len(lines)]
    schema = "line_seq long, line string, pt long"
    for i, (start, stop) in enumerate(zip(cuts, cuts[1:])):
        batch = spark.createDataFrame(list(lines[start:stop].itertuples(index=False, name=None)), schema)
        store(sessions.apply(batch, i), i)
    rows = spark.read.parquet(os.path.join(scratch_dir, "rows"))
    found = rows.join(sessions.sessions(spark), "session_no").select("line_seq", "session_start", "session_end", "line")
    assert_same_rows(found, duck(small_dir), SESSION_ALL_LINES_SQL)


def test_reloaded_names_apply_to_later_rows_only(spark, scratch_dir):
    watched, root, now = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out"), [0.0]
    versions = [[("1", "Aa"), ("2", "Bb")], [("1", "New")], [("1", "Too soon")]]
    load = lambda spark: spark.createDataFrame(versions.pop(0), "city_id string, city string")
    names = ReloadingDimension(load, os.path.join(root, "names"), "city_id", "city", 60, clock=lambda: now[0])
    store = write_batches(f"{root}/rows")
    for turn in range(3):
        spark.createDataFrame([(turn, c) for c in ("1", "2", "3", None)], "turn int, city_id string").coalesce(1).write.mode(
            "append").parquet(watched)
        rows = watch_parquet_folder(spark, watched, "turn int, city_id string")
        start_steps(rows, lambda batch, i: store(names.attach(batch, i, "?"), i), f"{root}/checkpoint", True).awaitTermination()
        now[0] += 60 if turn == 0 else 1
    found = spark.read.parquet(f"{root}/rows").orderBy("turn", F.col("city_id").asc_nulls_last()).collect()
    assert [[r["city"] for r in found if r["turn"] == turn] for turn in range(3)] == [
        ["Aa", "Bb", "?", "?"], ["New", "Bb", "?", "?"], ["New", "Bb", "?", "?"]]


def test_alert_comes_two_seconds_after_the_reading(spark, scratch_dir):
    watched, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    spark.createDataFrame([("A",), ("A",), ("B",)], "car_id string").coalesce(1).write.parquet(watched)
    started = time.time() * 1000
    alerts = delayed_alerts(watch_parquet_folder(spark, watched, "car_id string"), "car_id")
    writer = (alerts.writeStream.option("checkpointLocation", os.path.join(scratch_dir, "state"))
              .trigger(processingTime="500 milliseconds").foreachBatch(write_batches(out)))
    query = start_with_conf(writer, spark, {"spark.sql.shuffle.partitions": 2, "spark.sql.streaming.stateStore.providerClass":
                            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"})
    try:
        rows = []
        while len(rows) < 2 and time.time() * 1000 < started + 90_000:
            time.sleep(1)
            rows = spark.read.schema("key string, due_ms long").parquet(out).collect() if os.path.isdir(out) else []
    finally:
        query.stop()
    assert sorted(r["key"] for r in rows) == ["A", "B"]
    assert all(r["due_ms"] >= started + 2000 for r in rows)
