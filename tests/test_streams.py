"""Streaming jobs: restarts resume exactly, streams agree with batch results."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventflow.operators.words import tokenize
from eventflow.plans import tables
from eventflow.plans.streams import start_count_files
from eventflow.sources.files import watch_parquet_folder
from eventflow.streaming.sinks import UpsertLog
from eventflow.streaming.word_count import start_running_counts, start_word_totals


def _split_lines(src_dir, dst, parts):
    """Copy text_lines into ``parts`` parquet files so a stream sees them arrive."""
    table = pq.read_table(os.path.join(src_dir, "text_lines.parquet"))
    step = -(-table.num_rows // parts)
    os.makedirs(dst, exist_ok=True)
    files = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        files.append((path, table.slice(i * step, step)))
    return files, table.schema


def _batch_counts(spark, base):
    lines = spark.read.parquet(os.path.join(base, "text_lines.parquet"))
    toks = tokenize(lines, token_col="word")
    return {r["word"]: r["count"] for r in toks.groupBy("word").count().collect()}


def test_resumed_totals_equal_uninterrupted_count(spark, odd_dir, scratch_dir):
    watched = os.path.join(scratch_dir, "in")
    files, schema = _split_lines(odd_dir, watched, 3)
    log = UpsertLog(os.path.join(scratch_dir, "totals"), ["word"], ["cnt"])
    ckpt = os.path.join(scratch_dir, "ckpt")
    spark_schema = spark.read.parquet(os.path.join(odd_dir, "text_lines.parquet")).schema
    for upto in (1, 3, 3):
        for path, part in files[:upto]:
            if not os.path.exists(path):
                pq.write_table(part, path)
        lines = watch_parquet_folder(spark, watched, spark_schema, max_files_per_trigger=1)
        start_word_totals(lines, log.write, ckpt, available_now=True).awaitTermination()
    got = {r["word"]: r["cnt"] for r in log.current(spark).collect()}
    assert got == _batch_counts(spark, odd_dir)


def test_stream_running_counts_continue_across_batches(spark, odd_dir, scratch_dir):
    watched = os.path.join(scratch_dir, "in")
    files, _ = _split_lines(odd_dir, watched, 3)
    for path, part in files:
        pq.write_table(part, path)
    spark_schema = spark.read.parquet(os.path.join(odd_dir, "text_lines.parquet")).schema
    out = os.path.join(scratch_dir, "emitted")
    state = UpsertLog(os.path.join(scratch_dir, "state"), ["word"], ["cnt"])

    def emit(df, batch_id):
        df.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    lines = watch_parquet_folder(spark, watched, spark_schema, max_files_per_trigger=1)
    start_running_counts(lines, emit, state, os.path.join(scratch_dir, "ckpt"),
                         ["line_no"], available_now=True).awaitTermination()
    emitted = spark.read.parquet(out)
    per_word = emitted.groupBy("word").agg(F.count("*").alias("n"), F.max("cnt").alias("mx"),
                                           F.countDistinct("cnt").alias("d"))
    assert per_word.where("n != mx or d != n").count() == 0
    totals = {r["word"]: r["n"] for r in per_word.collect()}
    assert totals == _batch_counts(spark, odd_dir)


def test_count_files_hold_each_line_once_after_restarts(spark, odd_dir, scratch_dir):
    watched, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    files, _ = _split_lines(odd_dir, watched, 3)
    schema = spark.read.parquet(os.path.join(odd_dir, "text_lines.parquet")).schema
    for upto in (1, 3):
        for i, (path, part) in enumerate(files[:upto]):
            pq.write_table(part, path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        start_count_files(watch_parquet_folder(spark, watched, schema, max_files_per_trigger=1), root,
                          available_now=True)[1].awaitTermination()
        if upto == 1:
            # As after a crash between writing the files and saving the progress.
            for name in ("0", ".0.crc"):
                os.remove(f"{root}/file-progress/commits/{name}")
    lines = sorted(r["value"] for r in spark.read.text(f"{root}/files", lineSep="\n").collect())
    assert lines == sorted(f"({word},{i})" for word, n in _batch_counts(spark, odd_dir).items() for i in range(1, n + 1))


def test_score_stream_equals_batch(spark, odd_dir, scratch_dir):
    watched = os.path.join(scratch_dir, "scores")
    os.makedirs(watched)
    table = pq.read_table(os.path.join(odd_dir, "score_lines.parquet"))
    pq.write_table(table.slice(0, 40), os.path.join(watched, "a.parquet"))
    pq.write_table(table.slice(40), os.path.join(watched, "b.parquet"))
    stream = watch_parquet_folder(spark, watched, spark.read.parquet(
        os.path.join(odd_dir, "score_lines.parquet")).schema, max_files_per_trigger=1)
    q = (tables.score_fields(stream).writeStream.format("parquet")
         .option("path", os.path.join(scratch_dir, "out"))
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch_dir, "out"))
                      .select("line_no", "p_id", "p_name", "p_score").collect())
    batch = sorted(tuple(r) for r in tables.score_stream_table(spark, odd_dir).collect())
    assert streamed == batch


def test_upsert_log_replay_is_idempotent(spark, scratch_dir):
    log = UpsertLog(os.path.join(scratch_dir, "log"), ["k"], ["v"])
    first = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long")
    second = spark.createDataFrame([("a", 2)], "k string, v long")
    log.write(first, 0)
    log.write(second, 1)
    log.write(second, 1)
    assert sorted(tuple(r) for r in log.current(spark).collect()) == [("a", 2), ("b", 1)]
    assert sorted(tuple(r) for r in log.current(spark, before=1).collect()) == [("a", 1), ("b", 1)]


def test_upsert_log_reads_from_snapshots(spark, scratch_dir):
    log = UpsertLog(os.path.join(scratch_dir, "log"), ["k"], ["v"])
    for batch_id in range(5):
        rows = [("a", batch_id)] + ([("b", 10 * batch_id)] if batch_id % 2 == 0 else [])
        log.write(spark.createDataFrame(rows, "k string, v long"), batch_id)
        if batch_id == 2:
            log.compact(spark, 2)
    assert sorted(tuple(r) for r in log.current(spark).collect()) == [("a", 4), ("b", 40)]
    assert sorted(tuple(r) for r in log.current(spark, before=3).collect()) == [("a", 2), ("b", 20)]
    assert sorted(tuple(r) for r in log.current(spark, before=2).collect()) == [("a", 1), ("b", 0)]
    log.compact(spark, 2)
    assert sorted(tuple(r) for r in log.current(spark).collect()) == [("a", 4), ("b", 40)]
