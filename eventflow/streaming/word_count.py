"""Streaming word counts with resumable state and idempotent outputs.

Two shapes of running word count are offered:

* :func:`start_word_totals` keeps per-word totals in Spark's state store (update
  mode) and hands every micro-batch's changed totals to a sink.  With a
  checkpoint location the query resumes after a stop without losing or counting
  any line twice, and a file source reads each new file of a watched folder once.
* :func:`start_running_counts` emits one row per word occurrence with the word's
  running count.  Totals of earlier micro-batches are read from an
  :class:`~eventflow.streaming.sinks.UpsertLog` (only batches before the current
  one, so a replayed batch sees the same state), and counts within the batch come
  from the distributed ordered scan.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.words import running_counts, tokenize
from eventflow.streaming.sinks import UpsertLog

BatchWriter = Callable[[DataFrame, int], None]


def start_with_conf(writer, spark, settings: dict) -> StreamingQuery:
    """Start ``writer`` with session settings that apply to this new query only.

    A streaming query keeps the settings it started with (the state store's
    partition count and provider are also fixed in its checkpoint), so they are set
    around ``start()`` and the session's previous values are restored afterwards.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_with_state_partitions(writer, spark, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer``; a new query's state store gets ``state_partitions`` partitions."""
    if not state_partitions:
        return writer.start()
    return start_with_conf(writer, spark, {"spark.sql.shuffle.partitions": state_partitions})


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def word_totals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Streaming (or batch) per-word totals: ``word, cnt``."""
    words = tokenize(lines, line_col=line_col, token_col="word")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def start_word_totals(lines: DataFrame, sink: BatchWriter, checkpoint: str,
                      available_now: bool = False, interval: str | None = "1 second",
                      line_col: str = "line", query_name: str | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Keep running per-word totals of a line stream and send changed totals to ``sink``.

    ``sink(df, batch_id)`` receives ``word, cnt`` for every word whose total changed
    in the micro-batch; it must be idempotent per ``batch_id``.  Progress and the
    totals are checkpointed under ``checkpoint`` every trigger.  ``state_partitions``
    sizes the state store of a new query (default: the session's shuffle partitions).
    """
    writer = (word_totals(lines, line_col).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    if query_name:
        writer = writer.queryName(query_name)
    return start_with_state_partitions(_trigger(writer, available_now, interval),
                                       lines.sparkSession, state_partitions)


def running_counts_batch(batch: DataFrame, batch_id: int, state: UpsertLog,
                         order_cols: Sequence[str], line_col: str = "line") -> DataFrame:
    """Per-occurrence running counts of one micro-batch, continuing from earlier batches."""
    spark = batch.sparkSession
    tokens = tokenize(batch, line_col=line_col, keep=list(order_cols), token_col="word")
    within = running_counts(tokens, [*order_cols, "pos"], cnt_col="_within")
    if state.exists(spark):
        base = state.current(spark, before=batch_id).select(
            F.col("word").alias("_w"), F.col("cnt").alias("_base"))
        within = within.join(base, within["word"] == base["_w"], "left").drop("_w")
    else:
        within = within.withColumn("_base", F.lit(None).cast("long"))
    return (within.withColumn("cnt", F.col("_within") + F.coalesce(F.col("_base"), F.lit(0)))
            .drop("_within", "_base"))


def start_running_counts(lines: DataFrame, emit: BatchWriter, state: UpsertLog,
                         checkpoint: str, order_cols: Sequence[str],
                         available_now: bool = False, interval: str | None = "1 second",
                         line_col: str = "line", compact_every: int = 20) -> StreamingQuery:
    """Emit ``order_cols, pos, word, cnt`` for every word occurrence of a line stream.

    ``emit(df, batch_id)`` must be idempotent per batch (write to a folder named by
    the batch id, publish with keys, ...).  After emitting, the batch's new totals
    are recorded in ``state`` under the same batch id, and every ``compact_every``
    batches the state is compacted so later batches read a bounded history.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        counted = running_counts_batch(batch, batch_id, state, order_cols, line_col)
        emit(counted, batch_id)
        totals = counted.groupBy("word").agg(F.max("cnt").alias("cnt"))
        state.write(totals, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            state.compact(batch.sparkSession, batch_id)

    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    return _trigger(writer, available_now, interval).start()


def start_bucketed_text_sink(lines: DataFrame, path: str, checkpoint: str,
                             bucket_format: str = "yyyy-MM-dd--HH",
                             max_records_per_file: int = 5_000_000,
                             interval: str = "10 seconds",
                             available_now: bool = False) -> StreamingQuery:
    """Write a stream of ``line`` strings as UTF-8 text into folders per hour of writing.

    Files become visible only when their micro-batch commits, so a restart never
    exposes partial output.  ``max_records_per_file`` and the trigger interval
    bound part-file size and age.
    """
    bucketed = lines.select(F.date_format(F.current_timestamp(), bucket_format).alias("bucket"),
                            F.col("line").alias("value"))
    writer = (bucketed.writeStream.format("text").partitionBy("bucket")
              .option("path", path).option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", max_records_per_file).outputMode("append"))
    return _trigger(writer, available_now, None if available_now else interval).start()


def processing_time_window_counts(lines: DataFrame, size: str = "10 seconds",
                                  line_col: str = "line") -> DataFrame:
    """Word counts per processing-time window of a line stream: ``window_start_ms, window_end_ms, word, cnt``.

    The first token of each line (its event time) is not a word.  Rows are stamped
    with the processing time on arrival; a window's row is emitted once it closes.
    """
    stamped = lines.withColumn("_proc_ts", F.current_timestamp())
    words = tokenize(stamped, line_col=line_col, keep=["_proc_ts"], token_col="word",
                     skip_first=True)
    return (words.withWatermark("_proc_ts", "0 seconds")
            .groupBy(F.window("_proc_ts", size), "word").agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.unix_millis(F.col("window.start")).alias("window_start_ms"),
                    F.unix_millis(F.col("window.end")).alias("window_end_ms"), "word", "cnt"))


def start_window_append(counts: DataFrame, sink: BatchWriter, checkpoint: str,
                        interval: str = "1 second", available_now: bool = False) -> StreamingQuery:
    """Append each closed window's rows to ``sink`` (for example a ``JdbcUpsert`` keyed by
    window and word, so a replayed batch adds no duplicate rows)."""
    writer = (counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    return _trigger(writer, available_now, interval).start()
