"""Streaming word-count jobs: watched folders, resumable totals and their sinks.

Each job runs a Structured Streaming query over the ``text_lines`` files until
all available input is processed (``availableNow``), with its checkpoint and
output under the session's shared checkpoint folder, and returns what the sink
holds afterwards.  The same functions take a live source and a processing-time
trigger in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.text import tuple_text
from eventflow.operators.words import count_words, expand_counts
from eventflow.plans.words import BATCH_WORD_COUNT_SQL, TOKENS_SQL, text_tokens
from eventflow.session import scratch_path
from eventflow.sources.files import watch_parquet_folder, watch_table_files
from eventflow.streaming.running import write_batches
from eventflow.streaming.sinks import UpsertLog
from eventflow.streaming.word_count import start_bucketed_text_sink, start_running_counts, start_word_totals

WORD_COUNT_HASH = "wordCount"
WORD_COUNT_TOPIC = "wc"


def _run_totals(spark: SparkSession, base_dir: str, name: str, max_files: int = 1000) -> UpsertLog:
    """Run the running word total over text_lines to completion; return the sink's table."""
    root = scratch_path(spark, name)
    log = UpsertLog(f"{root}/totals", keys=["word"], values=["cnt"])
    lines = watch_table_files(spark, base_dir, "text_lines", max_files_per_trigger=max_files)
    # State partitions follow the cluster's cores: the word vocabulary, not the
    # input volume, decides how much state there is.
    query = start_word_totals(lines, log.write, checkpoint=f"{root}/checkpoint",
                              available_now=True,
                              state_partitions=2 * spark.sparkContext.defaultParallelism)
    query.awaitTermination()
    return log


FOLDER_WATCH_WORD_COUNT_SQL = BATCH_WORD_COUNT_SQL


def folder_watch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-word totals kept up to date while text files arrive in a watched folder: ``word, cnt``."""
    return _run_totals(spark, base_dir, "folder-watch").current(spark)


RESUMABLE_WORD_COUNT_SQL = BATCH_WORD_COUNT_SQL


def resumable_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word count with checkpointed state and an idempotent sink: ``word, cnt``.

    Stopping the query and starting it again with the same checkpoint resumes
    from the saved offsets and totals; replayed batches rewrite the same output.
    """
    return _run_totals(spark, base_dir, "resumable").current(spark)


WORD_COUNT_UPSERT_TABLE_SQL = BATCH_WORD_COUNT_SQL


def word_count_upsert_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final content of the running-total table keyed by word: ``word, cnt``.

    Each micro-batch upserts the changed totals (update existing words, insert new
    ones).  Here the table is an upsert log in the checkpoint folder; a relational
    database is written the same way with :class:`eventflow.streaming.sinks.JdbcUpsert`.
    """
    return _run_totals(spark, base_dir, "upsert-table").current(spark)


WORD_COUNT_HASH_STORE_SQL = f"""
SELECT '{WORD_COUNT_HASH}' AS hash, word AS field, CAST(cnt AS VARCHAR) AS value
FROM ({BATCH_WORD_COUNT_SQL})
"""


def word_count_hash_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final content of hash ``wordCount``: one field per word holding its count as text.

    Columns ``hash, field, value``.  A live store is written with
    :func:`eventflow.streaming.sinks.write_key_values` from the same micro-batches.
    """
    totals = _run_totals(spark, base_dir, "hash-store").current(spark)
    return totals.select(F.lit(WORD_COUNT_HASH).alias("hash"), F.col("word").alias("field"),
                         F.col("cnt").cast("string").alias("value"))


WORD_COUNT_KEY_STORE_SQL = f"""
SELECT word AS store_key, CAST(cnt AS VARCHAR) AS store_value FROM ({BATCH_WORD_COUNT_SQL})
"""


def word_count_key_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final content of the key-value store: ``store_key`` (the word), ``store_value`` (its count)."""
    totals = _run_totals(spark, base_dir, "key-store").current(spark)
    return totals.select(F.col("word").alias("store_key"),
                         F.col("cnt").cast("string").alias("store_value"))


WORD_COUNT_TOPIC_RECORDS_SQL = f"""
WITH counts AS (SELECT token AS word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY token)
SELECT '{WORD_COUNT_TOPIC}' AS topic, encode(word) AS key, encode(CAST(k AS VARCHAR)) AS value
FROM (SELECT word, unnest(range(1, n + 1)) AS k FROM counts)
"""


def running_count_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """``word, cnt`` for every occurrence's running count (values ``1..n`` per word)."""
    counts = count_words(text_tokens(spark, base_dir), cnt_col="n")
    return expand_counts(counts, F.col("n"), "cnt", keys=["word"]).select("word", "cnt")


def word_count_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every running count as a record for topic ``wc``: ``topic, key, value`` (UTF-8 bytes).

    Publish with :func:`eventflow.streaming.sinks.write_topic`.
    """
    values = running_count_values(spark, base_dir)
    return values.select(F.lit(WORD_COUNT_TOPIC).alias("topic"),
                         F.encode("word", "UTF-8").alias("key"),
                         F.encode(F.col("cnt").cast("string"), "UTF-8").alias("value"))


def start_count_files(lines: DataFrame, root: str, available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Write every running count of a line stream (line_no, line) as ``(word,count)`` below ``<root>/files``.

    One query numbers the occurrences of each word, batch by batch; a second one writes them as text into
    folders per hour of writing.  Its files become final when its progress is saved, so a restart leaves
    no repeated and no partial file.
    """
    spark = lines.sparkSession
    state = UpsertLog(f"{root}/state", ["word"], ["cnt"])
    counts = start_running_counts(lines, write_batches(f"{root}/counts"), state, f"{root}/count-progress", ["line_no"],
                                  available_now=available_now)
    if available_now:
        counts.awaitTermination()
    # The second query needs the folder to be there.
    spark.range(0).selectExpr("'' AS word", "id AS cnt").write.mode("append").parquet(f"{root}/counts/batch_id=-1")
    counted = watch_parquet_folder(spark, f"{root}/counts", "word string, cnt long")
    return counts, start_bucketed_text_sink(counted.select(tuple_text("word", "cnt").alias("line")), f"{root}/files",
                                            f"{root}/file-progress", available_now=available_now)


def word_count_bucketed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every running count as a line ``(word,count)`` of the hourly files that the stream writes.

    Columns ``bucket, line``; the bucket is the hour of writing ``yyyy-MM-dd--HH``.
    """
    root = scratch_path(spark, "bucketed-files")
    _, files = start_count_files(watch_table_files(spark, base_dir, "text_lines"), root, available_now=True)
    files.awaitTermination()
    return spark.read.schema("value string, bucket string").text(f"{root}/files", lineSep="\n").select(
        "bucket", F.col("value").alias("line"))
