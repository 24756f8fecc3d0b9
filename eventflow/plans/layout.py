"""Layout jobs: partitioning traffic records, dealing and copying shards, text outputs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import tuple_text
from eventflow.operators import layout
from eventflow.session import scratch_path
from eventflow.sources.tables import read_table

PARTITIONS = 16


def partition_by_key(spark: SparkSession, base_dir: str, n: int = PARTITIONS) -> DataFrame:
    """Records of one plate on one partition: ``pass_seq, car_id, partition``."""
    records = read_table(spark, base_dir, "car_passes").select("pass_seq", "car_id")
    return layout.partition_by_key(records, n, "car_id")


def partition_random(spark: SparkSession, base_dir: str, n: int = PARTITIONS) -> DataFrame:
    """Each record on a repeatable pseudo-random partition: ``pass_seq, partition``."""
    records = read_table(spark, base_dir, "car_passes").select("pass_seq")
    return layout.partition_random(records, n, "pass_seq")


def partition_balanced(spark: SparkSession, base_dir: str, n: int = PARTITIONS) -> DataFrame:
    """Records spread evenly (round-robin) over partitions: ``pass_seq, partition``."""
    records = read_table(spark, base_dir, "car_passes").select("pass_seq")
    return layout.partition_balanced(records, n)


def write_text_lines(df: DataFrame, text: "F.Column", path: str) -> None:
    """Write one text line per row into ``path`` (one file per partition)."""
    df.select(text.alias("value")).write.text(path)


def read_back_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path`` with the partition number from their part-file name."""
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"), part.alias("partition"))


PARTITION_CUSTOM_SQL = """
SELECT line_no, CAST(line_no % 4 + CASE WHEN line_no % 4 < 0 THEN 4 ELSE 0 END AS INTEGER)
       AS partition
FROM text_lines
"""


def partition_custom(spark: SparkSession, base_dir: str, n: int = 4,
                     out_path: str | None = None) -> DataFrame:
    """Place line numbers by ``line_no mod n`` and write one text file of ``(line_no,1)`` each.

    The files are read back; each line's partition is taken from the file that
    holds it.  Columns ``line_no, partition``.
    """
    lines = read_table(spark, base_dir, "text_lines").select("line_no")
    placed = lines.repartitionById(n, F.pmod(F.col("line_no"), F.lit(n)).cast("int"))
    path = out_path or scratch_path(spark, "partition-custom")
    write_text_lines(placed, tuple_text(F.col("line_no"), F.lit(1)), path)
    back = read_back_partitions(spark, path)
    return back.select(
        F.regexp_extract("line", r"^\((-?\d+),1\)$", 1).cast("long").alias("line_no"),
        "partition")


WRITE_TEXT_TUPLES_SQL = """
SELECT '(' || CAST(line_no AS VARCHAR) || ',1)' AS line FROM text_lines
"""


def write_text_tuples(spark: SparkSession, base_dir: str, tasks: int = 2,
                      out_path: str | None = None) -> DataFrame:
    """Write ``(line_no,1)`` lines with ``tasks`` writer tasks (one file each) and read them back."""
    lines = read_table(spark, base_dir, "text_lines").select("line_no")
    path = out_path or scratch_path(spark, "text-tuples")
    write_text_lines(lines.repartition(tasks), tuple_text(F.col("line_no"), F.lit(1)), path)
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


SPLIT_SHARDS_SQL = """
WITH r AS (
  SELECT file_name, line_no,
         dense_rank() OVER (ORDER BY file_name) - 1 AS s,
         row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS p
  FROM camera_log)
SELECT file_name, line_no, s * 2 + p % 2 AS out_shard FROM r
"""


def split_shards(spark: SparkSession, base_dir: str, m: int = 2) -> DataFrame:
    """Deal each export file's rows over that file's own ``m`` output shards (rescale).

    Columns ``file_name, line_no, out_shard``; rows of different files never share
    an output shard.
    """
    rows = read_table(spark, base_dir, "camera_log").select("file_name", "line_no")
    return layout.deal_within_shards(rows, "file_name", ["line_no"], m).select(
        "file_name", "line_no", "out_shard")


REPLICATE_SHARDS_SQL = """
SELECT feed_offset, line, CAST(s AS INTEGER) AS shard FROM city_feed, range(4) AS r(s)
"""


def replicate_shards(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """Every city-feed row copied to each of ``n`` shards: ``feed_offset, line, shard``."""
    feed = read_table(spark, base_dir, "city_feed").select("feed_offset", "line")
    return layout.replicate(feed, n).select("feed_offset", "line",
                                            F.col("shard").cast("int").alias("shard"))


def part_index(file_name: str) -> int:
    """Partition number encoded in a Spark part-file name."""
    match = re.match(r"part-(\d+)", file_name)
    if not match:
        raise ValueError(f"not a part file: {file_name}")
    return int(match.group(1))
