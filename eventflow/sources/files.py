"""File sources for batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.session import table_path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``line``); lines end at ``\\n`` only."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def watch_text_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Stream the lines of text files as they appear in ``folder`` (column ``line``).

    Each new file is read once; with a checkpointed query, files read before a
    restart are not read again.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumnRenamed("value", "line")


def watch_table_files(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of table ``name`` stored as ``<base_dir>/<name>.parquet``.

    The table may be one file or a folder of part files; new part files are picked up as they
    appear.  The schema is taken from the table as it is now.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern the path may name a file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def watch_parquet_folder(spark: SparkSession, folder: str, schema,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream parquet files appearing in ``folder`` with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
