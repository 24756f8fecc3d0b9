"""Message-topic sources (Kafka protocol) and generated number ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting: str = "earliest", starting_timestamp_ms: int | None = None,
               options: dict | None = None, stream: bool = True) -> DataFrame:
    """Read a topic's records with the value decoded as UTF-8 text.

    ``starting`` is ``earliest`` or ``latest``; ``starting_timestamp_ms`` starts at
    the first record at or after that time instead.  Columns ``topic, partition,
    offset, timestamp, key, value`` (key and value as strings).  The Kafka
    connector package must be on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    if starting_timestamp_ms is not None:
        reader = reader.option("startingTimestamp", str(starting_timestamp_ms))
    else:
        reader = reader.option("startingOffsets", starting)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def inclusive_range(spark: SparkSession, first: int, last: int, partitions: int | None = None,
                    name: str = "id") -> DataFrame:
    """The numbers ``first`` to ``last``, both included, over ``partitions`` splits."""
    df = spark.range(first, last + 1, 1, partitions) if partitions else spark.range(first, last + 1)
    return df.withColumnRenamed("id", name) if name != "id" else df
