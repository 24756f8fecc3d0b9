"""Placing rows on partitions and output shards.

These operators decide where rows go: together by key, at random, evenly, by a
caller's partition function, dealt within input shards, or copied to every
shard.  Each returns the rows with the partition or shard they were placed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.joins import broadcast_if_bounded
from eventflow.operators.ordering import Scan, distinct_rank, scan


def partition_by_key(df: DataFrame, n: int, *keys: str,
                     partition_col: str = "partition") -> DataFrame:
    """Hash-partition into ``n`` partitions so that equal keys share one partition."""
    return df.repartition(n, *[F.col(k) for k in keys]).withColumn(
        partition_col, F.spark_partition_id())


def partition_by_function(df: DataFrame, n: int, partition: Column,
                          partition_col: str = "partition") -> DataFrame:
    """Place every row on the partition number ``partition`` computes (``0 <= p < n``)."""
    target = partition.cast("int")
    return df.repartitionById(n, target).withColumn(partition_col, F.spark_partition_id())


def partition_random(df: DataFrame, n: int, *identity: str, seed: int = 42,
                     partition_col: str = "partition") -> DataFrame:
    """Place rows on pseudo-random partitions derived from a hash of their identity.

    The choice ignores keys, so skew does not matter, and it is repeatable: a
    retried task sends every row where the first attempt did.
    """
    target = F.pmod(F.xxhash64(*[F.col(c) for c in identity], F.lit(seed)), F.lit(n))
    return partition_by_function(df, n, target, partition_col)


def partition_balanced(df: DataFrame, n: int, partition_col: str = "partition") -> DataFrame:
    """Spread rows round-robin over ``n`` partitions, ignoring keys."""
    return df.repartition(n).withColumn(partition_col, F.spark_partition_id())


def replicate(df: DataFrame, n: int, shard_col: str = "shard") -> DataFrame:
    """Copy every row to each of ``n`` shards and place each copy on its shard's partition."""
    copies = df.withColumn(shard_col, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return copies.repartitionById(n, F.col(shard_col))


def deal_within_shards(df: DataFrame, shard_key: str, order_by: list[str], m: int,
                       out_col: str = "out_shard") -> DataFrame:
    """Deal each input shard's rows in turn over that shard's own ``m`` output shards.

    Input shard ``s`` is the rank of ``shard_key`` among its distinct values; a row
    at 0-based position ``p`` within its shard goes to ``s * m + p mod m``.  Shards
    never mix.  Positions come from a per-shard distributed scan, so one very large
    shard is still numbered by many tasks.
    """
    ranked = distinct_rank(df, shard_key, rank_col="_shard")
    numbered = scan(df.withColumn("_one", F.lit(1).cast("long")), order_by,
                    [Scan("_pos", "sum", F.col("_one"), inclusive=False)],
                    partition_by=[shard_key])
    joined = numbered.join(broadcast_if_bounded(ranked), shard_key)
    return (joined.withColumn(out_col, F.col("_shard") * m + F.pmod(F.col("_pos"), F.lit(m)))
            .drop("_one", "_pos", "_shard"))
