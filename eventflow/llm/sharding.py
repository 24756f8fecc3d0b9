"""Reproducible corpus shuffle: every row gets a shard and a slot from a keyed permutation.

Rows are numbered 0..n-1 in a fixed order.  A Feistel network permutes these numbers; where
it leaves the range 0..n-1, it is applied again until it returns (cycle walking), so the
result is a permutation of exactly n numbers.  Permuted number p lies in shard
``p % shards`` at slot ``p // shards``.  Shard sizes differ by at most one row, slots have no
gaps, and the place of any row number can be computed, or inverted, without the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
#: Rows are numbered in this many blocks.  Fixed, as row numbers depend on it.
BLOCKS = 1 << 16


def _round_value(half: np.ndarray, key: int, mask: int) -> np.ndarray:
    """Mix one half with a round key (multiply and xor-shift on 64 bits)."""
    x = (half ^ np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))) & np.uint64(mask)


def round_keys(seed: int) -> list[int]:
    """The round keys of a seed."""
    return [int(k) for k in np.random.default_rng(seed).integers(0, 2**63, ROUNDS)]


def permute(numbers: np.ndarray, total: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Permute row numbers 0..total-1; ``inverse`` maps places back to row numbers."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask, shift = (1 << half) - 1, np.uint64(half)
    keys = round_keys(seed)
    out = np.asarray(numbers, dtype=np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & np.uint64(mask)
        if inverse:
            for key in reversed(keys):
                left, right = right ^ _round_value(left, key, mask), left
        else:
            for key in keys:
                left, right = right, left ^ _round_value(right, key, mask)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def number_rows(df: DataFrame, keys: list[str], name: str) -> tuple[DataFrame, int]:
    """Add ``name``, a number 0..n-1 in an order that depends on the key values only.

    Rows are dealt to blocks by a hash of their keys and numbered within each block; only the
    row count of each block reaches the driver.  Rows equal in all keys are interchangeable.
    Returns the numbered rows and n.
    """
    dealt = df.withColumn("__hash", F.xxhash64(*keys))
    dealt = dealt.withColumn("__block", F.pmod("__hash", F.lit(BLOCKS)).cast("int"))
    sizes = dealt.groupBy("__block").count().toPandas().sort_values("__block")
    total = int(sizes["count"].sum())
    starts = df.sparkSession.createDataFrame(
        pd.DataFrame({"__block": sizes["__block"], "__start": sizes["count"].cumsum() - sizes["count"]}),
        "__block int, __start long")
    order = Window.partitionBy("__block").orderBy("__hash", *keys)
    numbered = (dealt.withColumn("__place", F.row_number().over(order))
                .join(F.broadcast(starts), "__block")
                .withColumn(name, F.col("__start") + F.col("__place") - 1)
                .drop("__hash", "__block", "__start", "__place"))
    return numbered, total


def shuffle_into_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0..shards-1) and ``slot`` (gapless from 0) to every row.

    ``keys`` identify a row; they may be null or repeated (equal rows get different slots, in
    no particular order).  Columns of ``df`` named ``shard`` or ``slot`` are replaced.  An
    empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    numbered, total = number_rows(df.drop("shard", "slot"), keys, "__number")

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in batches:
            yield pd.Series(permute(numbers.to_numpy(), total, seed))

    return (numbered.withColumn("__number", place("__number"))
            .withColumn("shard", (F.col("__number") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("__number") / shards).cast("long"))
            .drop("__number"))
