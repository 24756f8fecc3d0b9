"""Tokens and word counts.

Lines are split at single spaces with JVM ``String.split`` semantics (see
:func:`eventflow.functions.text.split_dropping_trailing`); tokens are compared
exactly, so case, accents, punctuation and tabs all matter.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.text import split_dropping_trailing
from eventflow.operators.ordering import Scan, scan

# Largest number of values one exploded row may produce in a single task step.
EXPAND_CHUNK = 100_000


def tokenize(df: DataFrame, line_col: str = "line", keep: Sequence[str] = (),
             token_col: str = "token", pos_col: str = "pos", sep: str = " ",
             skip_first: bool = False) -> DataFrame:
    """One row per token: ``keep`` columns, the 0-based position and the token.

    With ``skip_first`` the first token (for example a leading timestamp) is not
    emitted and positions count from the second token.
    """
    tokens = split_dropping_trailing(F.col(line_col), sep)
    if skip_first:
        tokens = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return (df.select(*keep, F.posexplode(tokens).alias(pos_col, token_col))
            .withColumn(pos_col, F.col(pos_col).cast("int")))


def count_words(tokens: DataFrame, word_col: str = "word", keys: Sequence[str] = (),
                cnt_col: str = "cnt") -> DataFrame:
    """Occurrences per word (and per extra key); partial counts are combined map-side."""
    return tokens.groupBy(*keys, word_col).agg(F.count(F.lit(1)).alias(cnt_col))


def running_counts(tokens: DataFrame, order_by: Sequence[str], word_col: str = "word",
                   keys: Sequence[str] = (), cnt_col: str = "cnt",
                   buckets: int | None = None) -> DataFrame:
    """For every occurrence, how often its word occurred up to and including it.

    Frequent words are spread over order buckets by :func:`scan`, so one very
    common word never lands in a single task.
    """
    return scan(tokens, order_by, [Scan(cnt_col, "sum", F.lit(1).cast("long"))],
                partition_by=[*keys, word_col], buckets=buckets)


def expand_counts(counts: DataFrame, n: Column, value_col: str, keys: Sequence[str],
                  start: int = 1, step: int = 1, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per value ``start, start + step, ... <= n`` for each input row.

    A count of a billion must not become one array in one task, so the range is
    first cut into chunks of ``chunk`` values, the chunks are spread over the
    cluster, and each chunk is expanded where it lands.
    """
    first_chunk = F.lit(0)
    last_value = n
    n_values = F.when(last_value >= start,
                      F.floor((last_value - start) / step) + 1).otherwise(F.lit(0))
    chunked = (counts.withColumn("_n_values", n_values.cast("long"))
               .where(F.col("_n_values") > 0)
               .withColumn("_chunk", F.explode(F.sequence(
                   first_chunk, F.floor((F.col("_n_values") - 1) / chunk).cast("long")))))
    # A fixed partition count: the rows multiply after this shuffle, so adaptive
    # coalescing by shuffled bytes would pack too much work into few tasks.
    n = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunked.repartition(n, *[F.col(k) for k in keys], F.col("_chunk"))
    lo = F.col("_chunk") * chunk
    hi = F.least(lo + chunk, F.col("_n_values")) - 1
    return (spread.withColumn("_idx", F.explode(F.sequence(lo, hi)))
            .withColumn(value_col, (F.lit(start) + F.col("_idx") * step).cast("long"))
            .drop("_n_values", "_chunk", "_idx"))


def retract_changelog(running: DataFrame, cnt_col: str = "cnt",
                      flag_col: str = "is_add") -> DataFrame:
    """Turn running totals into a retract changelog.

    The first total of a key is one addition; every later total retracts the
    previous total and adds the new one.  Additions minus retractions leave one
    live row per key holding its latest total.
    """
    entries = F.when(F.col(cnt_col) > 1, F.array(
        F.struct(F.lit(False).alias("f"), (F.col(cnt_col) - 1).alias("c")),
        F.struct(F.lit(True).alias("f"), F.col(cnt_col).alias("c")),
    )).otherwise(F.array(F.struct(F.lit(True).alias("f"), F.col(cnt_col).alias("c"))))
    others = [c for c in running.columns if c != cnt_col]
    return (running.select(*others, F.explode(entries).alias("_e"))
            .select(*others, F.col("_e.f").alias(flag_col), F.col("_e.c").alias(cnt_col)))
