"""Dimension lookups: static, periodically refreshed and as-of (upsert stream).

Facts are enriched with a left equi-join against a dimension prepared so that
each key maps to at most one value (or, for as-of lookups, to non-overlapping
validity intervals).  A fact whose key is null or unknown gets the default.

As-of lookups are turned into interval joins: every dimension value is valid
from the moment it becomes visible until the next value for the same key does.
The join is an equi-join on the key plus a range condition, so facts never
have to be sorted together with the dimension or grouped by a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.text import split_dropping_trailing
from eventflow.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded

# Value a lookup returns for unknown or null keys.
DEFAULT_CITY = "not found city"


def parse_key_value_lines(df: DataFrame, line_col: str = "line", key_col: str = "city_id",
                          value_col: str = "city", strip_cr: bool = True) -> DataFrame:
    """Parse ``<key> <value>`` lines: split at single spaces, field 0 is the key, field 1 the value.

    One trailing carriage return is removed first when ``strip_cr``.  Lines with
    fewer than two fields are dropped; a value with spaces keeps its first word.
    """
    line = F.col(line_col)
    if strip_cr:
        line = F.regexp_replace(line, r"\r\z", "")
    fields = split_dropping_trailing(line, " ")
    return (df.withColumn("_fields", fields)
            .where(F.size("_fields") >= 2)
            .withColumn(key_col, F.get(F.col("_fields"), 0))
            .withColumn(value_col, F.get(F.col("_fields"), 1))
            .drop("_fields"))


def last_value_per_key(df: DataFrame, key_col: str, value_col: str, order: Column) -> DataFrame:
    """One row per key holding the value with the largest ``order`` (later lines win)."""
    return df.groupBy(key_col).agg(F.max_by(value_col, order).alias(value_col))


def lookup(facts: DataFrame, dim: DataFrame, key_col: str, value_col: str,
           default: str = DEFAULT_CITY, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
           ) -> DataFrame:
    """Left-join ``dim`` (unique ``key_col``) onto ``facts``; misses get ``default``.

    The dimension is broadcast only after its row count is checked; otherwise a
    shuffle join is used.
    """
    dim = dim.select(F.col(key_col).alias("_dim_key"), F.col(value_col).alias("_dim_value"))
    dim = broadcast_if_bounded(dim, max_broadcast_rows)
    joined = facts.join(dim, facts[key_col] == dim["_dim_key"], "left")
    return (joined.withColumn(value_col, F.coalesce(F.col("_dim_value"), F.lit(default)))
            .drop("_dim_key", "_dim_value"))


def validity_intervals(updates: DataFrame, key_col: str, value_col: str, visible_col: str,
                       order_col: str) -> DataFrame:
    """Turn keyed updates into ``[valid_from, valid_to)`` intervals of the winning value.

    At time ``a`` the visible updates of a key are those with ``visible_col <= a``
    and the winner is the visible one with the largest ``order_col``.  Sorting a
    key's updates by (visibility, order), the winner changes exactly at updates
    whose order beats every earlier one; each such update is valid until the next.
    """
    w = Window.partitionBy(key_col).orderBy(visible_col, order_col)
    best_before = F.max(order_col).over(w.rowsBetween(Window.unboundedPreceding, -1))
    winners = (updates.withColumn("_best_before", best_before)
               .where(F.col("_best_before").isNull() | (F.col(order_col) > F.col("_best_before"))))
    w2 = Window.partitionBy(key_col).orderBy(visible_col, order_col)
    return (winners.select(key_col, value_col, F.col(visible_col).alias("valid_from"),
                           F.lead(visible_col).over(w2).alias("valid_to"))
            .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))


def lookup_as_of(facts: DataFrame, intervals: DataFrame, key_col: str, time_col: str,
                 value_col: str, default: str = DEFAULT_CITY,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join the interval valid at each fact's ``time_col``; misses get ``default``."""
    dim = intervals.select(F.col(key_col).alias("_dim_key"), F.col(value_col).alias("_dim_value"),
                           F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    dim = broadcast_if_bounded(dim, max_broadcast_rows)
    cond = ((facts[key_col] == dim["_dim_key"]) & (facts[time_col] >= dim["_from"]) &
            (dim["_to"].isNull() | (facts[time_col] < dim["_to"])))
    joined = facts.join(dim, cond, "left")
    return (joined.withColumn(value_col, F.coalesce(F.col("_dim_value"), F.lit(default)))
            .drop("_dim_key", "_dim_value", "_from", "_to"))
