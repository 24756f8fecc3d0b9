"""Side outputs: one labelled stream instead of several physical ones.

A job that sends some rows to a secondary output tags every row with a route.
Consumers either filter one route (:func:`route_of`) or write all routes at once
into separate folders (:func:`write_routes`), which reads the input only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_route(df: DataFrame, condition: Column, when_true: str, when_false: str,
               route_col: str = "route") -> DataFrame:
    """Tag rows with ``when_true`` where ``condition`` holds, else ``when_false``."""
    return df.withColumn(route_col, F.when(F.coalesce(condition, F.lit(False)),
                                           F.lit(when_true)).otherwise(F.lit(when_false)))


def route_of(df: DataFrame, route: str, route_col: str = "route") -> DataFrame:
    """The rows of one route, as a separate output."""
    return df.where(F.col(route_col) == route)


def write_routes(df: DataFrame, path: str, route_col: str = "route",
                 fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write every route to its own folder ``<path>/<route_col>=<route>`` in one pass."""
    df.write.mode(mode).partitionBy(route_col).format(fmt).save(path)
