"""Dimensions that are loaded again while a stream runs."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.joins import broadcast_if_bounded
from eventflow.operators.lookups import lookup_as_of, validity_intervals
from eventflow.streaming.sinks import UpsertLog, is_written


class ReloadingDimension:
    """Names by key, loaded again between micro-batches once ``every_seconds`` have passed.

    ``load(spark)`` gives the dimension as it is now, one row per key.  Keys that a later version lacks keep
    their last name.  All versions are stored below ``path`` by micro-batch, so a batch that runs again finds
    the names that it had before.
    """

    def __init__(self, load: Callable[[SparkSession], DataFrame], path: str, key: str, name: str,
                 every_seconds: float, clock: Callable[[], float] = time.monotonic):
        self.load, self.key, self.name, self.every, self.clock = load, key, name, every_seconds, clock
        self.log = UpsertLog(path, [key], [name])
        self.due = clock()

    def current(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The names for a micro-batch."""
        if self.clock() >= self.due:
            if not is_written(spark, f"{self.log.path}/batch_id={batch_id}"):
                self.log.write(self.load(spark), batch_id)
            self.due = self.clock() + self.every
        return self.log.current(spark, before=batch_id + 1)

    def attach(self, batch: DataFrame, batch_id: int, default: str) -> DataFrame:
        """The batch with the names of its keys; unknown and null keys get ``default``."""
        names = broadcast_if_bounded(self.current(batch.sparkSession, batch_id))
        return batch.drop(self.name).join(names, self.key, "left").withColumn(
            self.name, F.coalesce(self.name, F.lit(default)))


class VersionedDimension:
    """Values per key from a stream of updates, looked up as they were when a row came in.

    All versions of a value are kept, each with the time from which it holds, so rows may come in late.  A row is
    looked up once, among the updates of its own and earlier micro-batches; later ones never change it.
    """

    def __init__(self, path: str, key_col: str, value_col: str, time_col: str, order_col: str):
        self.columns = (key_col, value_col, time_col, order_col)
        self.log = UpsertLog(path, [key_col, order_col], [value_col, time_col])

    def attach(self, rows: DataFrame, updates: DataFrame, batch_id: int, at_col: str, default: str,
               compact_every: int = 20) -> DataFrame:
        """Store the batch's ``updates`` and add to ``rows`` the value that held at ``at_col``, or ``default``.

        Of several updates up to that time, the last one in the order of the update stream holds.
        """
        spark, (key_col, value_col, _, _) = rows.sparkSession, self.columns
        self.log.write(updates, batch_id)
        if batch_id and batch_id % compact_every == 0:
            self.log.compact(spark, batch_id)
        versions = validity_intervals(self.log.current(spark, before=batch_id + 1), *self.columns)
        return lookup_as_of(rows, versions, key_col, at_col, value_col, default)
