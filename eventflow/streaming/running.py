"""Results that depend on all earlier rows, kept up over micro-batches.

Each micro-batch runs the distributed ordered scans of a batch job, starting from what earlier
batches carried over.  These values lie in an :class:`~eventflow.streaming.sinks.UpsertLog`, one folder per batch, so a
batch that runs again after a failure starts from the same values and writes the same rows.
A busy key is spread over tasks within a batch, and no state is held in memory between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.ordering import Scan, carry, scan_on
from eventflow.streaming.sinks import UpsertLog

BatchStep = Callable[[DataFrame, int], None]


class RunningScan:
    """Ordered scans per key that go on from one micro-batch to the next.

    Micro-batches must arrive in the order of ``order_by``; rows within one may be in any order.
    """

    def __init__(self, path: str, order_by: Sequence[str], specs: Sequence[Scan], partition_by: Sequence[str] = ()):
        self.order_by, self.specs, self.partition_by = list(order_by), list(specs), list(partition_by)
        self.log = UpsertLog(path, self.partition_by, [s.name for s in self.specs])

    def _carried(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        return self.log.current(spark, before=batch_id) if batch_id and self.log.exists(spark) else None

    def apply(self, batch: DataFrame, batch_id: int, compact_every: int = 20) -> DataFrame:
        """The batch with one column per scan; what later batches need is stored before it returns."""
        spark = batch.sparkSession
        carried = self._carried(spark, batch_id)
        self.log.write(carry(batch, self.order_by, self.specs, carried, self.partition_by), batch_id)
        if batch_id and batch_id % compact_every == 0:
            self.log.compact(spark, batch_id)
        return scan_on(batch, self.order_by, self.specs, carried, self.partition_by)


class RunningSessions:
    """Sessions of rows that are at most ``gap`` apart, with totals, kept up over micro-batches.

    A session goes on in the next micro-batch, so its rows are never held back.  Rows follow each other in the
    order of ``order_by`` per key; ``t_col`` is not null.  ``totals`` are sums over the rows of a session.
    """

    def __init__(self, path: str, order_by: Sequence[str], t_col: str, gap: int, totals: Mapping[str, Column],
                 partition_by: Sequence[str] = ()):
        self.order_by, self.t_col, self.gap = list(order_by), t_col, gap
        self.keys, self.totals = list(partition_by), list(totals)
        t = F.col(t_col)
        self.sums = RunningScan(f"{path}/sums", order_by, [
            Scan("_last", "nearest", t, inclusive=False),
            *[Scan(f"_{name}", "sum", value) for name, value in totals.items()]], partition_by)
        self.starts = RunningScan(f"{path}/starts", order_by, [
            Scan("session_no", "sum", F.col("_starts").cast("long")),
            Scan("session_start", "nearest", F.when(F.col("_starts"), t)),
            *[Scan(f"_{name}_before", "nearest", F.when(F.col("_starts"), F.col(f"_{name}") - value))
              for name, value in totals.items()]], partition_by)
        self.log = UpsertLog(f"{path}/sessions", [*partition_by, "session_no"], ["session_start", "session_end", *totals])

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch with ``session_no`` (from 1 per key); :meth:`sessions` has changed when this returns."""
        t, order = F.col(self.t_col), F.struct(*self.order_by)
        summed = self.sums.apply(batch, batch_id)
        marked = summed.withColumn("_starts", F.col("_last").isNull() | (F.abs(t - F.col("_last")) > self.gap))
        placed = self.starts.apply(marked, batch_id)
        ends = placed.groupBy(*self.keys, "session_no").agg(
            F.max("session_start").alias("session_start"), (F.max_by(t, order) + self.gap).alias("session_end"),
            *[F.max_by(F.col(f"_{name}") - F.col(f"_{name}_before"), order).alias(name) for name in self.totals])
        self.log.write(ends, batch_id)
        return placed.select(*batch.columns, "session_no")

    def sessions(self, spark: SparkSession) -> DataFrame:
        """One row per session so far: the keys, session_no, session_start, session_end (last row plus gap), totals."""
        return self.log.current(spark)


class RunningBlocks:
    """Blocks of ``size`` consecutive rows, whichever micro-batches they come in."""

    def __init__(self, path: str, order_by: Sequence[str], size: int):
        self.size, self.open = size, f"{path}/open"
        self.numbers = RunningScan(f"{path}/numbers", order_by, [Scan("row_no", "sum", F.lit(1).cast("long"))])

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of all blocks that this batch completes, with ``row_no`` and ``block_no`` (both from 1).

        The rows of the block that stays open, fewer than ``size``, are stored for the next batch.
        """
        spark = batch.sparkSession
        rows = self.numbers.apply(batch, batch_id)
        if batch_id:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{self.open}/{batch_id - 1}"))
        rows = rows.withColumn("block_no", F.floor((F.col("row_no") - 1) / self.size) + 1)
        complete = (rows.agg(F.max("row_no")).first()[0] or 0) // self.size
        (rows.where(F.col("block_no") > complete).drop("block_no").write.mode("overwrite")
         .parquet(f"{self.open}/{batch_id}"))
        return rows.where(F.col("block_no") <= complete)


def write_batches(path: str, partition_by: Sequence[str] = ()) -> BatchStep:
    """A step that stores each micro-batch as files of its own below ``path``.

    Files are in one folder per value of ``partition_by`` and batch.  They show up when the whole batch
    is written, and a batch that runs again replaces its own files only.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch_id").parquet(path))

    return write


def start_steps(rows: DataFrame, step: BatchStep, checkpoint: str, available_now: bool = False,
                interval: str = "1 second") -> StreamingQuery:
    """Run ``step(batch, batch_id)`` for every micro-batch of a stream.

    With ``available_now`` the query ends once all present input is read; it goes on from there when
    it is started again with the same checkpoint.
    """
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
