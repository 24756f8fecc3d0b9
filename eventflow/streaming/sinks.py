"""Idempotent sinks for micro-batch outputs.

Structured Streaming may run a micro-batch again after a failure.  Every sink
here is written so that replaying batch ``n`` leaves the target unchanged:

* :class:`UpsertLog` keeps one folder per batch id, rewritten as a whole on
  replay; a key's current value is the one from its latest batch.
* :class:`JdbcUpsert` stages a batch in a table and merges it by key.
* :func:`write_key_values` sets keys (or hash fields) in a key-value store through
  a caller-supplied client; setting the same value twice changes nothing.
* :func:`write_topic` publishes records to a message topic.
"""

from __future__ import annotations

from typing import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``; any error but a missing path is raised."""
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


class UpsertLog:
    """A keyed table kept as one folder of upserts per micro-batch.

    ``write(df, batch_id)`` replaces folder ``batch_id=<n>`` (so a replayed batch
    writes the same content again); ``current()`` returns, per key, the row of the
    latest batch (optionally only batches before ``before``).  ``compact(upto)``
    stores the table as of batch ``upto`` in a sibling folder, after which reads
    start from that snapshot and only scan the batches written since.
    """

    def __init__(self, path: str, keys: Sequence[str], values: Sequence[str]):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshots"
        self.keys = list(keys)
        self.values = list(values)

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*self.keys, *self.values).write.mode("overwrite")
         .parquet(f"{self.path}/{BATCH_COL}={batch_id}"))

    def exists(self, spark: SparkSession) -> bool:
        return is_written(spark, self.path)

    def _latest_snapshot(self, spark: SparkSession, before: int | None) -> int | None:
        if not is_written(spark, self.snapshots):
            return None
        snaps = spark.read.parquet(self.snapshots).select("upto").distinct()
        if before is not None:
            snaps = snaps.where(F.col("upto") < before)
        row = snaps.agg(F.max("upto")).first()
        return None if row is None else row[0]

    def current(self, spark: SparkSession, before: int | None = None,
                snapshot_below: int | None = None) -> DataFrame:
        log = spark.read.parquet(self.path)
        if before is not None:
            log = log.where(F.col(BATCH_COL) < before)
        snapshot = self._latest_snapshot(spark, snapshot_below if snapshot_below is not None
                                         else before)
        if snapshot is not None:
            base = (spark.read.parquet(self.snapshots).where(F.col("upto") == snapshot)
                    .select(*self.keys, *self.values, F.col("upto").alias(BATCH_COL)))
            log = base.unionByName(log.where(F.col(BATCH_COL) > snapshot)
                                   .select(*self.keys, *self.values, BATCH_COL))
        latest = F.max_by(F.struct(*self.values), F.col(BATCH_COL)).alias("_v")
        return (log.groupBy(*self.keys).agg(latest)
                .select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in self.values]))

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Store the table as of batch ``upto`` (replaces an earlier snapshot of ``upto``).

        The snapshot is built from older snapshots and batches only, never from the
        folder it replaces.
        """
        (self.current(spark, before=upto + 1, snapshot_below=upto).write.mode("overwrite")
         .parquet(f"{self.snapshots}/upto={upto}"))


class JdbcUpsert:
    """Merge each micro-batch into a relational table keyed by ``keys``.

    The batch (latest row per key) is written to ``staging_table`` with Spark's
    parallel JDBC writer, then one ``MERGE`` statement (``merge_sql``, written for
    the target database) updates existing keys and inserts new ones.  Connection
    settings come from the caller.  ``execute`` runs a statement on the database;
    by default it uses the JVM's JDBC driver manager.
    """

    def __init__(self, url: str, table: str, keys: Sequence[str], merge_sql: str,
                 properties: dict | None = None, staging_table: str | None = None,
                 execute: Callable[[str], None] | None = None):
        self.url = url
        self.table = table
        self.keys = list(keys)
        self.merge_sql = merge_sql
        self.properties = dict(properties or {})
        self.staging_table = staging_table or f"{table}_staging"
        self._execute = execute

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.jdbc(self.url, self.staging_table, mode="overwrite",
                      properties=self.properties)
        self.execute(df.sparkSession, self.merge_sql.format(
            table=self.table, staging=self.staging_table, batch_id=batch_id))

    def execute(self, spark: SparkSession, statement: str) -> None:
        if self._execute is not None:
            self._execute(statement)
            return
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, str(value))
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            stmt.execute(statement)
            stmt.close()
        finally:
            conn.close()


def write_key_values(df: DataFrame, client_factory: Callable[[], object], key_col: str,
                     value_col: str, hash_name: str | None = None) -> None:
    """Set every ``key_col -> value_col`` pair in a key-value store, one client per task.

    ``client_factory`` builds a client with ``set(key, value)`` and ``hset(name,
    field, value)`` (for example a Redis client bound to the caller's address and
    database).  With ``hash_name`` the pairs become fields of that hash.
    """
    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        try:
            for row in rows:
                if hash_name is None:
                    client.set(row[key_col], row[value_col])
                else:
                    client.hset(hash_name, row[key_col], row[value_col])
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    df.select(key_col, value_col).foreachPartition(write_partition)


def set_keys_with_replies(df: DataFrame, client_factory: Callable[[], object], key_col: str,
                          value_col: str) -> DataFrame:
    """Set every ``key_col -> value_col`` pair and return the store's reply for each write.

    One client per task, opened when the task starts and closed when it ends;
    columns ``key, value, reply``.
    """
    import pandas as pd

    def run(batches):
        client = client_factory()
        try:
            for batch in batches:
                replies = [str(client.set(k, v)) for k, v in zip(batch[key_col], batch[value_col])]
                yield pd.DataFrame({"key": batch[key_col], "value": batch[value_col],
                                    "reply": replies})
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    return df.select(key_col, value_col).mapInPandas(run, "key string, value string, reply string")


def start_topic_sink(records: DataFrame, bootstrap_servers: str, checkpoint: str,
                     topic: str | None = None, options: dict | None = None):
    """Continuously publish a stream of ``key``/``value`` records (at-least-once)."""
    writer = (records.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", checkpoint))
    if topic is not None:
        writer = writer.option("topic", topic)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return writer.start()


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str | None = None,
                options: dict | None = None) -> None:
    """Publish ``key``/``value`` (and optional ``topic``) columns to a message broker."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
