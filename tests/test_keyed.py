"""The stateful order processor on a small stream of made-up orders."""

import os

import pyarrow.parquet as pq
import pyarrow as pa

from eventflow.sources.files import watch_parquet_folder
from eventflow.streaming.keyed import (
    ORDER_OUTPUT_SCHEMA,
    OrderTimeoutProcessor,
    order_block,
    order_events_with_time,
    run_keyed,
)
from eventflow.streaming.word_count import start_with_conf

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def test_processor_pays_and_times_out(spark, scratch_dir):
    schema = pa.schema([("event_seq", pa.int64()), ("oid", pa.int64()),
                        ("event_type", pa.string()), ("event_ms", pa.int64())])
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    t0 = 1_715_000_000_000
    first = [(1, 1, "create", t0), (2, 2, "create", t0), (3, 1, "pay", t0 + 8999),
             (4, 3, "pay", t0 + 100)]
    later = [(5, 9, "cancel", t0 + 60000)]
    for name, rows in (("a.parquet", first), ("b.parquet", later)):
        pq.write_table(pa.Table.from_pylist(
            [dict(zip(schema.names, r)) for r in rows], schema=schema),
            os.path.join(folder, name))
    events = order_events_with_time(watch_parquet_folder(
        spark, folder, spark.read.parquet(os.path.join(folder, "a.parquet")).schema, 1))
    out = run_keyed(events, "oid", OrderTimeoutProcessor(9000), ORDER_OUTPUT_SCHEMA,
                    event_time_col="event_ts")
    writer = (out.writeStream.format("parquet").option("path", os.path.join(scratch_dir, "out"))
              .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
              .outputMode("append").trigger(availableNow=True))
    start_with_conf(writer, spark, {"spark.sql.shuffle.partitions": 2,
                                    "spark.sql.streaming.stateStore.providerClass": ROCKSDB}
                    ).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.schema(ORDER_OUTPUT_SCHEMA)
                 .parquet(os.path.join(scratch_dir, "out")).collect())
    assert got == [(1, "paid_on_time", t0, t0 + 8999), (2, "timeout", t0, None)]


def test_orders_of_a_block_keep_their_own_deadlines(spark, scratch_dir):
    """Made-up orders that share one key, over three micro-batches."""
    schema = pa.schema([("event_seq", pa.int64()), ("oid", pa.int64()),
                        ("event_type", pa.string()), ("event_ms", pa.int64())])
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    t0 = 1_715_000_000_000
    batches = [
        [(1, 1, "create", t0), (2, 2, "create", t0 + 5000), (3, 3, "create", t0 + 6000), (4, 4, "create", t0 + 7000)],
        [(5, 4, "cancel", t0 + 10_000), (6, 3, "pay", t0 + 12_000)],
        [(7, 1, "pay", t0 + 20_000), (8, 9, "cancel", t0 + 60_000)],
    ]
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"{i}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    events = order_events_with_time(watch_parquet_folder(
        spark, folder, spark.read.parquet(folder).schema, 1)).withColumn("block", order_block("oid", 1))
    out = run_keyed(events, "block", OrderTimeoutProcessor(9000), ORDER_OUTPUT_SCHEMA, event_time_col="event_ts")
    writer = (out.writeStream.format("parquet").option("path", os.path.join(scratch_dir, "out"))
              .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
              .outputMode("append").trigger(availableNow=True))
    start_with_conf(writer, spark, {"spark.sql.shuffle.partitions": 2,
                                    "spark.sql.streaming.stateStore.providerClass": ROCKSDB}
                    ).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.schema(ORDER_OUTPUT_SCHEMA)
                 .parquet(os.path.join(scratch_dir, "out")).collect())
    assert got == [(1, "paid_late", t0, t0 + 20_000), (1, "timeout", t0, None),
                   (2, "timeout", t0 + 5000, None), (3, "paid_on_time", t0 + 6000, t0 + 12_000)]
