"""Jobs without a simple SQL statement, checked against direct Python replays."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventflow.plans import events, extensions, layout


def _order_replay(rows, timeout_ms=9000):
    """Replay the payment-timeout rules row by row with an explicit timer list."""
    rows = sorted(rows, key=lambda r: r["event_seq"])
    state, armed, out = {}, {}, []
    max_ms = None

    def fire(wm):
        for oid in list(armed):
            if armed[oid] <= wm:
                out.append((oid, "timeout", state[oid], None))
                del armed[oid]

    for r in rows:
        oid, kind, ms = r["oid"], r["event_type"], r["event_ms"]
        if kind == "create" and oid not in state:
            state[oid] = ms
            armed[oid] = ms + timeout_ms
        elif kind == "pay" and oid in state:
            c = state[oid]
            if ms < c + timeout_ms:
                out.append((oid, "paid_on_time", c, ms))
                armed.pop(oid, None)
            else:
                out.append((oid, "paid_late", c, ms))
        else:
            state.pop(oid, None)
            armed.pop(oid, None)
        max_ms = ms if max_ms is None else max(max_ms, ms)
        fire(max_ms - 1)
    fire(float("inf"))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_order_timeout_matches_replay(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip("folder missing")
    rows = pq.read_table(os.path.join(base, "order_events.parquet")).to_pylist()
    got = sorted((tuple(r) for r in events.order_timeout(spark, base).collect()), key=repr)
    assert got == _order_replay(rows)


def test_custom_aggregate_matches_pandas(spark, odd_dir):
    import math

    rows = pq.read_table(os.path.join(odd_dir, "car_passes.parquet"),
                         columns=["monitor_id", "speed"]).to_pylist()
    sums = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        acc = sums[r["monitor_id"]]
        if r["speed"] is not None:
            acc[0] += 1
            acc[1] += r["speed"]
            acc[2] += r["speed"] ** 2
    got = {r["monitor_id"]: (r["readings"], r["mean_speed"], r["sd_speed"])
           for r in extensions.custom_aggregate(spark, odd_dir).collect()}
    assert set(got) == set(sums)
    for key, (n, s, q) in sums.items():
        if n:
            want = (n, s / n, math.sqrt(float(q * n - s * s) / float(n * n)))
        else:
            want = (0, None, None)
        assert got[key] == want


def test_partitioners_keep_rows_and_balance(spark, odd_dir):
    total = spark.read.parquet(os.path.join(odd_dir, "car_passes.parquet")).count()
    by_key = layout.partition_by_key(spark, odd_dir)
    assert by_key.count() == total
    spread = by_key.groupBy("car_id").agg(F.countDistinct("partition")).collect()
    assert all(r[1] == 1 for r in spread)
    for job, (lo, hi) in ((layout.partition_random, (0.8, 1.2)),
                          (layout.partition_balanced, (0.9, 1.1))):
        placed = job(spark, odd_dir)
        sizes = [r["count"] for r in placed.groupBy("partition").count().collect()]
        assert placed.select("pass_seq").distinct().count() == total
        mean = total / 16
        assert len(sizes) == 16 and all(lo * mean <= s <= hi * mean for s in sizes)


def test_random_partition_is_repeatable(spark, odd_dir):
    first = {r["pass_seq"]: r["partition"] for r in layout.partition_random(spark, odd_dir).collect()}
    again = {r["pass_seq"]: r["partition"] for r in layout.partition_random(spark, odd_dir).collect()}
    assert first == again


def test_window_apply_sees_whole_windows(spark, odd_dir):
    got = extensions.window_apply(spark, odd_dir)
    assert got.where("passes < 1").count() == 0
    assert got.select("city_id", "window_start_ms").distinct().count() == got.count()
