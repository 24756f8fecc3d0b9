"""The distributed ordered scan against a brute-force replay, hot and null keys included."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventflow.operators.ordering import Scan, aggregate_changelog, scan


def _brute(rows):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[1]].append(r)
    out = {}
    for lst in by_key.values():
        lst.sort()
        for i, (seq, _, v) in enumerate(lst):
            before = [x[2] for x in lst[:i] if x[2] is not None]
            after = [x[2] for x in lst[i + 1:] if x[2] is not None]
            out[seq] = (sum(x[2] or 0 for x in lst[:i + 1]), max(before) if before else None,
                        before[-1] if before else None, after[0] if after else None,
                        len(lst) - i,
                        sorted(x[2] for x in lst[:i + 1] if x[2] is not None))
    return out


def test_scan_matches_replay_with_hot_key_and_nulls(spark):
    rng = random.Random(7)
    # One key holds most rows, one key is null, values are sometimes null.
    rows = [(i * 3, rng.choice(["hot", "hot", "hot", "cold", None]),
             rng.choice([None, rng.randint(0, 100)])) for i in range(1500)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    specs = [Scan("s", "sum", F.col("v")), Scan("mx", "max", F.col("v"), inclusive=False),
             Scan("la", "nearest", F.col("v"), inclusive=False),
             Scan("nx", "nearest", F.col("v"), inclusive=False, reverse=True),
             Scan("rs", "sum", F.lit(1), reverse=True),
             Scan("col", "collect", F.col("v"))]
    out = scan(df, ["seq"], specs, partition_by=["k"], buckets=6)
    want = _brute(rows)
    for r in out.collect():
        got = (r["s"], r["mx"], r["la"], r["nx"], r["rs"], sorted(r["col"]))
        assert got == want[r["seq"]], r["seq"]


def test_global_scan_is_exact_across_buckets(spark):
    rng = random.Random(3)
    rows = [(i, None, rng.randint(-50, 50)) for i in range(800)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    out = scan(df, ["seq"], [Scan("m", "max", F.col("v"), inclusive=False)], buckets=5)
    got = {r["seq"]: r["m"] for r in out.collect()}
    best = None
    for seq, _, v in rows:
        assert got[seq] == best
        best = v if best is None else max(best, v)


def test_single_bucket_and_empty_input(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "a", 7)], "seq long, k string, v long")
    out = scan(df, ["seq"], [Scan("s", "sum", F.col("v"))], partition_by=["k"], buckets=1)
    assert sorted(r["s"] for r in out.collect()) == [5, 12]
    empty = df.where("false")
    assert scan(empty, ["seq"], [Scan("s", "sum", F.col("v"))], buckets=4).count() == 0


def test_distinct_rank_over_strings(spark):
    from eventflow.operators.ordering import distinct_rank

    names = ["b.csv", "a.csv", "é.csv", "B.csv", "a.csv", "z.csv", "a.csv"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: r["rank"] for r in distinct_rank(df, "name", partitions=3).collect()}
    assert got == {n: i for i, n in enumerate(sorted(set(names)))}


def test_hot_key_is_split_over_buckets(spark):
    from eventflow.operators.ordering import BUCKET_COL, with_order_buckets

    rows = [(i, "hot" if i % 10 else "cold") for i in range(2000)]
    df = spark.createDataFrame(rows, "seq long, k string")
    staged = with_order_buckets(df, "seq", 8)
    spread = staged.where("k = 'hot'").select(BUCKET_COL).distinct().count()
    assert spread == 8


def test_gap_sessions_match_replay(spark):
    from eventflow.operators.ordering import gap_sessions

    rng = random.Random(11)
    rows, seq = [], 0
    for key in ["hot"] * 6 + ["a", "b", None]:
        t = rng.randint(0, 50)
        for _ in range(rng.randint(1, 120)):
            seq += 1
            t += rng.choice([0, 1, 3, 10, 11, 40])
            rows.append((seq, key, t))
    df = spark.createDataFrame(rows, "seq long, k string, t long")
    got = {r["seq"]: r["start"] for r in
           gap_sessions(df, ["k"], "t", "seq", 10, start_col="start", buckets=7).collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for lst in by_key.values():
        lst.sort(key=lambda r: (r[2], r[0]))
        start, prev = None, None
        for seq_, _, t in lst:
            if prev is None or t - prev > 10:
                start = t
            assert got[seq_] == start, seq_
            prev = t


def test_running_fingerprint(spark):
    rows = [(i, "hot" if i % 5 else "cold", (i * 7919) ** 3 % 2**40) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    found = {r["seq"]: (r["before"], r["so_far"]) for r in scan(df, ["seq"], [
        Scan("before", "xor", F.col("v"), inclusive=False), Scan("so_far", "xor", F.col("v"))], ["k"], buckets=4).collect()}
    state = {"hot": 0, "cold": 0}
    for seq, key, value in rows:
        assert found[seq] == (state[key], state[key] ^ value)
        state[key] ^= value


@pytest.mark.parametrize("buckets", [1, 4])
def test_changelog_of_several_aggregates(spark, buckets):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "b", None]), rng.choice([None, 0, 3, 7, -2])) for i in range(80)]
    df = spark.createDataFrame(rows, "seq long, k string, v long").repartition(3)
    specs = [Scan("total", "sum", F.col("v")), Scan("top", "max", F.col("v"))]
    found = aggregate_changelog(df, ["seq"], specs, ["k"], buckets=buckets).collect()
    want, held = [], {}
    for seq, k, v in rows:
        total, top = held.get(k, (None, None))
        new = (total, top) if v is None else ((total or 0) + v, v if top is None else max(top, v))
        if k not in held:
            want.append((seq, k, v, True, *new))
        elif new != held[k]:
            want += [(seq, k, v, False, *held[k]), (seq, k, v, True, *new)]
        held[k] = new
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_running_lists_of_a_busy_key_come_from_several_tasks(spark):
    from eventflow.operators.ordering import running_lists

    rng = random.Random(4)
    rows = [(i, "busy" if i % 2 else rng.choice("ab"), rng.randint(0, 99), rng.choice("xyz")) for i in range(12_000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "seq long, k string, t long, v string")
    kept = df.where("k = 'busy'").union(df.where("seq < 300 and k <> 'busy'"))
    found = running_lists(kept, "k", "seq", ["t", "seq"], "v", "path").where("seq < 300 or seq > 11900")
    got = found.withColumn("task", F.spark_partition_id()).collect()
    want = {}
    for seq, k, _, _ in rows:
        if seq < 300 or seq > 11_900 and k == "busy":
            want[seq] = (k, [v for _, s, v in sorted((t, s, v) for s, other, t, v in rows if other == k and s <= seq)])
    assert len(got) == len(want)
    assert {r["seq"]: (r["k"], r["path"]) for r in got} == want
    assert len({r["task"] for r in got if r["k"] == "busy"}) > 1
