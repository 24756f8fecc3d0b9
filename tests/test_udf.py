"""Extension points on small rows built here."""

import os
import uuid

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from eventflow.operators.udf import (
    Accumulator,
    aggregate_with,
    apply_per_window,
    map_with_resource,
    reduce_with,
    table_function,
)


def test_table_function_emits_pairs(spark):
    from pyspark.sql.functions import udtf

    class WordPairs:
        """Emit (word, 1) for every space-separated token of a line."""

        def eval(self, line: str):
            for word in (line or "").split(" "):
                yield word, 1

    fn = udtf(WordPairs, returnType="word string, n int")
    df = spark.createDataFrame([(1, "a b"), (2, "b")], "line_no long, line string")
    got = sorted(tuple(r) for r in table_function(df, fn, ["line"], keep=["line_no"]).collect())
    assert got == [(1, "a", 1), (1, "b", 1), (2, "b", 1)]


def test_resource_opened_once_per_task(spark):
    df = spark.range(0, 100, 1, 4).withColumnRenamed("id", "v")
    opened = spark.sparkContext.accumulator(0)

    def open_resource():
        opened.add(1)
        return {"offset": 1000}

    def fn(res, batch):
        return pd.DataFrame({"v": batch["v"] + res["offset"]})

    out = map_with_resource(df, open_resource, fn, "v long")
    assert sorted(r["v"] for r in out.collect()) == list(range(1000, 1100))
    assert opened.value == 4


@pytest.mark.parametrize("fails", [False, True])
def test_resource_is_closed_even_after_an_error(spark, scratch_dir, fails):
    def fn(path, batch):
        if fails:
            raise ValueError("made up for the test")
        return batch

    def open_resource():
        path = os.path.join(scratch_dir, uuid.uuid4().hex)
        open(path, "w").close()
        return path

    rows = map_with_resource(spark.range(0, 40, 1, 1), open_resource, fn, "id long",
                             close_resource=lambda path: os.rename(path, f"{path}.closed"))
    if fails:
        with pytest.raises(PythonException, match="made up for the test"):
            rows.collect()
    else:
        assert len(rows.collect()) == 40
    opened = os.listdir(scratch_dir)
    assert opened and all(name.endswith(".closed") for name in opened)


def test_custom_aggregates_with_hot_key_and_nulls(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", 3), ("cold", None), (None, 7)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(5)
    acc = Accumulator(create=lambda: 0,
                      add=lambda a, r: a + (0 if pd.isna(r["v"]) else int(r["v"])),
                      merge=lambda a, b: a + b, result=lambda a: (a,))
    got = {r["k"]: r["total"] for r in aggregate_with(df, ["k"], ["v"], acc, "total long").collect()}
    assert got == {"hot": sum(range(500)), "cold": 3, None: 7}
    biggest = {r["k"]: r["v"] for r in
               reduce_with(df.where(F.col("v").isNotNull()), ["k"], "v", max, "long").collect()}
    assert biggest == {"hot": 499, "cold": 3, None: 7}


def test_batch_accumulators_run_once_per_key(spark):
    rows = [(("a", "b", None)[i % 3], i % 2 or None, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, m long, v long").repartition(2)
    acc = Accumulator(create=lambda: (0, 0), add=None, merge=lambda a, b: (a[0] + b[0], a[1] + b[1]), result=lambda a: a,
                      add_rows=lambda a, part: (a[0] + 1, a[1] + sum(part.column("v").to_pylist())))
    found = {(r["k"], r["m"]): (r["calls"], r["total"])
             for r in aggregate_with(df, ["k", "m"], ["v"], acc, "calls long, total long").collect()}
    want = {}
    for k, m, v in rows:
        want[k, m] = want.get((k, m), 0) + v
    assert {key: total for key, (_, total) in found.items()} == want
    assert all(calls <= 2 for calls, _ in found.values())


def test_window_function_gets_bounds_and_rows(spark):
    df = spark.createDataFrame([("a", 1000, 5), ("a", 4000, 7), ("a", 6000, 1)],
                               "k string, t long, v long")

    def fn(key, start, end, rows):
        return pd.DataFrame([{"k": key[0], "start": start, "end": end, "n": len(rows),
                              "top": int(rows["v"].max())}])

    got = sorted(tuple(r) for r in apply_per_window(
        df, ["k"], "t", 5000, fn, "k string, start long, end long, n long, top long").collect())
    assert got == [("a", 0, 5000, 2, 7), ("a", 5000, 10000, 1, 1)]


def test_tasks_open_only_the_first_city_file(spark, small_dir, monkeypatch):
    from eventflow.plans import extensions, traffic

    opened = []
    resource = extensions._city_file_resource
    monkeypatch.setattr(extensions, "_city_file_resource", lambda path: opened.append(path) or resource(path))
    want = sorted(map(tuple, traffic.static_city_lookup(spark, small_dir).collect()), key=str)
    assert sorted(map(tuple, extensions.map_with_resource(spark, small_dir).collect()), key=str) == want
    first = extensions.first_city_file(spark, small_dir).count()
    assert spark.read.parquet(opened[0]).count() == first < spark.read.parquet(f"{small_dir}/city_files.parquet").count()
    assert len(opened) == 1
