"""Manifest digests and proofs against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from eventflow.llm.manifest import build_manifest, folded_root, row_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 12])
def test_roots_and_proofs(spark, levels):
    # Sparse, negative and missing ids; one group has a single row; one row is there twice.
    rows = [("b", i * i * i, f"text {i}") for i in range(-9, 12)] + [(None, None, "no id"), (None, 4, "x"), ("a", 1, "alone")]
    rows += [rows[3]]
    df = spark.createDataFrame(rows, "part string, n long, root string").withColumn("leaf", row_digest(F.col("root")))
    found = build_manifest(df, "part", "n", "leaf", levels=levels)
    assert found.columns == ["part", "n", "leaf", "subroot", "root", "proof"]
    groups = [sorted(((r[1] if r[1] is not None else -2**63, digest(f"{len(r[2])}:{r[2]}")) for r in rows if r[0] == part))
              for part in (None, "a", "b")]
    subroots = {part: top([x[1] for x in g]) for part, g in zip((None, "a", "b"), groups, strict=True)}
    out = found.withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r["subroot"] == subroots[r["part"]]
        assert r["root"] == r["folded"] == top(list(subroots.values()))


def test_empty_table(spark):
    none = spark.createDataFrame([], "part string, n long, leaf string")
    assert build_manifest(none, "part", "n", "leaf").collect() == []
