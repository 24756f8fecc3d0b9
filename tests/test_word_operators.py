"""Count expansion and changelogs on small rows built here."""

from pyspark.sql import functions as F

from eventflow.operators.words import expand_counts, retract_changelog, running_counts, tokenize


def test_expand_counts_in_chunks_is_exact(spark):
    counts = spark.createDataFrame([("hot", 2503), ("one", 1), ("none", 0)], "w string, n long")
    out = expand_counts(counts, F.col("n"), "k", keys=["w"], chunk=100)
    got = {r["w"]: sorted(v["k"] for v in out.where(F.col("w") == r["w"]).collect())
           for r in counts.collect()}
    assert got["hot"] == list(range(1, 2504))
    assert got["one"] == [1] and got["none"] == []
    even = expand_counts(counts, F.col("n"), "k", keys=["w"], start=2, step=2, chunk=7)
    assert sorted(r["k"] for r in even.where("w = 'hot'").collect()) == list(range(2, 2504, 2))


def test_running_counts_and_changelog(spark):
    lines = spark.createDataFrame([(1, "a b a"), (2, ""), (3, "b  a")], "line_no long, line string")
    toks = tokenize(lines, keep=["line_no"], token_col="word")
    run = {(r["line_no"], r["pos"]): (r["word"], r["cnt"]) for r in
           running_counts(toks, ["line_no", "pos"], buckets=2).collect()}
    assert run == {(1, 0): ("a", 1), (1, 1): ("b", 1), (1, 2): ("a", 2), (2, 0): ("", 1),
                   (3, 0): ("b", 2), (3, 1): ("", 2), (3, 2): ("a", 3)}
    log = retract_changelog(running_counts(toks, ["line_no", "pos"], buckets=2)).collect()
    assert len(log) == 7 + 4
    assert sorted((r["is_add"], r["cnt"]) for r in log if r["line_no"] == 3 and r["pos"] == 2) == \
        [(False, 2), (True, 3)]
