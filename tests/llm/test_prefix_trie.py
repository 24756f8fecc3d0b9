"""Conversation beginnings over a few hand-made turns."""

import hashlib

from eventflow.llm.prefix_trie import build_prefix_trie


def ends(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_shared_beginnings(spark):
    # Made-up chat turns.  Conversation 4 has no turn, 5 repeats 1, 3 differs from them in its second turn.
    turns = [(1, 10, "user", "hi"), (1, 20, "bot", "hello"), (5, 1, "user", "hi"), (5, 2, "bot", "hello"),
             (3, None, "user", "hi"), (3, 0, "bot", "bye"), (3, 1, None, None), (None, 1, "user", "lost")]
    found = build_prefix_trie(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                              spark.createDataFrame([(i,) for i in (1, 3, 4, 5, None)], "conv_id long"))
    assert {tuple(r) for r in found.collect()} == {
        (1, 0, None, 4, 1, 2, 9, ends(4)),
        (1, 1, 1, 3, 2, 2, 9, ends()),
        (1, 2, 1, 2, 0, 1, 5, ends(1, 5)),
        (3, 2, 1, 1, 1, 1, 0, ends()),
        (3, 3, 3, 1, 0, 1, 0, ends(3)),
    }


def test_long_conversation_and_empty_table(spark):
    turns = spark.range(1000).selectExpr("7L as conv_id", "id as turn", "'user' as role", "'x' as text")
    rows = build_prefix_trie(turns, turns.select("conv_id")).orderBy("depth").collect()
    assert [(r["depth"], r["parent_conv_id"], r["n_children"]) for r in rows] == [
        (d, 7 if d else None, int(d < 1000)) for d in range(1001)]
    assert build_prefix_trie(turns.limit(0), turns.select("conv_id").limit(0)).collect() == []
