"""Tree of all conversation beginnings, with how many conversations share each.

Each turn becomes an id that depends on its place, role and text.  A beginning is identified by the
exclusive or of its turn ids, which a running scan gives for every turn.  Conversations are laid out
in blocks of ``BLOCK`` positional turn-id columns.  One ``ROLLUP`` over these columns then counts all
beginnings together, and ``grouping_id`` tells their length within the block.  Longer conversations
continue in further blocks, keyed by the beginning before the block, so that conversations of any length take one pass.

Figures of a subtree are sums over conversations too: what a node adds is booked on the smallest
conversation through it, and a second rollup adds these bookings up for every beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import materialise
from eventflow.operators.joins import broadcast_if_bounded
from eventflow.operators.ordering import Scan, running_index, scan

BLOCK = 8
#: Nodes with more children than this send their id to all tasks; ids that differ only in so many low bits are
#: joined into one text.
MANY_CHILDREN, ID_BITS = 10_000, 12

_NODE = ["depth", "a", "b"]


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, block, a, b, t1, t2, ...): turn ids by position, after the beginning (a, b).

    A turn id is a struct of two hashes and the length of the text.
    """
    text = F.coalesce("text", F.lit(""))
    code = lambda seed: F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), text)
    slim = materialise(turns.where("conv_id is not null").select(
        "conv_id", "turn", code(1).alias("x"), code(2).alias("y"), F.char_length(text).cast("long").alias("chars")))
    placed = running_index(slim, ["turn", "x", "y"], "place", partition_by=["conv_id"])
    coded = placed.select("conv_id", "place", "chars", *[
        F.xxhash64(F.lit(i), "place", "x", "y").alias(name) for i, name in enumerate(("a", "b"))])
    before = scan(coded, ["place"], [Scan("before_a", "xor", F.col("a"), inclusive=False),
                                     Scan("before_b", "xor", F.col("b"), inclusive=False)], partition_by=["conv_id"])
    slot = F.col("place") - 1
    columns = [F.max(F.when(slot % BLOCK == i, F.struct("a", "b", "chars"))).alias(f"t{i + 1}") for i in range(BLOCK)]
    first = slot % BLOCK == 0
    found = before.groupBy("conv_id", F.floor(slot / BLOCK).alias("block")).agg(
        F.max(F.when(first, F.col("before_a"))).alias("a"), F.max(F.when(first, F.col("before_b"))).alias("b"), *columns)
    silent = conversations.select("conv_id").distinct().join(found.select("conv_id"), "conv_id", "left_anti")
    zero = F.lit(0).cast("long")
    return found.unionByName(silent.select("conv_id", zero.alias("block"), zero.alias("a"), zero.alias("b")),
                             allowMissingColumns=True)


def _added(start: str, turns: list[Column]) -> Column:
    """The beginning ``start`` with more turns; null turns add nothing."""
    return reduce(lambda x, t: x.bitwiseXOR(F.coalesce(t[start], F.lit(0))), turns, F.col(start))


def _rolled_up(blocks: DataFrame, measures: str) -> DataFrame:
    """Measures for every beginning: _NODE, chars (of its last turn), parent_a, parent_b and the measures."""
    names = [f"t{i + 1}" for i in range(BLOCK)]
    groups = blocks.sparkSession.sql(
        f"SELECT block, a, b, {', '.join(names)}, grouping_id() AS rolled, {measures} "
        f"FROM {{blocks}} GROUP BY block, a, b, ROLLUP({', '.join(names)})", blocks=blocks)
    turns = [F.col(n) for n in names]
    level = BLOCK - F.bit_count("rolled")
    last = F.element_at(F.array(*turns), F.greatest(level, F.lit(1)).cast("int"))
    # A conversation that ended within the block has no turn at the deeper levels; the top of a later block is
    # the last beginning of the block before.
    is_node = F.when(level > 0, last.isNotNull()).otherwise(F.col("block") == 0)
    whole = {x: _added(x, turns) for x in ("a", "b")}
    return groups.where(is_node).select(
        (F.col("block") * BLOCK + level).alias("depth"), whole["a"].alias("a"), whole["b"].alias("b"),
        F.when(level > 0, last["chars"]).otherwise(0).alias("chars"),
        *[F.when(level > 0, whole[x].bitwiseXOR(last[x])).alias(f"parent_{x}") for x in ("a", "b")],
        *[c for c in groups.columns if c not in {"block", "a", "b", "rolled", *names}])


def _parents(nodes: DataFrame) -> DataFrame:
    """(depth, a, b, parent_conv_id) of every node but the root; parents of many nodes are sent to all tasks."""
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"), "n_children")
    key, below = ["depth", "parent_a", "parent_b"], nodes.where("depth > 0").select(*_NODE, "parent_a", "parent_b")
    many = broadcast_if_bounded(parents.where(F.col("n_children") > MANY_CHILDREN))
    few = parents.where(F.col("n_children") <= MANY_CHILDREN)
    return (below.join(many, key).unionByName(below.join(many, key, "left_anti").join(few, key))
            .select(*_NODE, "parent_conv_id"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ascending, comma-joined conversation ids (conv_id) of each node.

    Ids are joined to texts of up to ``2 ** ID_BITS`` numbers first; one task then reads a node's texts in order, as a stream.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in batch[[*_NODE, "ids"]].itertuples(index=False, name=None):
                if key == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pd.DataFrame(done, columns=columns)
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=columns)

    columns = [*_NODE, "ends_sha256"]
    joined = ends.groupBy(*_NODE, F.shiftright("conv_id", ID_BITS).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))
    return (joined.repartition(*_NODE).sortWithinPartitions(*_NODE, "part")
            .mapInPandas(digest, "depth long, a long, b long, ends_sha256 string"))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns stand by ``turn`` (a number), null first; equal ones in a fixed order that depends on role and text.
    A null role or text counts as empty.  ``conversations`` (conv_id) also names those without a turn; they belong to the root only.
    Returns conv_id (the smallest one that begins so), depth (number of turns), parent_conv_id (null
    for the root), n_convs, n_children, n_leaves (childless nodes from here down), saved_tokens (characters
    stored once instead of n_convs times, from here down) and ends_sha256 (digest of the ids
    of conversations that end here).  Conversation ids are integers; without any, the result is empty.
    """
    blocks = materialise(_blocks(turns, conversations.where("conv_id is not null")))
    counted = materialise(_rolled_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs"))
    children = counted.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = materialise(counted.join(children, _NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "saved": (F.col("n_convs") - 1) * F.col("chars")}))
    booked = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"),
                                          F.count(F.when(F.col("n_children") == 0, 1)).alias("leaves"))
    below = _rolled_up(blocks.join(booked, "conv_id"), "sum(saved) AS all_saved, sum(leaves) AS n_leaves").select(
        *_NODE, "all_saved", "n_leaves")
    # A conversation's bookings lie on one path; those above a node on that path don't belong to its subtree.
    above = scan(nodes.where("n_convs > 1").select(*_NODE, "conv_id", "saved"), ["depth"],
                 [Scan("above", "sum", F.col("saved"), inclusive=False)], partition_by=["conv_id"]).select(*_NODE, "above")
    turn = [F.col(f"t{i + 1}") for i in range(BLOCK)]
    used = reduce(lambda n, t: n + t.isNotNull().cast("long"), turn, F.lit(0).cast("long"))
    last = blocks.groupBy("conv_id").agg(F.max_by(F.struct(
        (F.col("block") * BLOCK + used).alias("depth"), _added("a", turn).alias("a"), _added("b", turn).alias("b")),
        "block").alias("end"))
    ends = _id_digests(last.select("end.*", "conv_id"))
    return (nodes.join(below, _NODE).join(above, _NODE, "left").join(_parents(nodes), _NODE, "left").join(ends, _NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.when(F.col("n_convs") > 1, F.col("all_saved") - F.col("above")).otherwise(0).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
