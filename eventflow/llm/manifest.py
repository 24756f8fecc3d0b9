"""Merkle manifest of a dataset: a digest for every row, group and the whole, with proofs for single rows.

The leaves of a group stand in the order of their ids.  Their places come from bitmaps, without a sort of the
rows.  A group's ids are merged into 64-bit words, of which only those with a set bit are kept.  A
directory holds the number of rows before each word.  A leaf's place is that number plus the
set bits below its own.

Nodes are then gathered into arrays of ``2 ** LEVELS`` slots, keyed by group and leading place, and
each array is reduced by ``LEVELS`` levels at once, until one node per group is left.  The way back down
hands every array the proof of its top node, and so every row gets its own proof.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventflow.llm.common import materialise
from eventflow.operators.joins import broadcast_if_bounded
from eventflow.operators.ordering import distinct_rank, running_index

#: Tree levels per array of nodes; bits of the word number that one directory level orders.
LEVELS, DIRECTORY_BITS = 12, 15

_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (hex) of a row: each value as byte count, colon and text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) over all sibling digests of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["before"], x["after"])), "").cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]).cast("binary"), 256))


def _with_rows_before(words: DataFrame, bits: int) -> DataFrame:
    """Add ``before``, the rows of the group's earlier words, to words (group, word, n, ...) numbered below 2 ** bits.

    Words are summed within runs of ``2 ** DIRECTORY_BITS`` numbers, and the runs in the same way, so no
    task orders more than one run.
    """
    earlier = lambda *keys: F.coalesce(F.sum("n").over(
        Window.partitionBy(*keys).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if bits <= DIRECTORY_BITS:
        return words.withColumn("before", earlier("group"))
    words = words.withColumn("run", F.shiftright("word", DIRECTORY_BITS))
    runs = words.groupBy("group", F.col("run").alias("word")).agg(F.sum("n").alias("n"))
    runs = _with_rows_before(runs, bits - DIRECTORY_BITS).select(
        "group", F.col("word").alias("run"), F.col("before").alias("runs_before"))
    return (words.withColumn("inside", earlier("group", "run")).join(runs, ["group", "run"])
            .withColumn("before", F.col("inside") + F.col("runs_before")).drop("run", "inside", "runs_before"))


def with_places(rows: DataFrame) -> DataFrame:
    """Number the rows (group, id, node, ...) of each group from 0 by id, then node; adds place and size.

    ``size`` is the number of rows in the group.  Rows equal in all three take any of their places.
    """
    low, high = rows.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return rows.select("*", F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("size"))
    ids = rows.select("group", (F.shiftright("id", 6) - (low >> 6)).alias("word"), F.expr("cast(id & 63 as int)").alias("bit"))
    repeats = F.collect_list(F.when(F.col("rows") > 1, F.struct("bit", (F.col("rows") - 1).alias("more"))))
    words = (ids.groupBy("group", "word", "bit").agg(F.count(F.lit(1)).alias("rows"))
             .groupBy("group", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"),
                                           F.sum("rows").alias("n"), repeats.alias("repeats")))
    words = materialise(words)
    sizes = words.groupBy("group").agg(F.sum("n").alias("size"))
    directory = _with_rows_before(words, ((high >> 6) - (low >> 6)).bit_length()).join(broadcast_if_bounded(sizes), "group")
    below = F.expr("bit_count(bits & ~shiftleft(-1L, bit))") + F.aggregate(
        F.filter("repeats", lambda x: x["bit"] < F.col("bit")), F.lit(0).cast("long"), lambda n, x: n + x["more"])
    found = (rows.withColumns({"word": F.shiftright("id", 6) - (low >> 6), "bit": F.expr("cast(id & 63 as int)")})
             .join(directory, ["group", "word"]).withColumn("place", F.col("before") + below))
    kept = [*rows.columns, "place", "size"]
    if words.where(F.size("repeats") > 0).isEmpty():
        return found.select(kept)
    again = F.exists("repeats", lambda x: x["bit"] == F.col("bit"))
    tied = found.where(again).withColumn("lead", F.conv(F.substring("node", 1, 12), 16, 10).cast("long"))
    tied = running_index(tied, ["lead", "node"], "tie", partition_by=["group", "id"])
    return found.where(~again).select(kept).unionByName(
        tied.withColumn("place", F.col("place") + F.col("tie") - 1).select(kept))


def _levels(nodes: list[str], size: int, most: int) -> list[list[str]]:
    """An array of nodes and up to ``most`` levels above; ``size`` is the number of nodes in the group."""
    height = min(most, (size - 1).bit_length())
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _reduced(key: tuple, nodes: pa.Table, most: int) -> pa.Table:
    """The top node of one array, as a node of the next round."""
    nodes = nodes.sort_by("place")
    size = nodes["size"][0].as_py()
    top = _levels(nodes["node"].to_pylist(), size, most)[-1]
    return pa.table({"group": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size >> most)], "node": top})


def _proven(nodes: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """Each row of one array with its proof, which ends in the proof of the array's top node."""
    nodes = nodes.sort_by("place")
    levels = _levels(nodes["node"].to_pylist(), nodes["size"][0].as_py(), most)
    slots, before, after = np.arange(len(nodes)), [], []
    for height, level in enumerate(levels[:-1]):
        at = slots >> height
        sibling = np.array([*level, ""], dtype=object)[np.minimum(at ^ 1, len(level))]
        before.append(np.where(at & 1, sibling, ""))
        after.append(np.where(at & 1, "", sibling))
    for step in above["proof"][0].as_py():
        before.append(np.full(len(slots), step["before"], dtype=object))
        after.append(np.full(len(slots), step["after"], dtype=object))
    flat = [pa.array(np.stack(x, axis=1).ravel() if x else [], type=pa.string()) for x in (before, after)]
    proof = pa.ListArray.from_arrays(pa.array(np.arange(len(slots) + 1) * len(before), type=pa.int32()),
                                     pa.StructArray.from_arrays(flat, names=["before", "after"]))
    top = pa.array([above["top"][0].as_py()] * len(slots), type=pa.string())
    return nodes.append_column("proof", proof).append_column("top", top)


def reduce_levels(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Rounds of nodes (group, place, size, node): the given ones first, one node for each group last.

    Each round removes up to ``most`` levels.
    """
    rounds, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(rounds) == 1 or size > 1:
        rounds.append(materialise(rounds[-1].select("group", "place", "size", "node")
                                  .groupBy("group", F.shiftright("place", most).alias("array"))
                                  .applyInArrow(lambda key, rows: _reduced(key, rows, most), "group long, place long, size long, node string")))
        size = -(-size >> most)
    return rounds


def prove(rounds: list[DataFrame], tops: DataFrame, most: int) -> DataFrame:
    """Rows of the first round with ``proof`` and ``top``, given these (group, place, proof, top) for the last round."""
    for nodes in reversed(rounds[:-1]):
        schema = StructType([*nodes.schema.fields, *tops.select("proof", "top").schema.fields])
        tops = (nodes.groupBy("group", F.shiftright("place", most).alias("array"))
                .cogroup(tops.groupBy("group", "place"))
                .applyInArrow(lambda rows, above: _proven(rows, above, most), schema))
    return tops


def build_manifest(leaves: DataFrame, group: str, key: str, leaf: str, levels: int = LEVELS) -> DataFrame:
    """``leaves`` with ``subroot`` (digest of the row's group), ``root`` (of all rows) and ``proof``.

    The leaves of a group stand by ``key`` (an integer; null counts as the smallest), equal keys by
    ``leaf`` (hex text, not null).  While several nodes remain, each two neighbours become the SHA-256 of their joined hex
    text; one left over at the end becomes its own.  Groups stand by value, null first, and are
    reduced to the root in the same way, ``levels`` levels at a time.  ``proof`` lists what stands before and after the row's node at each
    level.  Columns named subroot, root or proof are replaced.  An empty table gives an empty result.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    ranks = materialise(distinct_rank(leaves, group, "__rank").withColumnRenamed(group, "__value"))
    rows = leaves.join(broadcast_if_bounded(ranks), F.col(group).eqNullSafe(F.col("__value"))).select(
        F.col("__rank").alias("group"), F.coalesce(F.col(key).cast("long"), F.lit(-2**63)).alias("id"),
        F.col(leaf).alias("node"), F.struct(*leaves.columns).alias("row"))
    rounds = reduce_levels(materialise(with_places(rows).drop("id")), levels)
    subroots = rounds[-1].select(F.lit(0).cast("long").alias("group"), F.col("group").alias("place"),
                                 F.lit(ranks.count()).cast("long").alias("size"), "node")
    upper = reduce_levels(subroots, levels)
    no_steps = F.from_json(F.lit("[]"), _PROOF)
    proven = prove(upper, upper[-1].select("group", "place", no_steps.alias("proof"), F.col("node").alias("top")), levels)
    root = upper[-1].first()
    tops = materialise(proven.select(F.col("place").alias("group"), F.lit(0).cast("long").alias("place"), "proof",
                                     F.col("node").alias("top")))
    return prove(rounds, tops, levels).select("row.*", F.col("top").alias("subroot"),
                                      F.lit(root["node"] if root else None).cast("string").alias("root"), "proof")
