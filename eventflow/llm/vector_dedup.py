"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the space again and again at the median along a random direction.  Vectors close
to a split go to both sides, so few similar pairs are parted, and several trees find what one
misses.  Only vectors that share a leaf are compared, and each similar pair is counted in the first
leaf that it shares.  Leaves return counts and a spanning forest, never pairs.  Full leaves are
compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import materialise
from eventflow.llm.components import connected_components
from eventflow.llm.simhash import spanning_links
from eventflow.llm.vectors import is_usable, matrix, sample_vectors, usual_size

#: Vectors of a leaf that are compared in one block with those of another.
BLOCK_ROWS = 512
_ROWS_AT_ONCE = 64


class Tree:
    """Random splits with spill: nodes in heap order, a direction and a threshold for each."""

    def __init__(self, sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator):
        self.depth, self.spill = depth, spill
        self.directions = rng.standard_normal((1 << depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.thresholds = np.zeros(1 << depth)
        parts = {1: sample}
        for node in range(1, 1 << depth):
            part = parts.pop(node)
            along = part @ self.directions[node]
            self.thresholds[node] = np.median(along) if len(part) else 0.0
            parts[2 * node] = part[along <= self.thresholds[node]]
            parts[2 * node + 1] = part[along > self.thresholds[node]]

    def leaves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, leaf) of all leaves that a row belongs to."""
        parts = [(1, np.arange(len(points)))]
        for _ in range(self.depth):
            below = []
            for node, rows in parts:
                along = points[rows] @ self.directions[node] - self.thresholds[node]
                below += [(2 * node, rows[along <= self.spill]), (2 * node + 1, rows[along > -self.spill])]
            parts = [x for x in below if len(x[1])]
        return (np.concatenate([rows for _, rows in parts]),
                np.concatenate([np.full(len(rows), node - (1 << self.depth)) for node, rows in parts]))


def _compare(rows: pd.DataFrame, leaf: int, same: bool, least: float) -> pd.DataFrame:
    """Links within a block, or between two blocks, that no earlier leaf has.

    Returns (a, b, n): class a has n vectors more linked to it, and is connected with b.
    """
    rows = rows.sort_values(["block", "id"])
    points = matrix(rows["vector"])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    width = max(map(len, rows["leaves"]))
    held = np.full((len(rows), width), -1)
    for i, own in enumerate(rows["leaves"]):
        held[i, :len(own)] = own
    earlier = np.where((held >= 0) & (held < leaf), held, -1)
    copies, linked = rows["copies"].to_numpy(), np.zeros(len(rows), dtype=np.int64)
    block = rows["block"].to_numpy()

    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(rows), _ROWS_AT_ONCE):
            a, b = np.nonzero(points[start:start + _ROWS_AT_ONCE] @ points.T >= least)
            a += start
            kept = (a < b) & ((block[a] == block[b]) == same)
            a, b = a[kept], b[kept]
            known = np.zeros(len(a), dtype=bool)
            for i in range(width):
                for j in range(width):
                    known |= (earlier[a, i] >= 0) & (earlier[a, i] == earlier[b, j])
            a, b = a[~known], b[~known]
            np.add.at(linked, a, copies[b])
            np.add.at(linked, b, copies[a])
            yield a, b

    root = spanning_links(len(rows), pairs())
    out = np.flatnonzero(linked)
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"a": ids[out], "b": ids[root[out]], "n": linked[out]})


def similar_vectors(rows: DataFrame, least: float = 0.98, trees: int = 4, max_sample: int = 50_000,
                    seed: int = 0) -> DataFrame:
    """Links between vectors of equal label with a cosine of ``least`` or more, as counts and groups.

    ``rows`` has vec_id, embedding and label.  Returns one row per row: vec_id, n_links (other rows
    linked directly), component_id (smallest vec_id reachable, itself included) and kept (vec_id is
    component_id).  A vector that is null or zero, holds null or non-finite components or an unusual
    number of them, or has no label links with nothing.  Equal vectors are compared as one, and
    repeated rows link with each other.  A missing vec_id is never a component's smallest.

    The trees' splits are fitted on about ``max_sample`` vectors; all vectors are placed in them.
    """
    rows = rows.select("vec_id", F.col("embedding").alias("vector"), "label")
    usable = is_usable(F.col("vector")) & F.col("label").isNotNull()
    size = usual_size(rows.where(usable), "vector")
    key = F.concat(F.hex(F.xxhash64("vector", "label")), F.lit("-"), F.hex(F.xxhash64(F.lit(1), "label", "vector")))
    keyed = rows.withColumn("id", F.when(usable & (F.size("vector") == size), key))
    classes = materialise(keyed.where("id is not null").groupBy("id", "label").agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("smallest")))
    total = classes.count()
    if total:
        links = _forest_links(classes, total, least, trees, max_sample, seed)
    else:
        links = rows.sparkSession.createDataFrame([], "a string, b string, n long")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = connected_components(links.where("a <> b").select("a", "b"))
    placed = (classes.select("id", "copies", "smallest").join(counts, "id", "left")
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    heads = placed.groupBy("component").agg(F.min("smallest").alias("head"))
    found = placed.join(heads, "component").select(
        "id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "head")
    joined = keyed.select("vec_id", "id").join(found, "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("head", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _forest_links(classes: DataFrame, total: int, least: float, trees: int, max_sample: int, seed: int
                  ) -> DataFrame:
    """(a, b, n) from all leaves of the forest."""
    sample = sample_vectors(classes, "vector", total, max_sample, seed)
    if not len(sample):
        sample = matrix(classes.limit(1).toPandas()["vector"])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    depth = int(np.clip(np.log2(max(1, total / BLOCK_ROWS)), 0, np.log2(max(1, len(sample) / 16))))
    # Along a random direction, vectors at the limit differ by about that much.
    spill = float(np.sqrt(2 - 2 * least) / np.sqrt(sample.shape[1]))
    rng = np.random.default_rng(seed)
    forest = classes.sparkSession.sparkContext.broadcast(
        [Tree(sample, depth, spill, rng) for _ in range(trees)])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = matrix(batch["vector"])
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            found = [(row, leaf + (number << tree.depth)) for number, tree in enumerate(forest.value)
                     for row, leaf in [tree.leaves(points)]]
            row = np.concatenate([x[0] for x in found])
            leaf = np.concatenate([x[1] for x in found])
            order = np.lexsort((leaf, row))
            ends = np.cumsum(np.bincount(row, minlength=len(batch)))[:-1]
            yield batch.assign(leaves=np.split(leaf[order], ends))

    label, vector = (classes.schema[name].dataType.simpleString() for name in ("label", "vector"))
    placed = materialise(classes.select("id", "label", "copies", "vector").mapInPandas(
        place, f"id string, label {label}, copies long, vector {vector}, leaves array<int>"))
    one = placed.withColumn("leaf", F.explode("leaves"))
    blocks = one.groupBy("label", "leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    # A row meets every block of its leaf once; a task compares two blocks, or one with itself.
    dealt = (one.join(blocks, ["label", "leaf"])
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return _compare(group, key[1], key[2] == key[3], least)

    return materialise(dealt.select("label", "leaf", "low", "high", "block", "id", "copies", "vector", "leaves")
                       .groupBy("label", "leaf", "low", "high")
                       .applyInPandas(compare, "a string, b string, n long"))
