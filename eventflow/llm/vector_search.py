"""Nearest neighbours from balanced posting lists.

Centroids come from repeated halving of a bounded sample, so all lists are about equally long.
Every vector goes to its nearest list and, near a boundary, to the next ones as well.  A query
walks an in-memory neighbour graph over the centroids and searches the lists whose distance is
within a ratio of the nearest one's.  Long lists and large query sets are split into blocks, and
each block returns its best matches only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.common import materialise
from eventflow.llm.vectors import is_usable, matrix, sample_vectors, usual_size

DEGREE, LONG_LINKS = 16, 4
#: Vectors and queries compared in one block.
LIST_ROWS, QUERY_ROWS = 20_000, 2_000


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of two small matrices."""
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 0) -> np.ndarray:
    """Centroids of ``lists`` or more equal parts, made by halving along the widest difference."""
    rng, found, open_parts = np.random.default_rng(seed), [], [sample]
    largest = max(1, len(sample) // lists)
    while open_parts:
        part = open_parts.pop()
        if len(part) <= largest:
            found.append(part.mean(axis=0))
            continue
        a, b = part[rng.integers(len(part), size=2)]
        for _ in range(8):
            near = ((part - a) ** 2).sum(axis=1) < ((part - b) ** 2).sum(axis=1)
            if near.all() or not near.any():
                break
            a, b = part[near].mean(axis=0), part[~near].mean(axis=0)
        order = np.argsort(part @ (a - b), kind="stable")
        open_parts += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
    return np.array(found)


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each linked to its nearest others and to a few random ones."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray, seed: int = 0) -> CentroidGraph:
        count = len(centroids)
        near = np.argsort(distances(centroids, centroids), axis=1, kind="stable")[:, :DEGREE + 1]
        far = np.random.default_rng(seed).integers(count, size=(count, LONG_LINKS))
        ring = (np.arange(count)[:, None] + 1) % count  # every centroid can be reached
        return cls(centroids, np.concatenate([near, far, ring], axis=1))

    def within_ratio(self, queries: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, centroid) with distances up to ``ratio`` times the nearest one's.

        Starts at a few centroids and follows the links of all that are within the ratio so far.
        """
        count = len(self.centroids)
        known = np.full((len(queries), count), np.inf)
        entries = np.unique(np.linspace(0, count - 1, 16).astype(int))
        known[:, entries] = distances(queries, self.centroids[entries])
        followed = np.zeros(known.shape, dtype=bool)
        while True:
            close = known <= ratio * known.min(axis=1, keepdims=True)
            query, node = np.nonzero(close & ~followed)
            if not len(query):
                return np.nonzero(close)
            followed[query, node] = True
            reached = np.zeros(known.shape, dtype=bool)
            reached[np.repeat(query, self.links.shape[1]), self.links[node].ravel()] = True
            query, node = np.nonzero(reached & np.isinf(known))
            known[query, node] = np.sqrt(((queries[query] - self.centroids[node]) ** 2).sum(axis=1))


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest ids of each query, each by its nearest row; ties to the smaller id."""
    rows = rows.sort_values("vec_id", kind="stable")
    vectors = matrix(rows["vector"])
    ids, starts = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    out = []
    for query, vector in zip(queries["query"], matrix(queries["vector"]), strict=True):
        far = np.minimum.reduceat(np.sqrt(np.square(vectors - vector).sum(axis=1)), starts)
        best = np.arange(len(far))
        if len(far) > count:
            best = np.flatnonzero(far <= np.partition(far, count - 1)[count - 1])
        best = best[np.lexsort((ids[best], far[best]))][:count]
        out.append(pd.DataFrame({"query": query, "vec_id": ids[best], "score": far[best]}))
    return pd.concat(out)


def nearest_vectors(rows: DataFrame, queries: DataFrame, count: int = 10, ratio: float = 1.2,
                    boundary: float = 1.03, copies: int = 4, max_lists: int = 4096,
                    max_sample: int = 50_000, least_rows: int = 2_000, seed: int = 0) -> DataFrame:
    """For each query the ``count`` nearest rows found: query_id, rank, vec_id, score (distance).

    Both tables have vec_id and embedding.  The row with the query's own vec_id is no candidate; a
    repeated vec_id counts once, by its nearest vector.  With fewer candidates all are returned.
    Rows without vec_id, with a null or zero vector, with null or non-finite components, or with an
    unusual number of components take no part.

    The centroids are fitted on about ``max_sample`` vectors; every vector is indexed, in up to
    ``copies`` lists within ``boundary`` times the nearest distance.  A larger ``ratio`` searches
    more lists; each query searches lists with ``least_rows`` ids or more, if there are so many.
    """
    vectors = rows.select("vec_id", F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & is_usable(F.col("vector")))
    kind = vectors.schema["vector"].dataType.simpleString()
    size = usual_size(vectors, "vector")
    vectors = vectors.where(F.size("vector") == size)
    total = vectors.count()
    empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not total:
        return empty
    sample = sample_vectors(vectors, "vector", total, max_sample, seed)
    if not len(sample):
        sample = matrix(vectors.limit(1).toPandas()["vector"])
    lists = int(min(max_lists, 1 + np.sqrt(total), max(1, len(sample) // 8)))
    graph = rows.sparkSession.sparkContext.broadcast(
        CentroidGraph.over(balanced_centroids(sample, lists, seed), seed))

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centroids = graph.value.centroids
        for batch in batches:
            far = distances(matrix(batch["vector"]), centroids)
            order = np.argsort(far, axis=1, kind="stable")[:, :copies]
            near = np.take_along_axis(far, order, axis=1)
            row, place = np.nonzero((near <= boundary * near[:, :1]) | (np.arange(near.shape[1]) == 0))
            yield batch.iloc[row].assign(list=order[row, place])

    posted = materialise(vectors.mapInPandas(post, f"vec_id long, vector {kind}, list int"))
    blocks = {k: 1 + n // LIST_ROWS for k, n in posted.groupBy("list").count().collect()}
    # An id counts once in a list, but may lie in many lists if its rows differ.
    listed = materialise(posted.select("list", "vec_id").distinct())
    held = dict(listed.groupBy("list").count().collect())
    most_lists = listed.groupBy("vec_id").count().agg(F.max("count")).first()[0]

    asked = materialise(queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
                        .where(F.col("query_id").isNotNull() & is_usable(F.col("vector")))
                        .where(F.size("vector") == size).distinct()
                        .withColumn("query", F.xxhash64("vector")))
    # Equal query vectors are searched once, with one more match to leave out a query's own row.
    distinct = asked.groupBy("query").agg(F.first("vector").alias("vector"))
    enough = max(least_rows, most_lists * (count + 1))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        walk = graph.value
        sizes = np.array([held.get(i, 0) for i in range(len(walk.centroids))])
        for batch in (part for x in batches for part in np.array_split(np.arange(len(x)), 1 + len(x) // 256)
                      for part in [x.iloc[part]] if len(part)):
            points = matrix(batch["vector"])
            query, node = walk.within_ratio(points, ratio)
            short = np.bincount(query, weights=sizes[node], minlength=len(batch)) < enough
            if short.any():
                # Too few vectors in these lists: take the next nearest lists until there are enough.
                far = distances(points[short], walk.centroids)
                order = np.argsort(far, axis=1, kind="stable")
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                row, place = np.nonzero(before < enough)
                query = np.concatenate([query, np.flatnonzero(short)[row]])
                node = np.concatenate([node, order[row, place]])
                query, node = np.unique(np.stack([query, node]), axis=1)
            yield batch.iloc[query].assign(list=node)

    spread = F.element_at(F.create_map(*[F.lit(int(x)) for k, n in blocks.items() for x in (k, n)]), F.col("list"))
    probes = materialise(distinct.mapInPandas(choose, f"query long, vector {kind}, list int"))
    most = {k: 1 + n // QUERY_ROWS for k, n in probes.groupBy("list").count().collect()}
    widths = F.element_at(F.create_map(*[F.lit(int(x)) for k in blocks for x in (k, most.get(k, 1))]), F.col("list"))
    left = (probes.where(spread.isNotNull())
            .withColumn("part", F.pmod("query", widths).cast("int"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), spread - 1))))
    right = (posted.withColumn("block", F.pmod(F.xxhash64("vec_id"), spread).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), widths - 1))))
    keys = ["list", "block", "part"]

    def search(wanted: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or there.empty:
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        return _nearest(wanted, there, count + 1)

    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInPandas(search, "query long, vec_id long, score double")
             .groupBy("query", "vec_id").agg(F.min("score").alias("score")))
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1)
    again = Window.partitionBy("query_id", "query").orderBy("score", "vec_id")
    return (asked.select("query_id", "query").join(best, "query").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(again)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
