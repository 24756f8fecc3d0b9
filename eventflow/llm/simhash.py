"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints within ``most`` differing bits agree wholly in at least two of ``most + 2`` bit
blocks.  Each distinct fingerprint goes to one table per pair of blocks, keyed by these bits, so
every such pair of fingerprints meets in some key.  A key with too many fingerprints is split in the same
way, by the bits that it leaves free.  The keys are dealt to tasks.  A task sorts its fingerprints
by Gray rank, which brings similar ones together, and builds nodes over runs of neighbours
bottom-up.  A node keeps the bits that all its members share.  A search descends from the top, adds
up the differences in bits that a node shares beyond its parent, and prunes the whole group once
they exceed ``most``.  Each task returns a spanning forest of the links it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import materialise
from eventflow.llm.components import connected_components
from eventflow.operators.joins import broadcast_if_bounded

FANOUT = 16
#: Index rows per task, fingerprints searched at once, and pairs held at once.
TASK_ROWS, QUERIES, PAIRS = 100_000, 1024, 4_000_000
_CHUNK = 200_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over all word shingles: a bit is set if it is set in over half of their hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(ends), _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[i:i + _CHUNK], ends[i:i + _CHUNK], strict=True)], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(shingle: int):
    """Pandas UDF from text to the fingerprint's 64 bits as a long."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([fingerprint(x, shingle) for x in texts], dtype=np.uint64)
            yield pd.Series(found.view(np.int64))

    return of_texts


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in Gray order, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Levels of nodes over codes sorted by (key, Gray rank); the last level is the codes."""

    def __init__(self, keys: np.ndarray, codes: np.ndarray):
        self.keys, self.codes = keys, codes
        full = np.full(len(codes), ~np.uint64(0))
        self.levels = [(codes, full, keys, keys)]
        while len(self.levels[0][0]) > FANOUT:
            bits, shared, low, high = self.levels[0]
            first = np.arange(0, len(bits), FANOUT)
            ones = np.bitwise_and.reduceat(bits & shared, first)
            zeros = np.bitwise_and.reduceat(~bits & shared, first)
            last = np.minimum(first + FANOUT, len(bits)) - 1
            self.levels.insert(0, (ones, ones | zeros, low[first], high[last]))

    def search(self, queries: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions (query, later code of the same key) with at most ``most`` differing bits."""
        top = len(self.levels[0][0])
        yield from self._descend(0, np.repeat(queries, top), np.tile(np.arange(top), len(queries)),
                                 np.zeros(len(queries) * top, dtype=np.uint8),
                                 np.zeros(len(queries) * top, dtype=np.uint64), most)

    def _descend(self, level, query, node, differ, known, most):
        if len(query) > PAIRS:
            for part in np.array_split(np.arange(len(query)), 2):
                yield from self._descend(level, query[part], node[part], differ[part], known[part], most)
            return
        bits, shared, low, high = self.levels[level]
        key = self.keys[query]
        span = FANOUT ** (len(self.levels) - 1 - level)
        kept = (low[node] <= key) & (key <= high[node]) & ((node + 1) * span > query + 1)
        query, node, differ, known = query[kept], node[kept], differ[kept], known[kept]
        differ = differ + np.bitwise_count((self.codes[query] ^ bits[node]) & shared[node] & ~known)
        kept = differ <= most
        query, node, differ = query[kept], node[kept], differ[kept]
        if level == len(self.levels) - 1:
            yield query, node
            return
        known = np.repeat(shared[node], FANOUT)
        below = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        there = below < len(self.levels[level + 1][0])
        yield from self._descend(level + 1, np.repeat(query, FANOUT)[there], below[there],
                                 np.repeat(differ, FANOUT)[there], known[there], most)


def spanning_links(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` positions, the smallest position that the pairs connect it with."""
    root = np.arange(size)
    for a, b in pairs:
        ends = np.unique(np.sort(np.stack([root[a], root[b]], axis=1), axis=1), axis=0)
        above: dict[int, int] = {}

        def find(x: int) -> int:
            while x in above:
                if above[x] in above:
                    above[x] = above[above[x]]
                x = above[x]
            return x

        for x, y in ends[ends[:, 0] < ends[:, 1]].tolist():
            x, y = find(x), find(y)
            if x != y:
                above[max(x, y)] = min(x, y)
        if above:
            to = np.arange(size)
            to[list(above)] = [find(x) for x in above]
            root = to[root]
    return root


def finer_masks(mask: int, most: int) -> list[int]:
    """``mask`` with each pair of ``most + 2`` blocks of its free bits.

    Codes that agree in ``mask`` and differ in at most ``most`` bits agree in one of these as well.
    """
    free = [i for i in range(64) if not mask >> i & 1]
    blocks = [sum(1 << i for i in part.tolist()) for part in np.array_split(free, most + 2)]
    return [mask | a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _dealt(codes: DataFrame, most: int) -> DataFrame:
    """Rows (code, mask, bucket); codes of a bucket are compared in one task.

    Codes with equal bits under a mask share a bucket.  Where more than ``TASK_ROWS`` codes do, they are
    dealt again under finer masks.  Codes are distinct, so each step bounds the size of such a group.
    """
    masks = finer_masks(0, most)
    rows = codes.select("code", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    value = F.col("code").bitwiseAND(F.col("mask"))
    buckets = 1 + codes.count() * len(masks) // TASK_ROWS
    bucket = F.pmod(F.xxhash64("mask", value), F.lit(buckets)).alias("bucket")
    while True:
        # Counts per bucket are few; single keys are counted only in buckets that are too full.
        full = materialise(rows.groupBy(bucket).count().where(F.col("count") > 3 * TASK_ROWS).select("bucket"))
        masks = [m for m in masks if m.bit_count() <= 62 - most]
        if not masks or full.isEmpty():
            return rows.select("code", "mask", bucket)
        large = materialise(rows.where(F.col("mask").isin([_signed(m) for m in masks]))
                            .select("mask", value.alias("value"), bucket)
                            .join(broadcast_if_bounded(full), "bucket", "left_semi")
                            .groupBy(F.col("mask").alias("large"), "value").count()
                            .where(F.col("count") > TASK_ROWS).select("large", "value"))
        if large.isEmpty():
            return rows.select("code", "mask", bucket)
        finer = {m: finer_masks(m, most) for m in masks}
        below = F.create_map(*[x for m, found in finer.items() for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in found]))])
        marked = rows.join(broadcast_if_bounded(large), (F.col("mask") == F.col("large")) & (value == F.col("value")),
                           "left")
        rows = materialise(marked.select("code", F.explode(
            F.when(F.col("large").isNull(), F.array("mask")).otherwise(below[F.col("mask")])).alias("mask")).distinct())
        masks = sorted({f for found in finer.values() for f in found})


def fingerprint_links(codes: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` values within ``most`` differing bits."""

    def within(rows: pd.DataFrame) -> pd.DataFrame:
        code, mask = (rows[name].to_numpy().view(np.uint64) for name in ("code", "mask"))
        order = np.lexsort((gray_rank(code), code & mask, mask))
        code, mask = code[order], mask[order]
        value = code & mask
        new = (np.diff(value) != 0) | (np.diff(mask) != 0)
        index = GrayIndex(np.concatenate([[0], np.cumsum(new)]), code)
        pairs = (found for i in range(0, len(code), QUERIES)
                 for found in index.search(np.arange(i, min(i + QUERIES, len(code))), most))
        root = spanning_links(len(code), pairs)
        linked = np.flatnonzero(root != np.arange(len(code)))
        return pd.DataFrame({"a": code[linked].view(np.int64), "b": code[root[linked]].view(np.int64)})

    return _dealt(codes, most).groupBy("bucket").applyInPandas(within, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, text_hash, fingerprint (16 hex
    digits), component_id (smallest doc_id of the group, null if it has none) and stays (true for
    the first row of the group by doc_id, then text hash; exactly repeated rows are all true).
    A text with fewer than ``shingle`` words is hashed as a whole; one without words, or null, has
    fingerprint zero, which links like any other.
    """
    if not 0 <= most <= 62:
        raise ValueError("most must lie between 0 and 62")
    coded = materialise(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(shingle)("text").alias("code")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")
    codes = materialise(coded.groupBy("code").agg(first))
    groups = connected_components(fingerprint_links(codes.select("code"), most))
    placed = (codes.join(groups, codes["code"] == groups["node"], "left")
              .select("code", "first", F.coalesce("component", "code").alias("component")))
    heads = placed.groupBy("component").agg(F.min("first").alias("head"))
    heads = placed.join(heads, "component").select("code", "head")
    return coded.join(heads, "code").select(
        "doc_id", "text_hash", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("head.doc_id"))
         & (F.col("text_hash") == F.col("head.text_hash"))).alias("stays"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, and all its columns."""
    kept = (near_duplicates(docs, shingle, most).where("stays").distinct()
            .select(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__kept")))
    hashed = docs.withColumn("__hash", F.xxhash64("text"))
    return (hashed.join(kept, F.col("doc_id").eqNullSafe(F.col("__doc"))
                        & (F.col("__hash") == F.col("__kept")), "left_semi")
            .dropDuplicates(["doc_id", "__hash"]).drop("__hash"))
