"""Reversible removal of lines that many documents share.

An exact reference table holds one row (key, doc_id) for each document and normalised line, so
documents can be added and removed later and every count stays exact.  Sharded cuckoo filters
hold the keys that are repeated often enough to be dropped; they tell most lines of a document
apart from these without a lookup.  Only lines that pass a filter are joined with the exact
table, so a false positive never drops a line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import BLANKS, ascii_lower, materialise

SLOTS = 4
KICKS = 500
KEYS_PER_SHARD = 250_000
#: Filters up to this size in all are sent to every task; beyond it every line is sent to its filter.
BROADCAST_BYTES = 64 << 20
#: Tasks that share the lines of one filter, each with a copy of it, so that a very common line is spread.
COPIES = 16


class CuckooFilter:
    """Set of 128-bit keys kept as 16-bit fingerprints; supports deletion, no false negatives."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, count: int) -> CuckooFilter:
        buckets = 1 << max(2, int(count / SLOTS / 0.8)).bit_length()
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _other(self, bucket, mark):
        """The second bucket of a fingerprint; applying it twice gives the first again."""
        return (bucket ^ (mark * 0x5BD1)) & (len(self.table) - 1)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (keys[:, 1] >> np.uint64(48)).astype(np.int64)
        mark[mark == 0] = 1
        first = (keys[:, 0] & np.uint64(len(self.table) - 1)).astype(np.int64)
        return mark, first, self._other(first, mark)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For each row of two 64-bit halves, whether the key may be in the set."""
        mark, first, second = self._places(keys)
        return ((self.table[first] == mark[:, None]).any(axis=1)
                | (self.table[second] == mark[:, None]).any(axis=1))

    def insert(self, keys: np.ndarray) -> np.ndarray:
        """Add keys; returns those that found no place."""
        left = []
        for row, places in enumerate(zip(*(x.tolist() for x in self._places(keys)), strict=True)):
            if not self._insert_one(*places):
                left.append(row)
        return keys[left]

    def _insert_one(self, mark: int, first: int, second: int) -> bool:
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        moved, bucket = [], second
        for kick in range(KICKS):
            slot = (mark + kick) % SLOTS
            moved.append((bucket, slot, int(self.table[bucket, slot])))
            self.table[bucket, slot] = mark
            mark = moved[-1][2]
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        for bucket, slot, mark in reversed(moved):
            self.table[bucket, slot] = mark
        return False

    def delete(self, keys: np.ndarray) -> np.ndarray:
        """Remove one copy of each key; returns those that were not there."""
        left = []
        for row, (mark, *buckets) in enumerate(
                zip(*(x.tolist() for x in self._places(keys)), strict=True)):
            for bucket in buckets:
                found = np.flatnonzero(self.table[bucket] == mark)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break
            else:
                left.append(row)
        return keys[left]


def _halves(keys: pd.Series) -> np.ndarray:
    """16-byte keys as rows of two 64-bit numbers."""
    return np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)


def normalised(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(key, doc_id) for each distinct line of a row with at least ``min_chars`` characters."""
    lines = F.transform(F.split("text", "\n"), normalised)
    long_lines = F.array_distinct(F.filter(lines, lambda x: F.char_length(x) >= min_chars))
    return (docs.select("doc_id", F.explode(long_lines).alias("line"))
            .select(F.unhex(F.md5(F.col("line").cast("binary"))).alias("key"), "doc_id"))


@dataclass(frozen=True)
class LineIndex:
    """References of all indexed documents, and filters over the keys in ``min_docs`` or more.

    ``refs``: key, doc_id (distinct).  ``repeated``: key, n_docs, last_doc.  ``filters``: shard,
    part, data.  ``shards`` is the number of filter shards.
    """

    refs: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def _repeated(refs: DataFrame, min_docs: int) -> DataFrame:
    return materialise(refs.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"),
                                               F.max("doc_id").alias("last_doc"))
                       .where(F.col("n_docs") >= min_docs))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def _updated_filters(key: tuple, old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """Apply a shard's deletions and insertions; keys that don't fit open another part."""
    parts = [CuckooFilter.from_bytes(x) for x in old.sort_values("part")["data"]]
    gone = _halves(changes.loc[~changes["added"], "key"])
    new = _halves(changes.loc[changes["added"], "key"])
    for part in parts:
        gone = part.delete(gone)
    for part in parts:
        new = part.insert(new)
    while len(new):
        parts.append(CuckooFilter.for_keys(len(new)))
        new = parts[-1].insert(new)
    return pd.DataFrame({"shard": key[0], "part": range(len(parts)),
                         "data": [x.to_bytes() for x in parts]})


def _filters(old: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
    """Filters after ``changes`` (key, added)."""
    return materialise(old.groupBy("shard").cogroup(
        changes.select("*", _shard(shards)).groupBy("shard"))
        .applyInPandas(_updated_filters, "shard int, part int, data binary"))


def build_index(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> LineIndex:
    """Index the lines of ``docs`` (doc_id, text)."""
    refs = line_keys(docs, min_chars).distinct()
    repeated = _repeated(refs, min_docs)
    shards = 1 + repeated.count() // KEYS_PER_SHARD
    empty = docs.sparkSession.createDataFrame([], "shard int, part int, data binary")
    filters = _filters(empty, repeated.select("key", F.lit(True).alias("added")), shards)
    return LineIndex(refs, repeated, filters, shards, min_docs, min_chars)


def _changed(index: LineIndex, refs: DataFrame) -> LineIndex:
    """The index with other references; filters get only the keys that crossed the threshold."""
    refs = materialise(refs)
    repeated = _repeated(refs, index.min_docs)
    added = repeated.join(index.repeated, "key", "left_anti").select("key", F.lit(True).alias("added"))
    gone = index.repeated.join(repeated, "key", "left_anti").select("key", F.lit(False).alias("added"))
    filters = _filters(index.filters, added.unionByName(gone), index.shards)
    return replace(index, refs=refs, repeated=repeated, filters=filters)


def insert_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with more documents; a document that is already there gains its new lines."""
    return _changed(index, index.refs.unionByName(line_keys(docs, index.min_chars)).distinct())


def delete_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents in ``ids`` (doc_id), as if they had never been added."""
    gone = ids.select(F.col("doc_id").alias("gone")).distinct()
    return _changed(index, index.refs.join(
        gone, F.col("doc_id").eqNullSafe(F.col("gone")), "left_anti"))


def _passes_filters(keys: DataFrame, index: LineIndex) -> DataFrame:
    """Keys that a filter holds."""
    size = index.filters.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    if size > BROADCAST_BYTES:
        return _pass_own_filter(keys, index)
    held: dict[int, list[bytes]] = {}
    for row in index.filters.orderBy("shard", "part").toLocalIterator():
        held.setdefault(row["shard"], []).append(bytes(row["data"]))
    sent = keys.sparkSession.sparkContext.broadcast(held)

    @F.pandas_udf("boolean")
    def may_repeat(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        filters = {k: [CuckooFilter.from_bytes(x) for x in v] for k, v in sent.value.items()}
        for batch, shards in batches:
            halves, found = _halves(batch), np.zeros(len(batch), dtype=bool)
            for shard, parts in filters.items():
                rows = np.flatnonzero(shards.to_numpy() == shard)
                for part in parts:
                    found[rows] |= part.contains(halves[rows])
            yield pd.Series(found)

    return keys.where(may_repeat("key", _shard(index.shards)))


def _pass_own_filter(keys: DataFrame, index: LineIndex) -> DataFrame:
    """Keys that a filter holds, with every task reading one filter at a time and the keys of its shard after it."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, complete = None, [], False
        for batch in batches:
            shards, data = batch["shard"].to_numpy(), batch["data"]
            found = np.zeros(len(batch), dtype=bool)
            # Runs of rows of one shard, each either filters or keys.
            is_key = np.asarray(data.is_null())
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(is_key.astype(np.int8)) != 0)) + 1
            for rows in np.split(np.arange(len(batch)), cuts):
                if not len(rows):
                    continue
                if shards[rows[0]] != shard or (complete and not is_key[rows[0]]):
                    shard, parts = shards[rows[0]], []
                complete = is_key[rows[0]]
                if complete:
                    halves = _halves(batch["key"].slice(rows[0], len(rows)).to_pylist())
                    for part in parts:
                        found[rows] |= part.contains(halves)
                else:
                    parts += [CuckooFilter.from_bytes(data[int(i)].as_py()) for i in rows]
            yield batch.select(columns).filter(pa.array(found))

    columns = keys.columns
    copy = F.pmod(F.xxhash64("key", "doc_id"), F.lit(COPIES)).alias("copy")
    filters = index.filters.select("shard", F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(COPIES - 1).cast("long"))).alias("copy"), "data")
    both = keys.select(*keys.columns, _shard(index.shards), copy).unionByName(filters, allowMissingColumns=True)
    return (both.repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("data").isNull())
            .mapInArrow(check, keys.schema))


def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """Texts without the lines whose keys are given; null where nothing is to drop."""
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    out = []
    for text, keys in zip(texts, dropped, strict=True):
        if text is None or keys is None:
            out.append((None, 0))
            continue
        gone, lines = {bytes(k) for k in keys}, text.split("\n")
        kept = [x for x in lines if hashlib.md5(
            x.strip(BLANKS).translate(upper).encode()).digest() not in gone]
        out.append(("\n".join(kept), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Drop a repeated line everywhere but in the indexed document with the largest doc_id.

    A line is repeated if its normalised form has at least ``min_chars`` characters and lies in
    at least ``min_docs`` documents of the index.  The result has the columns of ``docs``, with
    the other lines in ``text``, and n_lines and n_dropped (columns of these names are replaced).
    A null or empty text is one empty line.  Rows with equal doc_id, or without one, count as one
    document; a null doc_id is below all others.
    """
    docs = docs.drop("n_lines", "n_dropped")
    keys = _passes_filters(line_keys(docs.select("doc_id", "text"), index.min_chars), index)
    dropped = (keys.join(index.repeated.select("key", "last_doc"), "key")
               .where(F.col("doc_id").isNull() | (F.col("doc_id") < F.col("last_doc")))
               .groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set("key").alias("__keys")))
    joined = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("__doc")), "left")
    cut = F.pandas_udf(_without_lines, "text string, n_dropped long")(
        F.when(F.col("__keys").isNotNull(), F.col("text")), "__keys")
    text = F.coalesce(F.col("text"), F.lit(""))
    breaks = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit("")))
    return (joined.withColumn("__cut", cut)
            .withColumn("n_lines", (breaks + 1).cast("long"))
            .withColumn("n_dropped", F.coalesce("__cut.n_dropped", F.lit(0)).cast("long"))
            .withColumn("text", F.coalesce("__cut.text", text))
            .drop("__doc", "__keys", "__cut"))
