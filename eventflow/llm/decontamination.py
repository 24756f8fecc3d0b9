"""Passages of benchmark items in documents, found by winnowing.

Every run of ``span`` words of an item is a passage to look for; an item with fewer words is one passage.
A passage is fingerprinted by the smallest hash of its shorter word sequences (the last one, if several are
smallest).  A document keeps the smallest hash of each of its own runs, so each passage that it shares with an
item shows up as a common fingerprint, however long the texts are.  A hit is then extended: all
runs of the document around it are compared with the passages as a whole.

The passages are dealt to blocks of bounded size.  Tasks hold the index of one block at a time, so a larger
benchmark takes more passes over the documents and no more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import materialise

#: Passages in one index (about 100 MB); bytes of text and of words that are hashed at once.
BLOCK_PASSAGES, TEXT_BYTES, WORD_BYTES = 3_000_000, 4 << 20, 1 << 20

#: The byte in lower case for digits, letters and parts of other characters; 0 for all that separates words.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
for _low, _high in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    _FOLDED[_low:_high + 1] = 0

_BYTE_BASE, _WORD_BASE = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that their order says nothing about the words."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _offsets(texts: pa.Array) -> np.ndarray:
    """Where each text starts in the bytes of a large string array, and where the last one ends."""
    return np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a large string array without nulls, and the index of each text's first word.

    The second array has one entry more than there are texts: the number of words.
    """
    offsets = _offsets(texts)
    if offsets[-1] == offsets[0]:
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    folded = _FOLDED[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]]
    within = folded != 0
    begins = within.copy()
    begins[1:] &= ~within[:-1]
    heads = (offsets - offsets[0])[:-1]
    heads = heads[heads < len(folded)]
    begins[heads] = within[heads]
    starts = np.flatnonzero(begins)
    edges = np.append(starts, len(folded))
    hashes, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + WORD_BYTES)) - 1)
        sizes = np.diff(edges[at:to + 1])
        powers = np.multiply.accumulate(np.full(sizes.max(), _BYTE_BASE))
        first = edges[at:to] - edges[at]
        place = np.arange(edges[to] - edges[at]) - np.repeat(first, sizes)
        hashes[at:to] = np.add.reduceat(folded[edges[at]:edges[to]] * powers[place], first)
        at = to
    return _mixed(hashes), np.searchsorted(starts, offsets - offsets[0])


def _sequences(words: np.ndarray, starts: np.ndarray | int, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each start; a number of starts means that many from 0 on."""
    out = np.zeros(starts if isinstance(starts, int) else len(starts), dtype=np.uint64)
    for i in range(length):
        out = out * _WORD_BASE + (words[i:i + starts] if isinstance(starts, int) else words[starts + i])
    return _mixed(out)


def winnow(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash within each run of ``length`` words, and the place of its sequence."""
    short = (length + 1) // 2
    hashes = _sequences(words, max(0, len(words) - short + 1), short)
    runs = max(0, len(words) - length + 1)
    least, place = hashes[:runs].copy(), np.arange(runs)
    for i in range(1, length - short + 1):
        after = hashes[i:i + runs]
        lower = after <= least
        least[lower] = after[lower]
        place[lower] = np.flatnonzero(lower) + i
    return least, place


def passages(items: DataFrame, item: str, text: str, span: int) -> DataFrame:
    """Distinct (length, mark, passage, item) of a benchmark, with hashes in place of words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(batch["text"].cast(pa.large_string()))
            for i, name in enumerate(batch["item"].to_pylist()):
                own = words[first[i]:first[i + 1]]
                length = min(span, len(own))
                if length:
                    marks, _ = winnow(own, length)
                    found = pd.DataFrame({"length": np.int32(length), "mark": marks.view(np.int64),
                                          "passage": _sequences(own, len(marks), length).view(np.int64)})
                    found["item"] = pd.Series([name] * len(found), dtype=object)
                    yield pa.RecordBatch.from_pandas(found.drop_duplicates(), schema=schema)

    schema = pa.schema([("length", pa.int32()), ("mark", pa.int64()), ("passage", pa.int64()), ("item", pa.string())])
    named = items.where(F.col(text).isNotNull()).select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    return named.mapInArrow(cut, "length int, mark long, passage long, item string").distinct()


@dataclass(frozen=True)
class PassageIndex:
    """Sorted marks and passages of one length, and the items of each passage.

    The items of passage i are ``items[first[i]:first[i + 1]]``, positions in ``names``.
    """

    length: int
    marks: np.ndarray
    passages: np.ndarray
    first: np.ndarray
    items: np.ndarray
    names: np.ndarray

    @classmethod
    def of_rows(cls, rows: pd.DataFrame) -> list[PassageIndex]:
        """One index for each length of passage."""
        names = np.array(sorted(set(rows["item"].dropna())), dtype=object)
        number = pd.Series(np.arange(len(names)), index=names)
        found = []
        for length, part in rows.groupby("length"):
            hashes = part["passage"].to_numpy().view(np.uint64)
            order = np.argsort(hashes, kind="stable")
            items = part["item"].map(number).fillna(-1).to_numpy(dtype=np.int64)[order]
            known, first = np.unique(hashes[order], return_index=True)
            found.append(cls(int(length), np.unique(part["mark"].to_numpy().view(np.uint64)), known,
                             np.append(first, len(order)), items, names))
        return found

    def find(self, words: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of runs that are passages, and the passages' positions; ``last`` ends each word's text."""
        least, place = winnow(words, self.length)
        inside = np.flatnonzero(np.arange(len(least)) + self.length <= last[:len(least)])
        new = np.append(True, np.diff(place[inside]) != 0)[:len(inside)]
        chosen = np.flatnonzero(new)
        hit = _positions(self.marks, least[inside[chosen]]) >= 0
        around = inside[np.repeat(hit, np.diff(np.append(chosen, len(inside))))]
        at = _positions(self.passages, _sequences(words, around, self.length))
        return around[at >= 0], at[at >= 0]


def _positions(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in the sorted array ``known``, -1 where it is missing."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


_FOUND = "n_words long, spans array<struct<start: int, end: int>>, items array<string>"


def _lists(owners: np.ndarray, count: int, values: pa.Array) -> pa.Array:
    """Values as lists, one for each of ``count`` rows; ``owners`` ascend."""
    return pa.ListArray.from_arrays(np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), values)


def _found(texts: pa.Array, indexes: list[PassageIndex]) -> pa.Array:
    """Number of words, spans of words in passages, and items, for each text of a large string array."""
    words, first = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    last, change = first[owner + 1], np.zeros(len(words) + 1, dtype=np.int64)
    names, pairs = (indexes[0].names if indexes else np.empty(0, dtype=object)), [np.empty((0, 2), dtype=np.int64)]
    for index in indexes:
        starts, at = index.find(words, last)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + index.length, -1)
        seen = np.unique(np.stack([owner[starts], at], axis=1), axis=0)
        sizes = index.first[seen[:, 1] + 1] - index.first[seen[:, 1]]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        items = index.items[np.repeat(index.first[seen[:, 1]], sizes) + place]
        pairs.append(np.stack([np.repeat(seen[:, 0], sizes), items], axis=1)[items >= 0])
    hit = np.cumsum(change[:-1]) > 0
    edge = np.diff(owner, prepend=-1) != 0
    begins = np.flatnonzero(hit & (edge | ~np.append(False, hit[:-1])[:len(hit)]))
    ends = np.flatnonzero(hit & np.append(edge[1:] | ~hit[1:], True)[:len(hit)]) + 1
    base = first[owner[begins]]
    spans = pa.StructArray.from_arrays([pa.array((begins - base).astype(np.int32)), pa.array((ends - base).astype(np.int32))],
                                       names=["start", "end"])
    pairs = np.unique(np.concatenate(pairs), axis=0)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(first)), _lists(owner[begins], len(texts), spans),
         _lists(pairs[:, 0], len(texts), pa.array(names[pairs[:, 1]], type=pa.string()))],
        names=["n_words", "spans", "items"])


def _search(rows: pd.DataFrame, docs: DataFrame, text: Column) -> Column:
    """Words, spans and items of each text, by the passages in ``rows``."""
    sent = docs.sparkSession.sparkContext.broadcast(PassageIndex.of_rows(rows))

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets, at, parts = _offsets(texts), 0, []
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + TEXT_BYTES)) - 1)
            parts.append(_found(texts.slice(at, to - at), sent.value))
            at = to
        return pa.concat_arrays(parts) if parts else _found(texts, [])

    return search(text)


def _joined_spans(spans: Column) -> Column:
    """Spans in order, with those that overlap or touch made one."""
    last = lambda done: F.element_at(done, -1)
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), lambda done, x: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            last(done)["start"].alias("start"), F.greatest(last(done)["end"], x["end"]).alias("end"))))
    ).otherwise(F.concat(done, F.array(x))))


def find_passages(docs: DataFrame, benchmark: DataFrame, span: int = 10, item: str = "item_id",
                  block_passages: int = BLOCK_PASSAGES) -> DataFrame:
    """``docs`` with the passages of ``benchmark`` (``item``, text) that occur in ``text``.

    Words are runs of digits, letters and non-ASCII characters; A-Z equal a-z.  Adds n_words, spans
    (first word and the word after the last, from 0, in order and apart) and items (ids as text,
    sorted); columns of these names are replaced.  A text that is null or has no word has
    neither spans nor items, and such an item is never found.  Items with equal ids count as one;
    the words of an item without id are marked, but ``items`` doesn't name it.
    """
    if span < 1:
        raise ValueError("span must be at least 1")
    docs = docs.drop("n_words", "spans", "items")
    sought = materialise(passages(benchmark, item, "text", span))
    blocks = 1 + sought.count() // block_passages
    dealt = F.pmod(F.xxhash64("passage", "item"), F.lit(blocks))
    text = F.col("text")
    result = docs.withColumn("__found", _search(sought.where(dealt == 0).toPandas(), docs, text))
    if blocks > 1:
        # Equal texts have equal passages, so each further block adds one row for each different text with a hit.
        more = None
        for block in range(1, blocks):
            part = docs.select(F.md5(text.cast("binary")).alias("__text"), _search(
                sought.where(dealt == block).toPandas(), docs, text).alias("more"))
            part = materialise(part.where(F.size("more.spans") > 0).dropDuplicates(["__text"]))
            more = part if more is None else more.union(part)
        more = more.groupBy("__text").agg(F.flatten(F.collect_list("more.spans")).alias("spans"),
                                          F.flatten(F.collect_list("more.items")).alias("items"))
        found = result.withColumn("__key", F.md5(text.cast("binary"))).join(more, F.col("__key") == F.col("__text"), "left")
        both = lambda name: F.concat(F.col(f"__found.{name}"), F.coalesce(name, F.slice(F.col(f"__found.{name}"), 1, 0)))
        result = found.withColumn("__found", F.struct(
            F.col("__found.n_words").alias("n_words"), _joined_spans(both("spans")).alias("spans"),
            F.array_sort(F.array_distinct(both("items"))).alias("items"))).drop("__key", "__text", "spans", "items")
    return result.select(*docs.columns, "__found.*")
