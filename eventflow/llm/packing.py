"""Pack examples into training sequences under several limits at once.

Each sequence has limits on tokens, segments and loss-bearing tokens.  It is filled greedily: of
the waiting pieces that fit, the one whose demands have the largest dot product with what the
sequence has left goes in next, so large pieces go first and scarce resources are matched.  Every
partition is packed as a stream with a bounded pool of waiting pieces; nothing is shuffled, and a
lost task is repeated from its input alone.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Pieces that wait for a place; packing starts once there are that many.
POOL = 256
#: How byte-level BPE splits a text before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: From about a million blanks in a row on, the look-ahead in PATTERN runs out of stack.
LONG_RUN = 500_000
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_BLANKS = re.compile(f"(?<!{_BLANK}){_BLANK}{{{LONG_RUN},}}")

#: Splits texts by PATTERN, and takes a run of blanks as one part.
Encodings = tuple[tiktoken.Encoding, tiktoken.Encoding]
_LOADED: dict[str, Encodings] = {}


def load_ranks(path: str) -> Encodings:
    """The tokenizer of a rank file (token in base64, rank), loaded once per worker."""
    if path not in _LOADED:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        _LOADED[path] = tuple(tiktoken.Encoding("ranks", pat_str=x, mergeable_ranks=ranks, special_tokens={})
                              for x in (PATTERN, r"\s+"))
    return _LOADED[path]


def ranks_path(path: str | None) -> str:
    """The given rank file, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_ids(encodings: Encodings, text: str) -> bytes:
    """Ids of a text as little-endian unsigned 32-bit numbers."""
    split, blanks = encodings
    parts, start = [], 0
    for run in _LONG_BLANKS.finditer(text) if len(text) >= LONG_RUN else ():
        # As in PATTERN, the last blank before another character isn't part of the run.
        end = run.end() - (run.end() < len(text))
        parts += [(split, text[start:run.start()]), (blanks, text[run.start():end])]
        start = end
    parts.append((split, text[start:]))
    return b"".join(x.encode_to_numpy(part, disallowed_special=()).astype("<u4").tobytes() for x, part in parts)


def tokenise(docs: DataFrame, end_id: int = 0, ranks_file: str | None = None) -> DataFrame:
    """(doc_id, ids, loss_from) for rows of doc_id and text; a null text is an empty one.

    ``ids`` holds little-endian unsigned 32-bit numbers and ends with ``end_id``.  All tokens bear
    loss (``loss_from`` is 0).  ``ranks_file`` (see ``ranks_path``) must be readable on every executor.
    """
    path = ranks_path(ranks_file)
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encodings = load_ranks(path)
        for texts in batches:
            yield pd.Series([token_ids(encodings, x or "") + end for x in texts])

    return docs.select("doc_id", ids("text").alias("ids"), F.lit(0).cast("long").alias("loss_from"))


class Packer:
    """Places pieces (tokens, loss tokens) into sequences; keeps a pool of waiting pieces."""

    def __init__(self, tokens: int, segments: int, loss: int, shortest_cut: int | None):
        self.limits = np.array([tokens, segments, loss], dtype=float)
        self.shortest_cut = shortest_cut
        self.waiting: list[tuple] = []
        self.sequences = 0

    def add(self, doc: tuple, length: int, loss_from: int) -> Iterator[tuple]:
        """Take an example in; yields the sequences that its full-length parts make."""
        start = 0
        while True:
            most = min(self.limits[0], max(loss_from - start, 0) + self.limits[2])
            if length - start <= most:
                break
            if most == self.limits[0]:
                yield from self._emit([(doc, start, int(most), loss_from)])
            else:
                self.waiting.append((doc, start, int(most), loss_from))
            start += int(most)
        if length > start:
            self.waiting.append((doc, start, length - start, loss_from))

    def _emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, length, _ in pieces:
            yield doc, start, length, self.sequences, offset
            offset += length
        self.sequences += 1

    def drain(self, keep: int) -> Iterator[tuple]:
        """Fill sequences until at most ``keep`` pieces wait."""
        if len(self.waiting) <= keep:
            return
        pool, self.waiting = self.waiting, []
        length = np.array([x[2] for x in pool])
        loss = np.array([max(0, x[1] + x[2] - max(x[1], x[3])) for x in pool])
        need = np.stack([length, np.ones_like(length), loss], axis=1).astype(float)
        free = np.ones(len(pool), dtype=bool)
        count = len(pool)
        while count > keep:
            left, chosen = self.limits.copy(), []
            while count:
                fits = free & (need <= left).all(axis=1)
                value = np.where(fits, need @ (left / self.limits**2), -1.0)
                best = int(value.argmax())
                if not fits[best]:
                    break
                chosen.append(pool[best])
                left -= need[best]
                free[best] = False
                count -= 1
            gap = int(min(left[0], left[2])) if left[1] else 0
            if count and self.shortest_cut and gap >= self.shortest_cut:
                # Nothing fits whole: the start of the longest piece fills the gap.
                best = int(np.where(free, length, -1).argmax())
                doc, start, size, loss_from = pool[best]
                chosen.append((doc, start, gap, loss_from))
                pool[best] = (doc, start + gap, size - gap, loss_from)
                length[best] -= gap
                need[best] = (length[best], 1, max(0, start + size - max(start + gap, loss_from)))
            yield from self._emit(chosen)
        self.waiting = [pool[i] for i in np.flatnonzero(free)]


PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType())])


def pack_examples(examples: DataFrame, max_tokens: int = 1024, max_segments: int = 256,
                  max_loss_tokens: int | None = None, shortest_cut: int | None = None) -> DataFrame:
    """Pack rows of (doc_id, ids, loss_from) into sequences; one result row per piece.

    ``ids`` holds little-endian unsigned 32-bit token ids; tokens from position ``loss_from`` on
    bear loss (null: none before it).  An example longer than the limits is cut into parts.  With
    ``shortest_cut``, others may be cut as well, to fill gaps of at least that many tokens; leave
    it out for instruction data, where an example should stay whole.  Null or empty ``ids`` give
    no piece; repeated rows are packed each on its own.

    Result: doc_id, start, length, ids (of the piece), doc_tokens, sequence_id, offset (position
    in the sequence).  Sequence ids are unique, not consecutive.
    """
    loss_limit = max_tokens if max_loss_tokens is None else max_loss_tokens

    def read(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, int]]:
        for rows in slices:
            for doc, ids, loss_from in zip(*(rows.column(i).to_pylist() for i in range(3)), strict=True):
                yield doc, ids or b"", loss_from or 0

    return examples.select("doc_id", "ids", "loss_from").mapInArrow(
        _packing(read, (max_tokens, max_segments, loss_limit), shortest_cut), PIECES)


def pack_documents(docs: DataFrame, max_tokens: int = 1024, max_segments: int = 256,
                   shortest_cut: int = 16, end_id: int = 0, ranks_file: str | None = None) -> DataFrame:
    """Tokenise rows of (doc_id, text) and pack them; the same as both steps, in one pass.

    See ``tokenise`` and ``pack_examples``.
    """
    path, end = ranks_path(ranks_file), np.array([end_id], dtype="<u4").tobytes()

    def read(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, int]]:
        encodings = load_ranks(path)
        for rows in slices:
            for doc, text in zip(*(rows.column(i).to_pylist() for i in range(2)), strict=True):
                yield doc, token_ids(encodings, text or "") + end, 0

    return docs.select("doc_id", "text").mapInArrow(
        _packing(read, (max_tokens, max_segments, max_tokens), shortest_cut), PIECES)


def _packing(read, limits: tuple[int, int, int], shortest_cut: int | None):
    """Function over a partition's batches that packs what ``read`` makes of them."""
    if min(limits) < 1:
        raise ValueError("all limits must be at least 1")
    schema = pa.schema([(f.name, pa.binary() if f.name == "ids" else pa.int64()) for f in PIECES])

    def rows(pieces: list[tuple], base: int) -> pa.RecordBatch:
        out = [(doc, start, size, ids[4 * start:4 * (start + size)], len(ids) // 4, base + number, at)
               for (doc, ids), start, size, number, at in pieces]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(x), type=f.type) for x, f in zip(zip(*out), schema)], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 33
        packer, done = Packer(*limits, shortest_cut), []
        slices = (batch.slice(i, POOL) for batch in batches for i in range(0, batch.num_rows, POOL))
        for doc, ids, loss_from in read(slices):
            if ids:
                done += packer.add((doc, ids), len(ids) // 4, loss_from)
            if len(packer.waiting) >= 2 * POOL:
                done += packer.drain(POOL)
            if len(done) >= 4 * POOL:
                yield rows(done, base)
                done = []
        done += packer.drain(0)
        if done:
            yield rows(done, base)

    return pack
