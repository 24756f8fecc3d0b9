"""Benchmark passages in documents, against a plain search over word lists."""

import hashlib
import random
import re

import pytest

from eventflow.llm import decontamination
from eventflow.llm.decontamination import find_passages
from eventflow.llm.queries import contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain_search(docs, items, span=10):
    """(number of words, set of hit words, set of items) of each text."""
    sought = {}
    for item, text in items:
        own = words(text)
        size = min(span, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            sought.setdefault(tuple(own[i:i + size]), set()).add(item)
    out = []
    for text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(x) for x in sought}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in sought:
                    hit.update(range(i, i + size))
                    found |= sought[tuple(own[i:i + size])]
        out.append((len(own), hit, found - {None}))
    return out


def made_up_texts():
    """Invented documents and items from few words, so that passages repeat, overlap and touch."""
    rng = random.Random(4)
    draw = lambda n: [rng.choice("a b c Été x1 İ".split()) for _ in range(n)]
    items = [(i, " ".join(draw(rng.choice([12, 14, 30])))) for i in range(30)]
    items += [(40, "one two three"), (41, "Solo!"), (42, "five, six seven eight nine"), (43, None), (44, " .,- "),
              (None, "nobody owns this passage of exactly ten words right here"), (0, "a second text of the same item with "
              "a few more words"), (45, items[3][1]), (46, items[3][1].upper() + " tail")]
    docs = []
    for _ in range(120):
        parts = [draw(rng.randint(0, 25)) for _ in range(3)]
        for part in parts[:2]:
            own = (rng.choice(items)[1] or "").split()
            at = rng.randint(0, max(0, len(own) - 1))
            part += own[at:at + rng.randint(8, 12)]
        docs.append(rng.choice([" ", "\n", " - "]).join(w for part in parts for w in part))
    return docs + [None, "", "...", "solo", "one two", "ONE two;three", "xone two three",
                   "nobody owns this passage of exactly ten words right here", "w" * 3_000_000 + " solo", " " * 3_000_000], items


@pytest.mark.parametrize("block", [decontamination.BLOCK_PASSAGES, 100])
def test_passages_match_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "TEXT_BYTES", 2000)
    docs, items = made_up_texts()
    rows = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(docs)], "n int, text string, spans string")
    found = find_passages(rows, spark.createDataFrame(items, "item_id long, text string"), block_passages=block)
    assert found.columns == ["n", "text", "n_words", "spans", "items"]
    got = {r["n"]: r for r in found.drop("text").collect()}
    for i, (size, hit, names) in enumerate(plain_search(docs, items)):
        row = got[i]
        assert row["n_words"] == size, docs[i]
        assert [w for s in row["spans"] for w in range(s["start"], s["end"])] == sorted(hit), docs[i]
        assert all(a["end"] < b["start"] for a, b in zip(row["spans"], row["spans"][1:]))
        assert row["items"] == sorted(str(x) for x in names), docs[i]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [tuple(r) for r in find_passages(docs, none).collect()] == [(1, "a b c", 3, [], [])]
    assert find_passages(docs.limit(0), none).count() == 0


def test_query_reports_each_document(spark, tmp_path):
    docs, items = made_up_texts()
    spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = {(i, size, len(hit), len(names), hashlib.sha256(",".join(sorted(map(str, names))).encode()).hexdigest(), bool(hit))
                for i, (size, hit, names) in enumerate(plain_search(docs, items))}
    found = contaminated_documents(spark, str(tmp_path))
    assert dict(found.dtypes) == {"doc_id": "bigint", "n_words": "bigint", "n_hit": "bigint", "n_items": "bigint",
                                  "items_sha256": "string", "contaminated": "boolean"}
    assert {tuple(r) for r in found.collect()} == expected
