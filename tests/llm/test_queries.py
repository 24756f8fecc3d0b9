"""The corpus queries and the pipeline on a small folder of tables, against plain computations."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from eventflow.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHARED = "This line stands in many documents"
ENGLISH = "the house and the garden are near the old river where people walk in the evening with their dogs".split()
GERMAN = "das haus und der garten liegen nahe am alten fluss wo die leute abends mit ihren hunden gehen".split()


def crc(value):
    return zlib.crc32(str(value).encode())


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def made_up_documents():
    """Invented documents: two languages, a made-up toxic word, shared lines, exact copies, null and empty texts."""
    rng = random.Random(8)
    docs, toxic = [], {}
    for i in range(160):
        lang, pool = (("en", ENGLISH), ("de", GERMAN))[i % 2]
        lines = [" ".join(rng.choices(pool, k=12)) for _ in range(4)]
        toxic[i] = int(i % 8 < 2)
        if toxic[i]:
            lines = [f"{line} grumblewort {line}" for line in lines]
        if i % 5 == 0:
            lines.insert(1, f"  {SHARED.upper() if i % 2 else SHARED}\t")
        docs.append((i, "\n".join(lines), lang, ("web", "books", None)[i % 3]))
    copies = [(200 + i, docs[3][1], "de", "web") for i in range(5)]
    odd = [(300, None, None, None), (301, "", "en", "web"), (302, " \n\t\n", None, "books"), (303, "12 34 !?", "en", "web")]
    return docs + copies + odd, toxic


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs, toxic = made_up_documents()
    rows = [(*doc, None if doc[1] is None else len(doc[1])) for doc in docs]
    for name, data, schema in (
            ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(i, 3, t) for i, t in toxic.items()], "doc_id long, quality int, toxic int")):
        spark.createDataFrame(data, schema).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, {doc[0]: doc for doc in docs}, toxic


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_toxicity_is_learned_outside_the_test_fold(spark, corpus):
    folder, docs, toxic = corpus
    found = by_id(queries.document_toxicity(spark, folder))
    assert found.keys() == docs.keys()
    for i, row in found.items():
        assert row["held_out"] == (crc(i) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.5)
        assert row["predicted"] == toxic.get(i, 0)


def test_language_of_every_document(spark, corpus):
    folder, docs, _ = corpus
    found = by_id(queries.document_language(spark, folder))
    assert found.keys() == docs.keys()
    for i, row in found.items():
        assert row["held_out"] == (crc(i) % 4 == 2) and 0 <= row["score"] <= 1
        has_letter = any(c.isalpha() for c in docs[i][1] or "")
        assert row["lang_pred"] == (docs[i][2] if has_letter else "und")


def test_shards_are_even_and_gapless(spark, corpus):
    folder, docs, _ = corpus
    found = by_id(queries.document_shards(spark, folder))
    slots = defaultdict(list)
    for i, row in found.items():
        text = (docs[i][1] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "rows", None)
        slots[row["shard"]].append(row["slot"])
    assert found.keys() == docs.keys() and slots.keys() == set(range(8))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mix_shares_words_by_weight(spark, corpus):
    folder, docs, _ = corpus
    found = by_id(queries.mixed_documents(spark, folder))
    sizes = Counter()
    for _, text, _, source in docs.values():
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights, targets, left = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, 1.5 * sum(sizes.values())
    while True:
        open_sources = [s for s in order if s not in targets]
        shares = {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
        full = [s for s in open_sources if shares[s] > 2 * sizes[s]]
        if not full:
            targets |= shares
            break
        for s in full:
            targets[s] = 2.0 * sizes[s]
            left -= targets[s]
    taken = Counter()
    for i, row in found.items():
        source = docs[i][3]
        assert row["size"] == len(WORD.findall(docs[i][1] or "")) and row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source]) and row["taken"] <= 2 * row["size"]
        taken[source] += row["taken"]
    assert found.keys() == docs.keys()
    assert all(taken[s] == pytest.approx(targets[s], rel=0.1) for s in order)


def test_repeated_lines_stay_in_one_document(spark, corpus):
    folder, docs, _ = corpus
    found = by_id(queries.documents_without_repeated_lines(spark, folder))
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    for i, text, *_ in docs.values():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text, *_ in docs.values():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert (found[i]["n_lines"], found[i]["n_dropped"], found[i]["kept_sha256"]) == (len(lines), len(lines) - len(kept), digest)
    assert found.keys() == docs.keys()


def test_fingerprints_and_their_groups(spark, corpus):
    folder, docs, _ = corpus
    found = by_id(queries.similar_documents(spark, folder))
    prints = {}
    for i, text, *_ in docs.values():
        words = WORD.findall(lower(text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= least < group[a]
            group[a] = min(group[a], least)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_vector_queries_on_few_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    points = {i: rng.standard_normal(6).astype(np.float32) for i in range(0, 400, 7)}
    points[100], points[200], points[201] = points[7] * np.float32(2), points[14].copy(), points[14].copy()
    rows = [(i, [float(x) for x in p], i % 2) for i, p in points.items()]
    rows += [(900, None, 0), (901, [0.0] * 6, 0), (902, [float("nan")] * 6, 0), (903, rows[0][1], None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    points[903] = points[0]
    exact = {i: p.astype(np.float64) for i, p in points.items()}
    nearest = defaultdict(list)
    for r in queries.nearest_embeddings(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        nearest[r["query_id"]].append((r["rank"], r["vec_id"], pytest.approx(r["score"])))
    assert nearest == {q: [(rank, i, far) for rank, (far, i) in enumerate(sorted(
        (float(np.linalg.norm(exact[q] - exact[i])), i) for i in exact if i != q)[:10], 1)] for q in exact if q % 100 == 0}
    alike = by_id(queries.similar_embeddings(spark, str(tmp_path)), "vec_id")
    cosine = lambda a, b: exact[a] @ exact[b] / np.linalg.norm(exact[a]) / np.linalg.norm(exact[b])
    assert alike.keys() == {r[0] for r in rows}
    for i, row in alike.items():
        links = [j for j in exact if 903 not in (i, j) and i in exact and i != j and i % 2 == j % 2 and cosine(i, j) >= 0.98]
        assert row["n_links"] == len(links) and row["kept"] == (row["component_id"] == i)


def test_pipeline_keeps_clean_documents(spark, corpus):
    folder, docs, toxic = corpus
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    now = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, now, folder)
    assert clean.columns == columns and by_id(clean).keys() == {i for i in docs if not toxic.get(i)}
    lines = stages["line dedup"](spark, clean, folder)
    texts = {i: r["text"] for i, r in by_id(lines).items()}
    assert lines.columns == columns and texts.keys() == by_id(clean).keys()
    assert sum(SHARED.lower() in (text or "").lower() for text in texts.values()) == 1
    single = by_id(stages["near duplicates"](spark, clean, folder))
    assert len({3, *range(200, 205)} & single.keys()) == 1
    assert {i for i in docs if i < 160 and i != 3 and not toxic[i]} <= single.keys()
    mixed = stages["mixing"](spark, clean, folder)
    assert mixed.columns == columns and {r["doc_id"] for r in mixed.collect()} <= by_id(clean).keys()


def test_packing_and_the_whole_pipeline(spark, corpus):
    folder, docs, toxic = corpus
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r["doc_id"]].append((r["start"], r["length"], r["doc_tokens"]))
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == docs.keys()
    for parts, total in [(sorted(own), own[0][2]) for own in pieces.values()] + [(sorted(own), None) for own in filled.values()]:
        ends = np.cumsum([part[1] for part in parts])
        assert [part[0] for part in parts] == [0, *ends[:-1]]
        assert ends[-1] == total if total else ends[-1] <= 1024
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert packed and packed <= {i for i in docs if not toxic.get(i)}
