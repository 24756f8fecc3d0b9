"""Toxicity, language, line and SimHash operators on small invented texts with odd rows."""

import random
import time
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from eventflow.llm import language, line_dedup, simhash, toxicity
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, score string, component_id string"


def docs_of(spark, rows):
    """Documents with two extra columns whose names clash with result columns."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


# ---- toxicity ------------------------------------------------------------------------------

def test_alike_classes_give_an_empty_lexicon(spark):
    rows = [(i, "the same few words", i % 2 == 0) for i in range(20)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic boolean"))
    assert lexicon.weights == {} and lexicon.exceptions == []


def test_fold_undoes_disguises():
    assert toxicity.fold("An 1d10t!\nÏn 2024, ІDIOT") == " an idiot ïn 2024 idiot "
    assert toxicity.fold(None) == toxicity.fold("") == "  "


def test_score_is_normalised_by_length_and_spares_phrases():
    lexicon = toxicity.Lexicon({" clown ": 5.0, " idio": 5.0}, ["clown fish"], middle=0.5)
    matcher = toxicity.Matcher(lexicon)
    assert matcher.score("you clown") > 0.5 > matcher.score("you clown " + "word " * 50) > 0
    assert matcher.score("a clown fish") == 0
    assert matcher.score("IDI0TIC") > 0.5
    assert matcher.score("clowns") == matcher.score("") == matcher.score(None) == 0


def test_long_texts_with_many_exceptions_score_in_seconds():
    matcher = toxicity.Matcher(toxicity.Lexicon({" clown ": 5.0}, ["clown fish"]))
    start = time.monotonic()
    assert matcher.score("clown fish " * 250_000 + "and one more clown") > 0
    assert matcher.score("clown fish " * 250_000) == 0
    assert time.monotonic() - start < 20


def test_lexicon_is_learned_from_labels(spark):
    # Made-up words; half of the texts hold one of two marked words and are labelled toxic.
    draw = random.Random(1)
    words = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(200)]
    rows = []
    for i in range(200):
        text = draw.choices(words, k=30) + (["grubblefink", "zornack"][i % 4 // 2:][:1] if i % 2 else [])
        rows.append((i, " ".join(text), bool(i % 2)))
    rows += [(None, None, True), (7, "", False), (8, "unlabelled", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    lexicon = toxicity.fit_lexicon(labelled)
    assert {" grubblefink ", " zornack "} <= set(lexicon.weights)
    scored = labelled.where("doc_id is not null and toxic is not null").select(
        "toxic", toxicity.toxicity(lexicon, F.col("text")).alias("score")).collect()
    assert all((r["score"] >= 0.5) == r["toxic"] for r in scored)
    empty = toxicity.fit_lexicon(labelled.limit(0))
    assert empty.weights == {}
    assert labelled.select(toxicity.toxicity(empty, F.col("text")).alias("s")).agg(F.max("s")).first()[0] == 0


# ---- language ------------------------------------------------------------------------------

def test_mixture_of_languages(spark):
    one, two = "the rain was falling on the old town ", "der regen fiel auf die alte stadt nieder "
    rows = [(one * 5, "en"), (two * 5, "de"), (one * 3, "en"), (None, "en"), ("", "de"), (one, None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en"]
    found, share = model.mixture(one * 30 + two * 10)
    assert found == ["en", "de"] and 0.6 < share[0] < 0.85
    assert model.mixture(one * 30)[0] == ["en"]
    texts = docs_of(spark, [(1, one), (2, two), (3, None), (4, ""), (5, "12 %$ 34"), (6, two * 2000)])
    got = {r["doc_id"]: r["p"] for r in texts.select(
        "doc_id", language.languages(model, F.col("text")).alias("p")).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 7)] == ["en", "de", "und", "und", "und", "de"]
    assert got[3]["score"] == 0 and 0 < got[1]["score"] <= 1
    nothing = language.fit_languages(texts.select("text", F.lit(None).cast("string").alias("lang")))
    assert nothing.mixture(one)[0] == []


def test_language_with_one_repeated_text_is_learned(spark):
    rows = [(i, "the same few words again", "en") for i in range(200)] + [(i, "immer derselbe Satz", "de") for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for docs in (texts, texts.drop("doc_id")):
        model = language.fit_languages(docs, max_texts=5)
        assert model.mixture("few words")[0] == ["en"] and model.mixture("derselbe Satz")[0] == ["de"]


# ---- repeated lines ------------------------------------------------------------------------

BLANKS = " \t\n\x0b\x0c\r"


def lines_by_hand(rows, min_docs=3, min_chars=20):
    """Brute force: which lines stay in each row."""
    norm = lambda x: "".join(c.lower() if "A" <= c <= "Z" else c for c in x.strip(BLANKS))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[norm(line)].add(doc)
    gone = {k: max(x for x in v if x is not None) for k, v in holders.items()
            if len(v) >= min_docs and len(k) >= min_chars}
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if norm(x) not in gone or doc == gone[norm(x)]]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(out)


def line_rows():
    shared, other = "A passage that many documents share", "ünother Line of enough length é"
    rows = [(i, f"own {i}\n{shared if i % 2 else '  ' + shared.upper() + chr(13)}\n\nshort") for i in range(9)]
    rows += [(20 + i, other) for i in range(3)] + [(30, None), (31, ""), (32, "\n\n"), (3, rows[3][1])]
    return rows + [(None, shared + "\nmine"), (40, "\n".join([other] * 500 + ["end"]))]


def result_of(df):
    return Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in df.collect())


def test_repeated_lines_match_brute_force(spark):
    docs = docs_of(spark, line_rows()).withColumn("n_lines", F.lit("clash"))
    got = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs))
    assert result_of(got) == lines_by_hand(line_rows())
    assert set(got.columns) == set(docs.columns) | {"n_dropped"}
    none = docs.limit(0)
    assert line_dedup.drop_repeated_lines(none, line_dedup.build_index(none)).count() == 0


def test_large_filters_are_read_by_shard(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 7)
    rows = line_rows() + [(i, f"Yet another line that {i % 40} documents have in common\nThe only document with line number {i}")
                          for i in range(100, 260)]
    docs = docs_of(spark, rows)
    index = line_dedup.build_index(docs)
    assert index.shards > 3
    keys = line_dedup.line_keys(docs, 20)
    passed = {bytes(r["key"]) for r in line_dedup._passes_filters(keys, index).collect()}
    repeated = {bytes(r["key"]) for r in index.repeated.collect()}
    assert repeated <= passed and len(passed) < keys.select("key").distinct().count()
    assert result_of(line_dedup.drop_repeated_lines(docs, index)) == lines_by_hand(rows)


def test_documents_can_be_added_and_removed(spark):
    rows = line_rows()
    docs = docs_of(spark, rows)
    index = line_dedup.build_index(docs_of(spark, rows[:6]))
    index = line_dedup.insert_documents(index, docs_of(spark, rows[6:]))
    assert result_of(line_dedup.drop_repeated_lines(docs, index)) == lines_by_hand(rows)
    gone = {20, 40, 8}
    index = line_dedup.delete_documents(index, spark.createDataFrame([(x,) for x in gone], "doc_id long"))
    left = [r for r in rows if r[0] not in gone]
    assert result_of(line_dedup.drop_repeated_lines(docs_of(spark, left), index)) == lines_by_hand(left)


def test_cuckoo_filter_keeps_what_it_holds():
    import numpy as np

    keys = np.random.default_rng(0).integers(0, 2**63, (20_000, 2), dtype=np.uint64) * np.uint64(2)
    held = line_dedup.CuckooFilter.for_keys(10_000)
    assert len(held.insert(keys[:10_000])) == 0
    assert held.contains(keys[:10_000]).all() and held.contains(keys[10_000:]).mean() < 0.01
    assert len(held.delete(keys[:5_000])) == 0
    again = line_dedup.CuckooFilter.from_bytes(held.to_bytes())
    assert again.contains(keys[5_000:10_000]).all() and again.contains(keys[:5_000]).mean() < 0.01
    small = line_dedup.CuckooFilter.for_keys(1)
    left = small.insert(keys[:100])
    placed = {tuple(x) for x in keys[:100]} - {tuple(x) for x in left}
    assert len(left) and all(small.contains(np.array([x], dtype=np.uint64))[0] for x in placed)


# ---- SimHash -------------------------------------------------------------------------------

def fingerprint_by_hand(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {ord(c): " " for c in BLANKS}).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + shingle]).encode(), 42) for i in range(n)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)


def groups_by_hand(links, nodes):
    above = {n: n for n in nodes}

    def find(x):
        while above[x] != x:
            x = above[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        above[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("most", [1, 3])
def test_near_duplicates_match_brute_force(spark, most):
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeé") for _ in range(4)) for _ in range(90)]
    base = [draw.choices(words, k=400) for _ in range(12)]
    rows = []
    for i in range(120):
        text = list(base[i % 12])
        for _ in range(draw.choice([0, 0, 1, 2])):
            text[draw.randrange(400)] = draw.choice(words)
        rows.append((i, " ".join(text).upper() if i % 5 == 0 and "é" not in text else " ".join(text)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "two words"), (204, "Two\twords"), (5, rows[5][1])]
    got = simhash.near_duplicates(docs_of(spark, rows), most=most).collect()
    codes = {i: fingerprint_by_hand(t) for i, t in rows}
    links = [(a, b) for a in codes for b in codes if a < b and bin(codes[a] ^ codes[b]).count("1") <= most]
    want = groups_by_hand(links, codes)
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == {
        (i, f"{codes[i]:016x}", want[i]) for i in codes}
    kept = simhash.drop_near_duplicates(docs_of(spark, rows), most=most)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert kept.columns == ["doc_id", "text", "score", "component_id"]


def test_near_duplicates_without_ids_or_rows(spark):
    docs = docs_of(spark, [(None, "a b c d"), (None, "a b c d"), (None, "other words are here"), (4, "a b c d")])
    assert sorted(r["text"] for r in simhash.drop_near_duplicates(docs).collect()) == [
        "a b c d", "other words are here"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    from eventflow.llm.components import connected_components

    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 501), (501, 500), (700, 700)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, 500: 500, 501: 500, 700: 700}




def test_large_groups_of_alike_fingerprints_are_split(spark, monkeypatch):
    rng, most = random.Random(1), 3
    near = {(0xABCDEF << 40) + 3 * x for x in rng.sample(range(1 << 13), 400)}  # equal but for the lowest bits
    codes = sorted(near | {rng.getrandbits(64) for _ in range(100)})
    monkeypatch.setattr(simhash, "TASK_ROWS", 100)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    table = spark.createDataFrame([(c,) for c in signed], "code long")
    assert simhash._dealt(table, most).select("mask").distinct().count() > len(simhash.finer_masks(0, most))
    found = {(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in simhash.fingerprint_links(table, most).collect()}
    wanted = [(a, b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= most]
    assert groups_by_hand(found, codes) == groups_by_hand(wanted, codes)
