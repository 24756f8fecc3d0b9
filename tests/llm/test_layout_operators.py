"""Sharding, mixing, packing, url and vector operators on small invented rows with odd ones."""

import os
import struct
import time
from collections import defaultdict

import numpy as np
import pytest

from eventflow.llm import mixing, packing, sharding, url_templates, vector_dedup, vector_search
from pyspark.sql import functions as F

# ---- sharding ------------------------------------------------------------------------------


@pytest.mark.parametrize("total", [1, 2, 3, 100, 4097])
def test_permutation_is_complete_and_invertible(total):
    placed = sharding.permute(np.arange(total), total, seed=5)
    assert sorted(placed) == list(range(total))
    assert (sharding.permute(placed, total, 5, inverse=True) == np.arange(total)).all()


def test_shards_are_even_and_reproducible(spark):
    rows = [(i, f"t{i}", "clash") for i in range(97)] + [(None, None, "a"), (5, "t5", "clash"), (5, "other", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = lambda df: sorted((r["shard"], r["slot"], str(r["doc_id"]), str(r["text"])) for r in
                               sharding.shuffle_into_shards(df, ["doc_id", "text"], 8, seed=1).collect())
    got = placed(docs)
    slots = defaultdict(list)
    for shard, slot, *_ in got:
        slots[shard].append(slot)
    assert sorted(map(len, slots.values())) == [12] * 4 + [13] * 4
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert got == placed(docs.repartition(7))
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", 3)
        assert got == placed(docs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    assert placed(docs.limit(0)) == []


# ---- mixing --------------------------------------------------------------------------------

def targets_by_hand(sizes, weights, share, most):
    """Raise all targets together and fix those that reach their cap."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[n] for n in open_)
        over = {n for n in open_ if level * weight[n] > most * sizes[n]}
        if not over:
            return out | {n: level * weight[n] for n in open_}
        for n in over:
            out[n] = most * sizes[n]
            left -= out[n]
        open_ -= over
    return out


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 17), f"s{i % 7 % 5}", "clash") for i in range(3000)]
    rows += [(i, "one two\x0bthree", None, "x") for i in range(3000, 3300)]
    rows += [(None, None, "s1", "x"), (9000, "", "void", "x"), (3, rows[3][1], rows[3][2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r["size"] == len((r["text"] or "").split()) and 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    want = targets_by_hand(sizes, (5, 2, 1), 1.5, 2.0)
    assert target == pytest.approx(want)
    assert all(abs(taken[k] - want[k]) <= 0.02 * want[k] for k in want)
    again = {(r["doc_id"], r["source"]): r["copies"] for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {(r["doc_id"], r["source"]): r["copies"] for r in got}
    repeated = mixing.repeat_documents(mixing.mix_sources(docs))
    assert repeated.count() == sum(r["copies"] for r in got)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


# ---- packing -------------------------------------------------------------------------------

def check_packed(rows, examples, limits, whole=False):
    ids = lambda b: struct.unpack(f"<{len(b) // 4}I", b)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(ids(r["ids"])) == r["length"] > 0
        sequences[r["sequence_id"]].append(r)
        pieces[r["doc_id"]].append(r)
    for doc, (tokens, _) in examples.items():
        own = sorted(pieces[doc], key=lambda r: r["start"])
        assert sum((ids(r["ids"]) for r in own), ()) == tokens
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:i]) for i in range(len(own))]
        assert len(own) == 1 or not whole or len(tokens) > limits[0]
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [sum(x["length"] for x in own[:i]) for i in range(len(own))]
        loss = sum(max(0, r["start"] + r["length"] - max(r["start"], examples[r["doc_id"]][1])) for r in own)
        assert sum(r["length"] for r in own) <= limits[0] and len(own) <= limits[1] and loss <= limits[2]
    return sequences


def test_packing_keeps_every_limit_and_token(spark):
    draw = np.random.default_rng(2)
    examples = {i: (tuple(int(x) for x in draw.integers(0, 50_000, n)), int(n * draw.random()))
                for i, n in enumerate([1, 100, 100, 101, 950, 64, *draw.integers(1, 60, 400)])}
    rows = [(k, struct.pack(f"<{len(t)}I", *t), loss, "x") for k, (t, loss) in examples.items()]
    odd = [(900, None, 0, "x"), (901, b"", None, "x")]
    df = spark.createDataFrame(rows + odd, "doc_id long, ids binary, loss_from long, offset string").coalesce(1)
    got = check_packed(packing.pack_examples(df, 100, 5, 40).collect(), examples, (100, 5, 40))
    assert len(got) > 100
    got = check_packed(packing.pack_examples(df, 100, 50).collect(), examples, (100, 50, 100), whole=True)
    total = sum(len(t) for t, _ in examples.values())
    assert len(got) <= 1.05 * total / 100
    assert packing.pack_examples(df.limit(0)).count() == 0


def test_token_ids_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = ["Hello world, it's a fine day.\nNext line", "", None, " lead", "trail ", "two  blanks", "a \n b", "tab\tx y",
             "né à 12 %%\u00a0x", "\n", "<|endoftext|> x", "日本 語 ok", "x\n y", "don't we'll 'tis"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.tokenise(rows).collect():
        want = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert list(struct.unpack(f"<{len(r['ids']) // 4}I", r["ids"])) == want, texts[r["doc_id"]]
    ids = {r["doc_id"]: r["ids"] for r in packing.tokenise(rows).collect()}
    examples = {k: (struct.unpack(f"<{len(v) // 4}I", v), 0) for k, v in ids.items()}
    check_packed(packing.pack_documents(rows, 16, 4, shortest_cut=2).collect(), examples, (16, 4, 16))


def test_long_runs_of_blanks_are_tokenised(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    run = 2_000_000
    texts = ["a b" + " " * run + "x  y", "\n" * run, "x" + " \n\u3000\t" * (run // 4) + "\ny" + " " * run]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {i: np.array(tokenizer.encode(x, add_special_tokens=False).ids + [0], dtype="<u4").tobytes()
            for i, x in enumerate(texts)}
    assert all(r["ids"] == want[r["doc_id"]] for r in packing.tokenise(rows).collect())
    packed = packing.pack_documents(rows).groupBy("doc_id").agg(F.sum("length").alias("tokens")).collect()
    assert {r["doc_id"]: r["tokens"] for r in packed} == {k: len(v) // 4 for k, v in want.items()}


# ---- urls ----------------------------------------------------------------------------------

def test_urls_are_parsed_and_ruled(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/")]
    urls = {
        "https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://x.org": ("x.org", "", None, None),
        "http://x.com?u=/fr/": ("x.com", "", None, None),
        "a://b://c/d#e": ("b:", "//c/d", None, None),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "http://com/fr/é\n2": ("com", "/fr/é\n2", "com/fr/", "allow"),
    }
    df = spark.createDataFrame([(u, "clash") for u in urls], "url string, purity string")
    got = {r["url"]: r for r in url_templates.judge_urls(df, rules).collect()}
    assert len(got) == len(urls)
    for url, (host, path, rule, verdict) in urls.items():
        r = got[url]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule), url
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert url_templates.judge_urls(df.limit(0), rules).count() == 0


def test_urls_without_any_evidence_are_allowed(spark):
    pages = spark.createDataFrame([(i, f"http://host{i % 3}.net/a/{i}") for i in range(9)], "page_id long, url string")
    assert {r["verdict"] for r in url_templates.judge_urls(pages, [("block", "example.org/x")]).collect()} == {"allow"}


def test_templates_generalise_and_learn(spark):
    # Invented urls: /spam/<name> is labelled bad, /news/<number> good; a few of each are unlabelled.
    rows = [("h.test", f"/spam/item{chr(97 + i % 26)}{chr(97 + i // 26)}", True if i < 90 else None) for i in range(100)]
    rows += [("h.test", f"/news/{i}", False if i < 90 else None) for i in range(100)]
    df = spark.createDataFrame(rows, "host string, path string, bad boolean")
    got = url_templates.judge_templates(df).collect()
    assert {r["template"] for r in got} == {"h.test/spam/*/", "h.test/news/*/"}
    assert all((r["purity"] > 0.8) if "spam" in r["path"] else (r["purity"] < 0.2) for r in got)


def test_paths_that_branch_at_every_level_take_few_steps(spark):
    rows = [("h.test", "/a" * depth + "/b" * (500 - depth), None) for depth in range(0, 500, 10)]
    start = time.monotonic()
    got = url_templates.judge_templates(spark.createDataFrame(rows, "host string, path string, bad boolean")).collect()
    assert len(got) == len(rows) and time.monotonic() - start < 120


def test_templates_tell_deep_branches_apart(spark):
    # Invented urls: they differ from the fifth segment on; one has very many segments.
    rows = [("h.test", f"/a/b/c/d/{kind}/{i}", kind == "spam" if i < 50 else None) for kind in ("spam", "news") for i in range(60)]
    rows += [("h.test", "/a/b/c/d" + "/x" * 500, None), ("h.test", "/a/b", None), ("h.test", None, None)]
    got = url_templates.judge_templates(spark.createDataFrame(rows, "host string, path string, bad boolean")).collect()
    assert len(got) == len(rows)
    purity = {r["template"]: r["purity"] for r in got}
    assert purity["h.test/a/b/c/d/spam/*"] > 0.8 and purity["h.test/a/b/c/d/news/*"] < 0.2
    assert set(purity) == {"h.test/a/b/c/d/spam/*", "h.test/a/b/c/d/news/*", "h.test/a/b/c/d" + "/x" * 500,
                           "h.test/a/b/", "h.test///"}


# ---- vectors -------------------------------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def vector_rows():
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((30, 16))
    points = [centres[i % 30] + 0.05 * draw.standard_normal(16) for i in range(600)]
    points = [np.float32(p).tolist() for p in points]
    rows = [(i, p, i % 30 % 3, "x") for i, p in enumerate(points)]
    rows += [(1000 + i, points[0], 0, "x") for i in range(40)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [nan] + [1.0] * 15, [inf] + [1.0] * 15, [1.0, 2.0], []]
    return rows + [(2000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(3000, points[1], None, "x"), (None, points[2], 2, "x")]


def usable(rows):
    ok = [r for r in rows if r[1] and len(r[1]) == 16 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    return ok, np.array([r[1] for r in ok])


def test_nearest_vectors_match_brute_force(spark):
    rows = vector_rows()
    ok, points = usable([r for r in rows if r[0] is not None])
    df = spark.createDataFrame(rows, VECTORS)
    got = defaultdict(list)
    for r in vector_search.nearest_vectors(df, df.where("vec_id % 20 = 0"), 10, least_rows=100).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    hits = total = 0
    assert set(got) == {r[0] for r in ok if r[0] % 20 == 0}
    for query, found in got.items():
        far = np.sqrt(((points - points[[r[0] for r in ok].index(query)]) ** 2).sum(axis=1))
        want = sorted((d, r[0]) for d, r in zip(far, ok) if r[0] != query)[:10]
        assert [x[0] for x in found] == list(range(1, 11))
        assert [x[2] for x in found] == sorted(x[2] for x in found)
        hits += len({x[1] for x in found} & {x[1] for x in want})
        total += 10
    assert hits / total >= 0.95
    few = spark.createDataFrame([r for r in rows if r[0] in (20, 21, 22, 2000)], VECTORS)
    assert [r["vec_id"] for r in vector_search.nearest_vectors(few, few.where("vec_id = 20")).orderBy("rank").collect()] in ([21, 22], [22, 21])
    assert vector_search.nearest_vectors(few.limit(0), few).count() == 0


def test_repeated_vectors_take_no_places(spark):
    draw = np.random.default_rng(6)
    points = np.float32(draw.standard_normal((300, 8)))
    once = [(i, p.tolist()) for i, p in enumerate(points)]
    near = [(1, (points[0] + 0.001 * i).tolist()) for i in range(1, 21)]
    queries = spark.createDataFrame(once[:5], "vec_id long, embedding array<float>")
    for extra in (once, once[:1] * 20, near):
        ids = np.array([r[0] for r in once + extra])
        every = np.array([r[1] for r in once + extra])
        df = spark.createDataFrame(once + extra, "vec_id long, embedding array<float>")
        got = defaultdict(list)
        for r in vector_search.nearest_vectors(df, queries, 10, ratio=1.0, least_rows=300).orderBy("rank").collect():
            got[r["query_id"]].append(r["vec_id"])
        for query in range(5):
            far = np.sqrt(((every - points[query]) ** 2).sum(axis=1))
            best = {i: far[ids == i].min() for i in range(300) if i != query}
            assert got[query] == sorted(best, key=best.get)[:10]


def test_similar_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 20)
    rows = vector_rows()
    ok, points = usable([r for r in rows if r[2] is not None])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([r[2] for r in ok])
    linked = (points @ points.T >= 0.98) & (labels[:, None] == labels[None])
    reach = linked.copy()
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    want = {r[0]: (0, r[0], True) for r in rows}
    for i, r in enumerate(ok):
        first = min(ok[j][0] for j in np.flatnonzero(reach[i]) if ok[j][0] is not None)
        want[r[0]] = (int(linked[i].sum()) - 1, first, r[0] == first)
    got = vector_dedup.similar_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(got) == len(rows)
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == want
    assert vector_dedup.similar_vectors(spark.createDataFrame([], VECTORS)).count() == 0
