"""The corpus operators applied to the tables of a folder, with production parameters.

Each function takes (spark, base_dir), reads ``<base_dir>/<table>.parquet`` and returns one row per
document, page, vector or piece, with digests in place of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.decontamination import find_passages
from eventflow.llm.language import fit_languages, languages
from eventflow.llm.line_dedup import build_index, drop_repeated_lines
from eventflow.llm.mixing import mix_sources
from eventflow.llm.packing import pack_documents
from eventflow.llm.sharding import shuffle_into_shards
from eventflow.llm.simhash import near_duplicates
from eventflow.llm.toxicity import Lexicon, fit_lexicon, toxicity
from eventflow.llm.url_templates import judge_urls
from eventflow.llm.vector_dedup import similar_vectors
from eventflow.llm.vector_search import nearest_vectors
from eventflow.sources.tables import read_table

#: Verdicts for hosts and their subdomains, by the start of the path.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def fold_of(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept for testing; one without an id is not."""
    return F.coalesce(fold_of(doc_id, folds) == fold, F.lit(False))


def learned_lexicon(spark: SparkSession, base_dir: str) -> Lexicon:
    """Toxicity lexicon from the labelled documents outside the test fold."""
    labels = (read_table(spark, base_dir, "labels").where("toxic is not null")
              .groupBy("doc_id").agg((F.avg("toxic") >= 0.5).alias("toxic")))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return fit_lexicon(docs.where(~held_out(F.col("doc_id"), 5, 0)).join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    lexicon = learned_lexicon(spark, base_dir)
    scored = read_table(spark, base_dir, "documents").select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), toxicity(lexicon, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of every document, its share of the text, and all languages found."""
    docs = read_table(spark, base_dir, "documents")
    test = held_out(F.col("doc_id"), 4, 2)
    model = fit_languages(docs.where(~test))
    return (docs.select("doc_id", test.alias("held_out"), languages(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard (0 to 7) and slot of every document in a reproducible shuffle; shard sizes differ by one row at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(slim, ["doc_id", "text_crc32", "size"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict for the url of every page: by rule, else by the learned path templates."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of each hundredth vector."""
    rows = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(rows, rows.where("vec_id % 100 = 0"), 10)


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors of one label that are linked by a cosine of 0.98 or more."""
    return similar_vectors(read_table(spark, base_dir, "embeddings"), 0.98)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint (three-word shingles) and group of every document, at up to three differing bits."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, shingle=3, most=3).select("doc_id", "fingerprint", "component_id")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, 1024).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from every document; sources weigh 5, 2, 1 in turn."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and digest of every document after removal of lines found in three or more documents."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, build_index(docs, min_docs=3, min_chars=20)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of a benchmark item, and the items found."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return find_passages(docs, read_table(spark, base_dir, "benchmark"), span=10).select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
