"""Corpus preparation in five stages, from raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and works on all documents that the stage before it kept.
Between stages the documents are written to the shared checkpoint folder and read again, so a lost
executor costs no more than the running stage.  All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.line_dedup import build_index, drop_repeated_lines
from eventflow.llm.mixing import mix_sources, repeat_documents
from eventflow.llm.packing import pack_documents
from eventflow.llm.queries import learned_lexicon
from eventflow.llm.simhash import drop_near_duplicates
from eventflow.llm.toxicity import toxicity
from eventflow.session import scratch_path
from eventflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, by a lexicon learned from the labels."""
    return docs.where(toxicity(learned_lexicon(spark, base_dir), F.col("text")) < 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines of 20 characters or more that three or more documents share, but for one copy.

    Documents stay, also those that lose all their lines; n_chars is counted anew.
    """
    cleaned = drop_repeated_lines(docs, build_index(docs, min_docs=3, min_chars=20))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints link at three bits or fewer."""
    return drop_near_duplicates(docs, shingle=3, most=3)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents so that the sources come near their target weights."""
    return repeat_documents(mix_sources(docs, weights=(5, 2, 1), share=1.5, most=2.0))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, placed into sequences of 1024 tokens."""
    return pack_documents(docs, 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_similar),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
