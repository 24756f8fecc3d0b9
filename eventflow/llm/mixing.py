"""Mix sources to target weights by repeating documents.

Words are summed per source, a target per source follows from its weight, and the repetition
rate of a source is target / words.  Every document is taken floor(rate) times, plus once more
if a hash of the document falls below the fraction of the rate.  Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.common import WORD_PATTERN, materialise
from eventflow.operators.joins import broadcast_if_bounded

#: Hash seeds tried per source; the one whose draw comes nearest to the target is used.
DRAWS = 16


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float
                   ) -> DataFrame:
    """Target words per source, from rows (source, source_size).

    Sources sorted by code point, null last, take the weights in turn.  Together they receive
    ``share`` times all words.  No target exceeds ``most`` times its source's words; what a
    capped source can't take goes to the others by weight.  The result solves this directly:
    with sources sorted by cap / weight, those before some point are capped and the rest share
    what is left in proportion to their weights.  One row per source is small beside the
    documents, so these windows run over the whole source table.
    """
    if share > most:
        raise ValueError("the share can't exceed the most that one source may be repeated")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    position = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = (sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (position + 1).cast("int")))
        .withColumn("cap", most * F.col("source_size")))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    levelled = (weighted.withColumn("level", level)
                .withColumn("fits", F.col("level") * F.col("weight") <= F.col("cap"))
                .withColumn("common", F.min(F.when(F.col("fits"), F.struct(
                    F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]))
    target = F.least(F.coalesce(F.col("common") * F.col("weight"), F.col("cap")), F.col("cap"))
    return levelled.select("source", "source_size", target.alias("target"))


def copies(rate: Column, key: Column, seed: int, draw: Column | int) -> Column:
    """floor(rate), plus one with a probability of the fraction, by a hash of key, seed and draw."""
    drawn = F.pmod(F.xxhash64(key, F.lit(seed), F.lit(draw)), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("int")).cast("int")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """Add how often each document is taken: ``copies``, with ``size``, ``source_size``, ``target``.

    ``docs`` has doc_id, text and source; other columns pass through, and columns with one of
    the four result names are replaced.  Null sources form one source.  A null or empty text
    has size 0; a source of size 0 is not taken.  Draws depend on doc_id, text and seed only, so
    reruns agree and exactly repeated rows are taken alike.  A source's extra copies come from
    the hash seed out of ``DRAWS`` that brings it nearest to its target.
    """
    docs = docs.drop("copies", "size", "source_size", "target")
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn(
        "__key", F.xxhash64("doc_id", F.crc32(F.col("text").cast("binary"))))
    slim = materialise(sized.select("source", "size", "__key"))
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0.0)).withColumnRenamed("source", "__source")
    targets = broadcast_if_bounded(materialise(targets), 100_000)
    same = F.col("source").eqNullSafe(F.col("__source"))

    tried = (slim.join(targets, same).groupBy("__source", "source_size", "target", "rate")
             .agg(*[F.sum(F.col("size") * copies(F.col("rate"), F.col("__key"), seed, n)).alias(f"taken{n}")
                    for n in range(DRAWS)]))
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{n}") - F.col("target")), F.lit(n).alias("draw"))
                                    for n in range(DRAWS)]))["draw"]
    chosen = tried.select("__source", "source_size", "target", F.col("rate").alias("__rate"),
                          nearest.alias("__draw"))
    chosen = broadcast_if_bounded(materialise(chosen), 100_000)
    return (sized.join(chosen, same)
            .withColumn("copies", copies(F.col("__rate"), F.col("__key"), seed, F.col("__draw")))
            .drop("__source", "__rate", "__draw", "__key"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Emit every row of a mix ``copies`` times, without the columns the mix added."""
    return (mixed.where("copies > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("__copy", "copies", "size", "source_size", "target"))
