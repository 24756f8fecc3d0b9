"""Languages of a text as a mixture.

Each language has a distribution over letter trigrams.  A text's trigrams are explained as drawn
from a mixture of languages; expectation-maximisation estimates the proportions.  Of the sets of
its likeliest languages, the one with the best likelihood after a penalty per language is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Trigrams are hashed to that many bins.
BINS = 1 << 15
STEPS = 20
UNKNOWN = "und"
_is_letter: np.ndarray | None = None


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Bins and counts of a text's letter trigrams; words are enclosed by a blank."""
    global _is_letter
    if _is_letter is None:
        _is_letter = np.array([chr(i).isalpha() for i in range(0x110000)])
    code = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    code = np.where(_is_letter[code], code, 0).astype(np.uint64)
    code = code[np.append(True, (code[1:] != 0) | (code[:-1] != 0))]
    if not code.any():
        return np.empty(0, dtype=np.int64), np.empty(0)
    code = np.append(code, 0) if code[-1] else code
    mixed = (code[:-2] * np.uint64(0x9E3779B1) + code[1:-1]) * np.uint64(0x85EBCA77) + code[2:]
    mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)
    counts = np.bincount(mixed.astype(np.int64), minlength=BINS)
    bins = np.flatnonzero(counts)
    return bins, counts[bins].astype(float)


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their trigram distributions (one row per language)."""

    languages: list[str]
    likelihood: np.ndarray

    def mixture(self, text: str | None, penalty: float = 3.0) -> tuple[list[str], np.ndarray]:
        """Languages of a text, largest proportion first; both empty without a letter.

        ``penalty`` times log(trigrams) / 2 is what each further language must gain in log
        likelihood; it exceeds 1 because neighbouring trigrams overlap.
        """
        bins, counts = trigram_counts(text)
        if not len(bins) or not self.languages:
            return [], np.empty(0)
        given, total = self.likelihood[:, bins], counts.sum()
        share, _ = self._fit(given, counts)
        order = np.argsort(-share, kind="stable")
        best, kept, fit = -np.inf, order[:1], np.ones(1)
        for size in range(1, len(order) + 1):
            part, gained = self._fit(given[order[:size]], counts)
            gained -= penalty * size * np.log(total + 1) / 2
            if gained <= best:
                break
            best, kept, fit = gained, order[:size], part
        again = np.argsort(-fit, kind="stable")
        return [self.languages[i] for i in kept[again]], fit[again]

    @staticmethod
    def _fit(given: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions by expectation-maximisation, and the log likelihood."""
        share = np.full(len(given), 1 / len(given))
        for _ in range(STEPS if len(given) > 1 else 0):
            share = share * (given @ (counts / (share @ given))) / counts.sum()
        return share, float(counts @ np.log(share @ given))


def fit_languages(labelled: DataFrame, max_texts: int = 20_000) -> LanguageModel:
    """Learn trigram distributions from rows of (text, lang).

    About ``max_texts`` texts per language are used, at least one, chosen by a hash of the row.  Rows without
    text or lang are left out.  Only counts per language and bin reach the driver.
    """
    labelled = labelled.where("text is not null and lang is not null").select(
        "text", "lang", F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 30)).alias("draw"))
    most = {r["lang"]: max(r["first"], int(min(1.0, max_texts / r["n"]) * (1 << 30))) for r in labelled.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"), F.min("draw").alias("first")).collect()}
    if not most:
        return LanguageModel([], np.empty((0, BINS)))
    drawn = F.col("draw") <= F.element_at(F.create_map(*[F.lit(x) for pair in most.items() for x in pair]), F.col("lang"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"], strict=True):
                bins, counts = trigram_counts(text)
                sums.setdefault(lang, np.zeros(BINS))[bins] += counts
        for lang, counts in sums.items():
            bins = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bin": bins, "n": counts[bins]})

    counted = (labelled.where(drawn).drop("draw").mapInPandas(count, "lang string, bin int, n double")
               .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    table = np.full((len(languages), BINS), 0.05)
    rows = counted["lang"].map({k: i for i, k in enumerate(languages)})
    table[rows.to_numpy(dtype=int), counted["bin"].to_numpy(dtype=int)] += counted["n"].to_numpy()
    return LanguageModel(languages, table / table.sum(axis=1, keepdims=True))


def languages(model: LanguageModel, text: Column) -> Column:
    """Struct of lang_pred, score (its proportion) and langs (all languages found) for a text column.

    Texts that are null or have no letter get ``und`` with score 0 and no languages.
    """

    @F.pandas_udf("lang_pred string, score double, langs array<string>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                found, share = model.mixture(text)
                out.append((found[0], min(1.0, float(share[0])), found) if found else (UNKNOWN, 0.0, []))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "langs"])

    return predict(text)
