"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, width and ligatures, letters of other scripts that look Latin, and
digits or signs that stand for letters inside words.  An Aho-Corasick automaton finds all lexicon entries
in one pass.  A text's score follows from the summed weights per word.  An entry inside an
exception phrase does not count.  The lexicon holds words and word beginnings that occur mostly in
texts labelled toxic; weights, exceptions and the threshold are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import materialise

#: Cyrillic and Greek letters with the Latin letters that they look like.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ո": "n", "ѵ": "v",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "μ": "m", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ł": "l", "ø": "o", "đ": "d",
}
#: Digits and signs with the letters that they stand for inside words.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}

_LETTERS = str.maketrans(LOOKALIKES)
_SIGNS = str.maketrans(SUBSTITUTES)
_DISGUISED = re.compile(r"(?<![^\W\d_])[0134578@$]+(?=[^\W\d_])|(?<=[^\W\d_])[0134578@$]+(?=[^\W_])")
_NO_WORD = str.maketrans(dict.fromkeys(
    "\t\n\r\x0b\x0c!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~@$«»„“”‘’…–—¡¿", " "))
SHORTEST, LONGEST = 4, 8


def fold(text: str | None) -> str:
    """Words of a text in one plain spelling, separated and enclosed by single spaces."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).translate(_LETTERS)
    text = _DISGUISED.sub(lambda m: m[0].translate(_SIGNS), text)
    return f" {' '.join(text.translate(_NO_WORD).split())} "


@dataclass(frozen=True)
class Lexicon:
    """``weights``: entry (with its leading space, and a trailing one for a whole word) to weight.

    ``exceptions``: phrases, enclosed by spaces, in which entries don't count.  ``middle``: summed
    weight per word at which a text scores 0.5.
    """

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    middle: float = 0.01


class Matcher:
    """Finds the lexicon's entries in folded texts."""

    def __init__(self, lexicon: Lexicon):
        self.found = ahocorasick.Automaton()
        self.middle = lexicon.middle
        for entry, weight in lexicon.weights.items():
            self.found.add_word(entry, (len(entry), weight))
        for phrase in lexicon.exceptions:
            self.found.add_word(fold(phrase), (len(fold(phrase)), None))
        if len(self.found):
            self.found.make_automaton()

    def hits(self, folded: str) -> dict[int, float]:
        """Start of each matched word with the largest weight of its entries."""
        words: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        for end, (size, weight) in self.found.iter(folded) if len(self.found) else ():
            start = end - size + 1
            if weight is None:
                spared.append((start, end))
            else:
                words[start] = max(weight, words.get(start, 0.0))
        spared.sort(reverse=True)
        reach = -1
        for start in sorted(words) if spared else ():
            while spared and spared[-1][0] <= start:
                reach = max(reach, spared.pop()[1])
            if start < reach:
                del words[start]
        return words

    def density(self, text: str | None) -> float:
        """Summed weight per word."""
        folded = fold(text)
        return sum(self.hits(folded).values()) / max(1, folded.count(" ") - 1)

    def score(self, text: str | None) -> float:
        """From 0 to 1; 0 without any match, 0.5 at the learned density."""
        density = self.density(text)
        return density / (density + self.middle)


def toxicity(lexicon: Lexicon, text: Column) -> Column:
    """Score of a text column; null and empty texts score 0."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(lexicon)
        for texts in batches:
            yield pd.Series([matcher.score(x) for x in texts], dtype="float64")

    return scores(text)


def _entries(folded: str) -> set[str]:
    """Candidate entries: the words and the word beginnings of a text."""
    words = set(folded.split())
    out = {f" {w} " for w in words if len(w) >= SHORTEST - 1}
    for n in range(SHORTEST, LONGEST + 1):
        out |= {" " + w[:n] for w in words if len(w) > n}
    return out


def _class_counts(labelled: DataFrame, parts) -> DataFrame:
    """Texts per class that hold each part; ``parts`` lists the distinct parts of a folded text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            seen = {False: Counter(), True: Counter()}
            for text, toxic in zip(rows["text"], rows["toxic"], strict=True):
                seen[bool(toxic)].update(parts(fold(text)))
            keys = pd.Series(list(seen[False] | seen[True]), dtype=object)  # also without any part
            yield pd.DataFrame({"part": keys, "clean": [seen[False][k] for k in keys],
                                "toxic": [seen[True][k] for k in keys]})

    return (labelled.mapInPandas(count, "part string, clean long, toxic long")
            .groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def fit_lexicon(labelled: DataFrame, max_texts: int = 20_000, max_entries: int = 5_000) -> Lexicon:
    """Learn a lexicon from rows of (doc_id, text, toxic boolean).

    About ``max_texts`` texts are used, chosen by a hash of doc_id and text.  An entry must be
    tied to the toxic class more closely than chance would tie the best of all candidates; the
    ``max_entries`` strongest are kept.  Without texts of both classes the lexicon is empty and all
    texts score 0.
    """
    labelled = labelled.where("toxic is not null and text is not null").select("doc_id", "text", "toxic")
    share = max_texts / max(1, labelled.count())
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))
    sample = materialise(labelled.where(drawn).select("text", "toxic"))
    size = {bool(k): n for k, n in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return Lexicon({})
    toxic, clean = size[True], size[False]
    base = toxic / (toxic + clean)

    counts = materialise(_class_counts(sample, _entries).where("toxic + clean >= 3"))
    both = F.col("toxic") + F.col("clean")
    part = lambda n, expected: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / both / expected)).otherwise(0.0)
    gain = part("toxic", base) + part("clean", 1 - base)
    chance = math.log(max(counts.count(), 1)) + 2
    strong = (counts.where((F.col("toxic") > base * both) & (gain > chance))
              .orderBy(F.desc(gain), "part").limit(max_entries).collect())
    odds = math.log(toxic / clean)
    weights = {r["part"]: math.log((r["toxic"] + 0.5) / (r["clean"] + 0.5)) - odds for r in strong}
    weights = {k: w for k, w in weights.items() if w > 0}

    matcher = Matcher(Lexicon(weights))

    def phrases(folded: str) -> set[str]:
        out = set()
        for start in matcher.hits(folded):
            end = folded.index(" ", start + 1)
            before, after = folded.rfind(" ", 0, start), folded.find(" ", end + 1)
            out |= ({folded[before:end + 1]} if before >= 0 else set()) | (
                {folded[start:after + 1]} if after > 0 else set())
        return out

    harmless = (_class_counts(sample, phrases).where("clean >= 3 and toxic <= 0.1 * clean")
                .orderBy(F.desc("clean"), "part").limit(max_entries).collect())
    lexicon = Lexicon(weights, [r["part"] for r in harmless])
    return Lexicon(weights, lexicon.exceptions, _middle(sample, lexicon))


def _middle(sample: DataFrame, lexicon: Lexicon) -> float:
    """The density that separates the classes best (largest sum of both classes' accuracies)."""
    half = Lexicon(lexicon.weights, lexicon.exceptions, 1.0)
    score = sample.select(toxicity(half, F.col("text")).alias("score"), "toxic").toPandas()
    density = (score["score"] / (1 - score["score"])).to_numpy()
    order = np.argsort(density, kind="stable")
    density, label = density[order], score["toxic"].to_numpy(dtype=bool)[order]
    missed = np.cumsum(label) / label.sum()
    right = np.cumsum(~label) / (~label).sum()
    cut = np.append(np.diff(density) > 0, False)
    if not cut.any():
        return 1.0
    best = int(np.where(cut, right - missed, -2.0).argmax())
    return float(max((3 * density[best] + density[best + 1]) / 4, 1e-9))
