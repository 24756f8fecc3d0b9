"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.session import checkpoint_root

#: White space of the corpus operators: space, tab, newline, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
#: A word is a longest run of other characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(value: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(value, _UPPER, _UPPER.lower())


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written rows.

    The written rows survive a lost executor, and later steps do not recompute them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
