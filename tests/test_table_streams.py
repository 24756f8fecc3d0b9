"""Streaming jobs over tables stored as one file or as a folder of part files."""

import os
from collections import Counter

import pytest

from eventflow.plans.streams import folder_watch_word_count
from eventflow.streaming.sinks import UpsertLog
from helpers import text_lines_schema, write_table
from pyspark.errors import AnalysisException

LINES = ["a b a", "b  c", "", "a"] * 5


def test_word_totals_do_not_depend_on_the_number_of_files(spark, scratch_dir):
    rows = [{"line_no": i, "line": x} for i, x in enumerate(LINES)]
    one, many = os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "many")
    write_table(one, "text_lines", rows, text_lines_schema())
    spark.read.parquet(f"{one}/text_lines.parquet").repartition(3).write.parquet(f"{many}/text_lines.parquet")
    want = Counter(w for x in LINES for w in (x.split(" ") if x else [""]))
    for folder in (one, many):
        assert {r["word"]: r["cnt"] for r in folder_watch_word_count(spark, folder).collect()} == want


def test_unreadable_state_is_an_error(spark, scratch_dir):
    log = UpsertLog(os.path.join(scratch_dir, "totals"), ["word"], ["cnt"])
    assert not log.exists(spark)
    os.makedirs(os.path.join(scratch_dir, "totals"))
    with pytest.raises(AnalysisException):
        log.exists(spark)
