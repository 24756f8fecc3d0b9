"""Key-value sinks with a file-backed stand-in client, and window counts of a line stream."""

import json
import os

from pyspark.sql import functions as F

from eventflow.streaming.sinks import set_keys_with_replies, write_key_values
from eventflow.streaming.word_count import processing_time_window_counts


def _client_factory(folder):
    """A stand-in store client made up for the test: every write is appended to a file."""

    def factory():
        import uuid

        class FileClient:
            def __init__(self):
                self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
                self.out = open(self.path, "a", encoding="utf-8")

            def set(self, key, value):
                self.out.write(json.dumps(["set", None, key, value]) + "\n")
                return "OK"

            def hset(self, name, field, value):
                self.out.write(json.dumps(["hset", name, field, value]) + "\n")
                return 1

            def close(self):
                self.out.close()

        return FileClient()

    return factory


def _writes(folder):
    rows = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            rows += [json.loads(line) for line in f]
    return rows


def test_hash_fields_written_once_per_word(spark, scratch_dir):
    counts = spark.createDataFrame([("a", "3"), ("b", "1"), ("é", "2")], "word string, cnt string")
    write_key_values(counts.repartition(3), _client_factory(scratch_dir), "word", "cnt",
                     hash_name="wordCount")
    got = sorted((w[1], w[2], w[3]) for w in _writes(scratch_dir))
    assert got == [("wordCount", "a", "3"), ("wordCount", "b", "1"), ("wordCount", "é", "2")]


def test_plain_keys_return_replies(spark, scratch_dir):
    counts = spark.createDataFrame([("a", "3"), ("b", "1")], "word string, cnt string")
    replies = set_keys_with_replies(counts, _client_factory(scratch_dir), "word", "cnt")
    assert sorted(tuple(r) for r in replies.collect()) == [("a", "3", "OK"), ("b", "1", "OK")]
    assert sorted((w[2], w[3]) for w in _writes(scratch_dir)) == [("a", "3"), ("b", "1")]


def test_processing_time_window_counts_skip_time_token(spark):
    lines = spark.createDataFrame([("1000 a b a",), ("x c",), ("",)], "line string")
    got = {(r["word"], r["cnt"]) for r in processing_time_window_counts(lines).collect()}
    assert got == {("a", 2), ("b", 1), ("c", 1)}
    starts = processing_time_window_counts(lines).select(
        (F.col("window_end_ms") - F.col("window_start_ms")).alias("d")).distinct().collect()
    assert [r["d"] for r in starts] == [10000]
