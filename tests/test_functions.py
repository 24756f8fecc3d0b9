"""Splitting and strict parsing on small rows built here, odd ones included."""

import time

from pyspark.sql import functions as F

from eventflow.functions.text import (
    exact_time_ms,
    split_dropping_trailing,
    strict_double,
    strict_int,
    tuple_text,
    whole_number,
)


def test_split_keeps_inner_and_leading_empties_drops_trailing(spark):
    rows = [("a,,b,,",), (",a",), ("",), (",,",), (None,), ("x",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(split_dropping_trailing("s", ",")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], None, ["x"]]


def test_split_on_space_and_tab_literals(spark):
    df = spark.createDataFrame([(" a  b  ",), ("a\tb c",), ("   ",)], "s string")
    spaces = [r[0] for r in df.select(split_dropping_trailing("s", " ")).collect()]
    assert spaces == [["", "a", "", "b"], ["a\tb", "c"], []]
    tabs = [r[0] for r in df.select(split_dropping_trailing("s", "\t")).collect()]
    assert tabs == [[" a  b  "], ["a", "b c"], ["   "]]


def test_long_runs_of_separators_inside_a_line_take_linear_time(spark):
    df = spark.createDataFrame([("a" + " " * 1_000_000 + "b  ",)], "s string")
    sizes = df.select(F.size(split_dropping_trailing("s", " ")))
    sizes.collect()
    start = time.monotonic()
    assert sizes.first()[0] == 1_000_001
    assert time.monotonic() - start < 5


def test_whole_number_accepts_digits_only(spark):
    rows = [("1715205017463",), ("x",), ("",), ("1.7e12",), ("NaN",), ("-5",), ("+5",),
            ("99999999999999999999999",), (None,), ("007",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(whole_number("s")).collect()]
    assert got == [1715205017463, None, None, None, None, None, None, None, None, 7]


def test_strict_numbers_do_not_trim(spark):
    df = spark.createDataFrame([(" 12",), ("12",), ("-3",), ("n/a",), ("4.5",), ("",)], "s string")
    ints = [r[0] for r in df.select(strict_int("s")).collect()]
    assert ints == [None, 12, -3, None, None, None]
    doubles = [r[0] for r in df.select(strict_double("s")).collect()]
    assert doubles == [None, 12.0, -3.0, None, 4.5, None]


def test_exact_time_is_utc_and_strict(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("2024-05-06 00:00:03",), ("2024/05/06 00:00:03",), ("2024-02-30 00:00:00",),
                (None,), ("2024-05-06 0:00:03",)]
        df = spark.createDataFrame(rows, "s string")
        got = [r[0] for r in df.select(exact_time_ms("s")).collect()]
        assert got == [1714953603000, None, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_tuple_text(spark):
    df = spark.createDataFrame([("a", 3)], "w string, n long")
    assert df.select(tuple_text("w", "n")).first()[0] == "(a,3)"
    assert df.select(tuple_text(F.col("n"), F.lit(1))).first()[0] == "(3,1)"
