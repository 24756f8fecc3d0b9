"""Texts that end in carriage returns, empty fields and values at the edges of a range."""

from eventflow.functions import text
from eventflow.operators.lookups import parse_key_value_lines
from eventflow.operators.udf import Accumulator, aggregate_with
from eventflow.plans.extensions import inline_table
from eventflow.plans.tables import parse_score_lines
from eventflow.plans.traffic import clean_export_lines
from helpers import car_passes_schema, write_table


def test_split_keeps_a_final_carriage_return(spark):
    row = spark.createDataFrame([("a b \r",)], "line string").select(text.split_dropping_trailing("line", " ")).first()
    assert row[0] == ["a", "b", "\r"]


def test_numbers_do_not_end_in_a_carriage_return(spark):
    got = spark.createDataFrame([("123\r",), ("123",)], "t string").select(
        text.whole_number("t"), text.strict_int("t"), text.strict_long("t"), text.strict_double("t")).collect()
    assert [tuple(r) for r in got] == [(None,) * 4, (123, 123, 123, 123.0)]


def test_camera_line_with_a_carriage_return_after_the_speed(spark):
    lines = spark.createDataFrame([("'1','2','3','4','5','6',45\r",), ("'1','2','3','4','5','6',45",)], "line string")
    assert sorted(r["ok"] for r in clean_export_lines(lines).collect()) == [False, True]


def test_only_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("7 x\r\r",), ("8 y\r",)], "line string")
    assert {r["city_id"]: r["city"] for r in parse_key_value_lines(lines).collect()} == {"7": "x\r", "8": "y"}


def test_empty_score_name_is_missing(spark):
    row = parse_score_lines(spark.createDataFrame([("1,,80",)], "line string")).first()
    assert (row["id"], row["name"], row["score"]) == (1, None, 80.0)


def test_every_speed_has_a_band(spark, scratch_dir):
    speeds = [-5, 0, 60, 121, 10_001, None]
    write_table(scratch_dir, "car_passes", [{"pass_seq": i, "speed": s} for i, s in enumerate(speeds)], car_passes_schema())
    got = {r["band"]: r["passes"] for r in inline_table(spark, scratch_dir).collect()}
    assert got == {"stopped": 2, "slow": 0, "normal": 1, "fast": 0, "speeding": 2}


def test_large_keys_stay_apart_beside_a_null_key(spark):
    keys = [None, 2**53, 2**53 + 1, None]
    rows = spark.createDataFrame([(k, 1) for k in keys], "k long, v long").coalesce(1)
    total = Accumulator(create=lambda: 0, add=lambda a, row: a + row["v"], merge=lambda a, b: a + b, result=lambda a: (a,))
    got = {r["k"]: r["total"] for r in aggregate_with(rows, ["k"], ["v"], total, "total long").collect()}
    assert got == {None: 2, 2**53: 1, 2**53 + 1: 1}
