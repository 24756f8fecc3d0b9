"""Loads, lockouts and export names on small rows made up for the test."""

import os
from datetime import date, datetime, timezone

from eventflow.plans.exports import read_export_files
from eventflow.plans.reports import account_lockouts, load_arrival_day
from helpers import car_passes_schema, login_events_schema, write_table


def test_locks_follow_each_other(spark, scratch_dir):
    # Two failures around a success don't lock; the third within ten seconds does, and what follows is turned away.
    times = [("a", 0, "failed"), ("a", 1, "success"), ("a", 5_000, "failed"), ("a", 10_000, "failed"), ("a", 14_999, "failed"),
             ("a", 15_000, "success"), ("a", 16_000, "failed"), ("a", 914_998, "failed"), ("a", 914_999, "failed"),
             ("a", 915_000, "failed"), ("a", 915_000, "FAILED"), ("a", 915_001, "failed"), ("a", 915_001, "success"),
             ("b", 0, "failed"), ("b", 0, "failed"), ("b", 0, "failed"), ("c", 0, "failed"), ("c", 9_000, "failed")]
    rows = [{"event_seq": i, "user_name": u, "event_ms": t, "event_type": k} for i, (u, t, k) in enumerate(times)]
    write_table(scratch_dir, "login_events", rows, login_events_schema())
    assert sorted(tuple(r) for r in account_lockouts(spark, scratch_dir).collect()) == [
        ("a", 14_999, 2, 1), ("a", 915_001, 0, 1), ("b", 0, 0, 0)]


def test_repeated_loads_change_nothing(spark, scratch_dir):
    at = lambda day, hour: datetime(2024, 5, day, hour, tzinfo=timezone.utc)
    rows = [(1, "A", "2024-05-06 10:00:00", 130, at(6, 11)), (2, "A", "2024-05-06 10:00:00", 130, at(6, 12)),
            (3, "A", "2024-05-06 10:00:00", 130, at(7, 1)), (4, "B", "2024-05-06 23:00:00", None, at(7, 2)),
            (5, "00000000", "2024-05-07 01:00:00", 50, at(7, 2)), (6, "B", "2024-05-06 23:00:00", None, at(8, 2)),
            (7, "C", "2024-05-06 23:00:00", 10, at(8, 3)), (8, "C", "no time", 10, at(8, 3))]
    write_table(scratch_dir, "car_passes", [
        {"pass_seq": s, "monitor_id": "1", "car_id": c, "event_time": t, "speed": v, "city_id": "1", "arrival_ts": a}
        for s, c, t, v, a in rows], car_passes_schema())
    passes, root = spark.read.parquet(f"{scratch_dir}/car_passes.parquet"), os.path.join(scratch_dir, "out")
    for day in (6, 7, 8, 7, 8):
        load_arrival_day(passes, date(2024, 5, day), root)
    found = spark.read.parquet(f"{root}/revisions").orderBy("day", "load_day")
    assert [tuple(r) for r in found.select("day", "load_day", "revision", "passes", "vehicles", "speeding").collect()] == [
        (date(2024, 5, 6), date(2024, 5, 6), 1, 1, 1, 1), (date(2024, 5, 6), date(2024, 5, 7), 2, 2, 2, 1),
        (date(2024, 5, 6), date(2024, 5, 8), 3, 3, 3, 1), (date(2024, 5, 7), date(2024, 5, 7), 1, 1, 0, 0)]


def test_numeric_file_names_keep_their_zeros(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "file_name=0417"))
    with open(os.path.join(scratch_dir, "file_name=0417", "part.txt"), "w") as out:
        out.write("one\ntwo\n")
    found = read_export_files(spark, scratch_dir).orderBy("line_no").collect()
    assert [tuple(r) for r in found] == [("0417", 1, "one"), ("0417", 2, "two")]
