"""Small hand-made inputs that pin boundaries of the jobs (ids and data made up here)."""

import datetime as dt
import os

from eventflow.plans import events, extensions, layout, tables, timed, traffic
from helpers import (
    car_passes_schema,
    login_events_schema,
    order_events_schema,
    text_lines_schema,
    timed_lines_schema,
    write_table,
)

T0 = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)


def _timed(base, lines, arrivals=None):
    rows = [{"line_seq": i + 1, "arrival_ts": arrivals[i] if arrivals else T0 + dt.timedelta(seconds=i),
             "line": line} for i, line in enumerate(lines)]
    write_table(base, "timed_lines", rows, timed_lines_schema())


def _text(base, lines, numbers=None):
    rows = [{"line_no": numbers[i] if numbers else i + 1, "line": line}
            for i, line in enumerate(lines)]
    write_table(base, "text_lines", rows, text_lines_schema())


def _passes(base, rows):
    full = []
    for i, r in enumerate(rows):
        full.append({"pass_seq": r.get("pass_seq", i + 1), "monitor_id": r.get("monitor_id", "0001"),
                     "car_id": r.get("car_id", "AAA"), "event_time": r.get("event_time"),
                     "speed": r.get("speed"), "city_id": r.get("city_id"),
                     "arrival_ts": r.get("arrival_ts", T0 + dt.timedelta(seconds=i))})
    write_table(base, "car_passes", full, car_passes_schema())


def test_allowed_lateness_refires_and_routes_too_late(spark, scratch_dir):
    labels = "ABCDEFGHIJ"
    times = [10000, 11000, 12000, 13000, 14000, 15000, 17000, 13000, 20000, 13000]
    _timed(scratch_dir, [f"{t} {lab}" for t, lab in zip(times, labels)])
    fired = timed.allowed_lateness_firings(spark, scratch_dir).collect()
    first = sorted((r["firing"], r["label"]) for r in fired if r["window_start_ms"] == 10000)
    assert first == [(1, "A"), (1, "B"), (1, "C"), (1, "D"), (1, "E"),
                     (2, "A"), (2, "B"), (2, "C"), (2, "D"), (2, "E"), (2, "H")]
    side = timed.late_row_side_output(spark, scratch_dir).collect()
    assert [(r["label"], r["window_start_ms"]) for r in side] == [("J", 10000)]


def test_punctuated_watermark_moves_only_on_markers(spark, scratch_dir):
    _timed(scratch_dir, ["1000 a", "20000 b", "2000 c", "3000 001", "4000 d"])
    got = {(r[0], r[2], r[3]) for r in
           timed.punctuated_watermark_word_window(spark, scratch_dir).collect()}
    assert got == {(0, "a", 1), (0, "c", 1), (0, "001", 1), (20000, "b", 1)}


def test_dead_letters_and_parsed_lines_cover_input_once(spark, scratch_dir):
    lines = ["x a", "", "1.7e12 b", "NaN", "   ", "12 w  v ", "5"]
    _timed(scratch_dir, lines)
    ok = {r["line_seq"]: (r["ts_ms"], r["words"]) for r in
          timed.parse_timed_lines(spark, scratch_dir).collect()}
    bad = {r["line_seq"] for r in timed.dead_letter_timed_lines(spark, scratch_dir).collect()}
    assert ok == {6: (12, ["w", "", "v"]), 7: (5, [])}
    assert bad == {1, 2, 3, 4, 5}


def test_session_gap_is_inclusive(spark, scratch_dir):
    arrivals = [T0, T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=21)]
    _timed(scratch_dir, ["1 a", "2 b", "3 c"], arrivals)
    start = int(T0.timestamp() * 1000)
    got = sorted((r[0], r[1] - start, r[2] - start) for r in
                 timed.session_all_lines(spark, scratch_dir).collect())
    assert got == [(1, 0, 20000), (2, 0, 20000), (3, 21000, 31000)]


def test_simple_maps_on_one_to_hundred(spark, scratch_dir):
    _text(scratch_dir, ["x"] * 100, numbers=list(range(1, 101)))
    assert tables.suffix_and_exclude(spark, scratch_dir).count() == 80
    routes = {r["route"]: r["c"] for r in tables.side_output_parity(spark, scratch_dir)
              .groupBy("route").count().withColumnRenamed("count", "c").collect()}
    assert routes == {"main": 50, "side": 50}


def test_partition_custom_reproduces_layout(spark, scratch_dir):
    _text(scratch_dir, ["x"] * 10, numbers=list(range(1, 11)))
    out = os.path.join(scratch_dir, "parts")
    got = {}
    for r in layout.partition_custom(spark, scratch_dir, out_path=out).collect():
        got.setdefault(r["partition"], set()).add(r["line_no"])
    assert got == {0: {4, 8}, 1: {1, 5, 9}, 2: {2, 6, 10}, 3: {3, 7}}
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 4


def test_split_shards_never_mix_files(spark, scratch_dir):
    import pyarrow as pa

    schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
    rows = [{"file_name": "a.csv", "line_no": n, "line": str(n)} for n in range(6, 11)]
    rows += [{"file_name": "b.csv", "line_no": n, "line": str(n)} for n in range(1, 6)]
    write_table(scratch_dir, "camera_log", rows, schema)
    got = {}
    for r in layout.split_shards(spark, scratch_dir).collect():
        got.setdefault(r["out_shard"], set()).add(r["line_no"])
    assert got == {0: {6, 8, 10}, 1: {7, 9}, 2: {1, 3, 5}, 3: {2, 4}}


def test_replicate_every_row_to_every_shard(spark, scratch_dir):
    import pyarrow as pa

    schema = pa.schema([("feed_offset", pa.int64()), ("feed_ts", pa.timestamp("us", tz="UTC")),
                        ("line", pa.string())])
    write_table(scratch_dir, "city_feed",
                [{"feed_offset": i, "feed_ts": T0, "line": f"{i:03d} X"} for i in range(1, 11)],
                schema)
    rows = layout.replicate_shards(spark, scratch_dir).collect()
    per_shard = {}
    for r in rows:
        per_shard.setdefault(r["shard"], []).append(r["feed_offset"])
    assert {k: sorted(v) for k, v in per_shard.items()} == {s: list(range(1, 11)) for s in range(4)}


def test_speed_state_jobs(spark, scratch_dir):
    speeds = [("AAA", 10), ("AAA", 100), ("AAA", 120), ("BBB", 10), ("BBB", 50), ("BBB", 100),
              ("CCC", 10), ("CCC", 40), ("CCC", 71), ("CCC", 0), ("CCC", 90), ("CCC", None)]
    _passes(scratch_dir, [{"car_id": c, "speed": s, "event_time": "2024-05-06 00:00:00"}
                          for c, s in speeds])
    jumps = {(r["car_id"], r["speed"]) for r in traffic.speed_jump(spark, scratch_dir).collect()
             if r["jump"]}
    assert jumps == {("AAA", 100), ("BBB", 50), ("BBB", 100), ("CCC", 71)}
    total = sorted((r["car_id"], r["pass_seq"], r["total_speed"]) for r in
                   traffic.running_speed_total(spark, scratch_dir).collect())
    assert [t for c, _, t in total if c == "AAA"] == [10, 110, 230]
    assert [t for c, _, t in total if c == "BBB"] == [10, 60, 160]
    highest = sorted((r["pass_seq"], r["max_speed"]) for r in
                     traffic.running_max_speed(spark, scratch_dir).collect()
                     if r["car_id"] == "CCC")
    assert [m for _, m in highest] == [10, 40, 71, 71, 90]


def test_speed_alert_merges_same_instant(spark, scratch_dir):
    at = [T0, T0 + dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=1)]
    _passes(scratch_dir, [{"speed": s, "arrival_ts": a} for s, a in zip([120, 121, 130], at)])
    got = [r["fire_ts"] for r in traffic.speed_alert(spark, scratch_dir).collect()]
    assert len(got) == 1
    assert got[0].replace(tzinfo=dt.timezone.utc) == T0 + dt.timedelta(seconds=3)


def test_trajectory_orders_by_event_time(spark, scratch_dir):
    _passes(scratch_dir, [
        {"monitor_id": "m2", "event_time": "2024-05-06 00:00:02"},
        {"monitor_id": "m1", "event_time": "2024-05-06 00:00:01"},
        {"monitor_id": "m9", "car_id": "00000000", "event_time": "2024-05-06 00:00:03"},
    ])
    updates = sorted((r["pass_seq"], r["path"]) for r in
                     traffic.car_trajectory_updates(spark, scratch_dir).collect())
    assert updates == [(1, ["m2"]), (2, ["m1", "m2"])]


def test_window_extremes_tie_breaks(spark, scratch_dir):
    cars = [("a", 50), ("b", 50), ("c", 90), ("d", 90)]
    _passes(scratch_dir, [{"car_id": c, "speed": s, "event_time": "2024-05-06 00:00:00"}
                          for c, s in cars])
    rows = traffic.window_speed_extremes(spark, scratch_dir).collect()
    assert len(rows) == 360
    assert {(r["slowest_car"], r["fastest_car"], r["passes"]) for r in rows} == {("a", "d", 4)}


def _city_files(base, versions):
    import pyarrow as pa

    schema = pa.schema([("loaded_ts", pa.timestamp("us", tz="UTC")), ("line_no", pa.int32()),
                        ("line", pa.string())])
    rows = [{"loaded_ts": ts, "line_no": i + 1, "line": line}
            for ts, lines in versions for i, line in enumerate(lines)]
    write_table(base, "city_files", rows, schema)


def test_refreshing_lookup_keeps_dropped_ids(spark, scratch_dir):
    _city_files(scratch_dir, [(T0, ["001 X", "002 Y"]), (T0 + dt.timedelta(hours=1), ["001 Z"])])
    later = T0 + dt.timedelta(hours=2)
    _passes(scratch_dir, [{"city_id": c, "arrival_ts": later} for c in ["001", "002", "003"]]
            + [{"city_id": "001", "arrival_ts": T0 - dt.timedelta(hours=1)}])
    got = sorted((r["pass_seq"], r["city"]) for r in
                 traffic.refreshing_city_lookup(spark, scratch_dir).collect())
    assert got == [(1, "Z"), (2, "Y"), (3, "not found city"), (4, "not found city")]


def test_static_lookup_uses_first_file_and_last_line(spark, scratch_dir):
    _city_files(scratch_dir, [(T0, ["001 X", "002 Two Words", "001 W\r", "003", ""]),
                              (T0 + dt.timedelta(hours=1), ["003 Q"])])
    _passes(scratch_dir, [{"city_id": c} for c in ["001", "002", "003", None, "01"]])
    got = sorted((r["pass_seq"], r["city"]) for r in
                 traffic.static_city_lookup(spark, scratch_dir).collect())
    assert got == [(1, "W"), (2, "Two"), (3, "not found city"), (4, "not found city"),
                   (5, "not found city")]


def test_upsert_topic_lookup_is_as_of(spark, scratch_dir):
    import pyarrow as pa

    schema = pa.schema([("feed_offset", pa.int64()), ("feed_ts", pa.timestamp("us", tz="UTC")),
                        ("line", pa.string())])
    write_table(scratch_dir, "city_feed", [
        {"feed_offset": 0, "feed_ts": T0 + dt.timedelta(seconds=1), "line": "001 X"},
        {"feed_offset": 1, "feed_ts": T0 + dt.timedelta(seconds=3), "line": "001 Y"},
        {"feed_offset": 2, "feed_ts": T0 + dt.timedelta(seconds=3), "line": " 001 Z"},
    ], schema)
    _passes(scratch_dir, [{"city_id": "001", "arrival_ts": T0 + dt.timedelta(seconds=s)}
                          for s in (0, 2, 4)])
    got = sorted((r["pass_seq"], r["city"]) for r in
                 traffic.broadcast_city_lookup(spark, scratch_dir).collect())
    assert got == [(1, "not found city"), (2, "X"), (3, "Y")]


def test_order_timeout_rules(spark, scratch_dir):
    evs = [(1, "create", 0), (2, "create", 0), (3, "create", 0), (1, "pay", 8999),
           (2, "pay", 9000), (4, "pay", 9500)]
    write_table(scratch_dir, "order_events",
                [{"event_seq": i + 1, "oid": o, "event_type": k, "event_ms": t}
                 for i, (o, k, t) in enumerate(evs)], order_events_schema())
    got = sorted((r["oid"], r["status"], r["pay_ms"]) for r in
                 events.order_timeout(spark, scratch_dir).collect())
    assert got == [(1, "paid_on_time", 8999), (2, "paid_late", 9000), (2, "timeout", None),
                   (3, "timeout", None)]


def test_failed_logins_overlap_and_ignore_successes(spark, scratch_dir):
    evs = [("u", 1000, "failed"), ("u", 2000, "failed"), ("u", 3000, "success"),
           ("u", 4000, "failed"), ("u", 5000, "failed"), ("v", 0, "failed"),
           ("v", 5000, "failed"), ("v", 10000, "failed"), ("w", 0, "FAILED")]
    write_table(scratch_dir, "login_events",
                [{"event_seq": i + 1, "user_name": u, "event_ms": t, "event_type": k}
                 for i, (u, t, k) in enumerate(evs)], login_events_schema())
    got = sorted((r["user_name"], r["first_ms"], r["second_ms"], r["third_ms"]) for r in
                 events.failed_login_detection(spark, scratch_dir).collect())
    assert got == [("u", 1000, 2000, 4000), ("u", 2000, 4000, 5000)]


def test_login_windows_drop_late_rows(spark, scratch_dir):
    evs = [("A", 1000, "success"), ("A", 2000, "failed"), ("A", 3000, "success"),
           ("A", 4000, "success"), ("A", 5000, "success"), ("A", 6000, "success"),
           ("A", 7000, "failed")]
    write_table(scratch_dir, "login_events",
                [{"event_seq": i + 1, "user_name": u, "event_ms": t, "event_type": k}
                 for i, (u, t, k) in enumerate(evs)], login_events_schema())
    ok = sorted((r["window_start_ms"], r["cnt"]) for r in
                events.login_success_window(spark, scratch_dir).collect())
    assert ok == [(0, 3), (5000, 2)]
    every = sorted((r["window_start_ms"], r["cnt"]) for r in
                   events.login_sql_window(spark, scratch_dir).collect())
    assert every == [(0, 4), (5000, 3)]


def test_iterate_until_even(spark, scratch_dir):
    _passes(scratch_dir, [{"speed": s} for s in range(1, 101)] + [{"speed": None}])
    rows = traffic.iterate_until_even(spark, scratch_dir).collect()
    assert len(rows) == 100 and sum(r["value"] for r in rows) == 5000
    assert all(r["value"] % 2 == 0 for r in rows)


def test_inline_bands_cover_every_pass(spark, scratch_dir):
    _passes(scratch_dir, [{"speed": s} for s in (0, 59, 60, 120, 121, None)])
    got = {r["band"]: r["passes"] for r in extensions.inline_table(spark, scratch_dir).collect()}
    assert got == {"stopped": 1, "slow": 1, "normal": 1, "fast": 1, "speeding": 1}
