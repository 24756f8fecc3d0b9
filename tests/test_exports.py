"""Camera export files made up for the test: numbering, rejected lines and the table by day."""

import os

from eventflow.plans.exports import daily_city_report, load_exports, read_export_files

HEADER = "monitor_id,camera_id,car,action_date,action_time,road_id,speed,area_id"


def test_lines_are_numbered_across_splits(spark, scratch_dir):
    for name, count in (("a.csv", 500), ("b.csv", 3)):
        with open(os.path.join(scratch_dir, name), "w", newline="") as out:
            out.writelines(f"{name} {i}\r\n" for i in range(1, count + 1))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    try:
        lines = read_export_files(spark, scratch_dir)
        assert lines.select("line").rdd.getNumPartitions() > 1
        got = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(got) == 503
    assert all(r["line"] == f"{r['file_name']} {r['line_no']}\r" for r in got)


def test_bad_lines_are_set_apart(spark, scratch_dir):
    usable = "'0417','1','A-1','2024-05-06','2024-05-06 23:59:59','30', {} ,'024'"
    lines = [HEADER, usable.format("130"), usable.format("90") + "\r", "", "\r", usable.format("8O"),
             usable.format("1234567890"), "'0417','1','A-1'", usable.format("90").replace("-06 ", "-32 "),
             usable.format("50").replace("A-1", "00000000"), usable.format("50").replace("'024'", "'999'")]
    table = spark.createDataFrame([("x.csv", i + 1, x) for i, x in enumerate(lines)],
                                  "file_name string, line_no long, line string")
    passes, rejected = load_exports(table, os.path.join(scratch_dir, "out"))
    assert sorted(r["line_no"] for r in spark.read.parquet(rejected).collect()) == [6, 7, 8, 9]
    assert [d for d in os.listdir(passes) if d.startswith("day=")] == ["day=2024-05-06"]
    cities = spark.createDataFrame([("024", "Town")], "city_id string, city string")
    report = daily_city_report(spark.read.parquet(passes), cities).orderBy("city_id").collect()
    assert [tuple(r)[2:] for r in report] == [("Town", 3, 1, 1, 90.0), ("not found city", 1, 1, 0, 50.0)]
