"""Small sources and the command line listing."""

from eventflow.cli import main
from eventflow.plans.catalog import JOBS
from eventflow.sources.topics import inclusive_range


def test_inclusive_range_keeps_both_ends(spark):
    got = sorted(r["n"] for r in inclusive_range(spark, 1, 10, partitions=3, name="n").collect())
    assert got == list(range(1, 11))


def test_cli_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS)


def test_score_csv_files_keep_bad_rows(spark, scratch_dir):
    import os

    from eventflow.plans.tables import read_score_csv

    path = os.path.join(scratch_dir, "scores.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("1,ann,80\n2,bob,n/a\n3,cy,46.5,60\n")
    got = sorted(tuple(r) for r in read_score_csv(spark, path).collect())
    assert got == [(1, "ann", 80.0), (2, "bob", None), (3, "cy", 46.5)]


def test_split_source_reads_part_files_and_resumes(spark, scratch_dir):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from eventflow.plans.extensions import SPLIT_SOURCE_NAME, custom_source

    folder = os.path.join(scratch_dir, "car_passes.parquet")
    os.makedirs(folder)

    def add(name, first, count):
        table = pa.table({"pass_seq": range(first, first + count), "monitor_id": ["m"] * count,
                          "car_id": [None] * count, "speed": pa.array([7] * count, pa.int32())})
        pq.write_table(table.cast(table.schema.set(2, pa.field("car_id", pa.string()))),
                       os.path.join(folder, name), row_group_size=10)

    add("part-5.parquet", 0, 30)
    add("part-7.parquet", 30, 15)
    add("_unfinished.parquet", 900, 5)
    got = custom_source(spark, scratch_dir)
    assert got.rdd.getNumPartitions() == 5
    assert sorted(tuple(r) for r in got.collect()) == [(i, "m", None, 7) for i in range(45)]

    out = os.path.join(scratch_dir, "out")

    def run():
        stream = (spark.readStream.format(SPLIT_SOURCE_NAME).option("path", folder)
                  .option("columns", "pass_seq,monitor_id,car_id,speed").load())
        query = (stream.writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch_dir, "state"))
                 .trigger(once=True).start(out))
        query.awaitTermination(120)
        return sorted(r["pass_seq"] for r in spark.read.parquet(out).collect())

    assert run() == list(range(45))
    add("part-1.parquet", 45, 12)
    assert run() == list(range(57))
    assert run() == list(range(57))


def test_split_source_without_rows(spark, scratch_dir):
    from eventflow.plans.extensions import custom_source
    from helpers import car_passes_schema, write_table

    write_table(scratch_dir, "car_passes", [], car_passes_schema())
    assert custom_source(spark, scratch_dir).count() == 0
