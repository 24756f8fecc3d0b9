"""Text files as input, and separate outputs for the routes of a job."""

import os
from collections import Counter

import pytest

from eventflow.operators.routing import write_routes
from eventflow.plans import tables, traffic
from eventflow.streaming.sinks import UpsertLog


@pytest.mark.parametrize(("job", "column"), [
    (tables.side_output_parity, "route"), (traffic.late_pass_routing, "status"),
    (traffic.traffic_topic_parse, "ok")])
def test_each_route_gets_its_own_folder(spark, small_dir, scratch_dir, job, column):
    rows = job(spark, small_dir)
    path = os.path.join(scratch_dir, "routes")
    write_routes(rows, path, column)
    found = {x.split("=")[1]: spark.read.parquet(os.path.join(path, x)).count()
             for x in os.listdir(path) if "=" in x}
    want = Counter(str(r[column]) for r in rows.select(column).collect())
    assert {k.lower(): n for k, n in found.items()} == {k.lower(): n for k, n in want.items()}
