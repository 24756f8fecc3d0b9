"""Plan shape: scans read only the needed columns and filters reach the parquet reader."""

import re

import pytest

from eventflow.plans import traffic


def _read_schemas(df) -> list[str]:
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


def _explain(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("job, wanted", [
    (traffic.running_max_speed, {"pass_seq", "car_id", "speed"}),
    (traffic.speed_alert, {"car_id", "speed", "arrival_ts"}),
    (traffic.monitor_flow_window, {"monitor_id", "event_time", "speed"}),
    (traffic.late_pass_routing, {"pass_seq", "monitor_id", "event_time"}),
])
def test_scans_are_pruned(spark, small_dir, job, wanted):
    schemas = _read_schemas(job(spark, small_dir))
    assert schemas
    for schema in schemas:
        cols = set(re.findall(r"(\w+):", schema))
        assert cols <= wanted, schema


def test_speed_filters_are_pushed_down(spark, small_dir):
    text = _explain(traffic.city_speeding_counts(spark, small_dir))
    assert "GreaterThan(speed,120)" in text
