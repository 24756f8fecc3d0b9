"""Every job with reference SQL returns exactly the SQL's rows (DuckDB over the same tables).

Runs over the odd tables (nulls, repeated rows, repeated keys) and the smallest
scale folder.
"""

import os

import pytest

from eventflow.plans.catalog import JOBS, REFERENCE_SQL
from helpers import assert_same_rows, duck

CHECKED = sorted(REFERENCE_SQL)

# Every row of these lies in 360 sliding windows; the larger odd tables would make
# the comparison slow, so they are checked on the smallest scale only.
SMALL_ONLY = {"window_speed_sorted", "window_speed_extremes"}


@pytest.fixture(scope="module")
def folders(data_root):
    dirs = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return {d: duck(d) for d in dirs}


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, folders, name):
    for base_dir, con in folders.items():
        if name in SMALL_ONLY and not base_dir.endswith("sf0.001"):
            continue
        result = JOBS[name](spark, base_dir)
        assert_same_rows(result, con, REFERENCE_SQL[name])
