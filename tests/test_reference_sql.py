"""Every job with reference SQL returns the same rows as that SQL.

Run at sf0.01 and on the small table copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from reelrank.plans import reference_sql
from reelrank.plans.catalog import JOBS
from tests.oracle import assert_same_rows, duckdb_frame, spark_frame

NAMES = [n for n in reference_sql.names() if n in JOBS]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    actual = spark_frame(JOBS[name](spark, base))
    expected = duckdb_frame(base, reference_sql.load(name))
    assert_same_rows(actual, expected)
