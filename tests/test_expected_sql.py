"""Every job that has expected-result SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_dir
from velomart import jobs
from velomart.plans.expected_sql import oracle_sql

CASES = sorted(oracle_sql().items())


@pytest.fixture(scope="module")
def con_by_scale():
    cons = {}

    def get(scale):
        if scale not in cons:
            cons[scale] = duck(data_dir(scale))
        return cons[scale]

    return get


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, con_by_scale, scale, name, sql):
    df = getattr(jobs, name)(spark, data_dir(scale))
    assert_same_rows(rows_of_spark(df), rows_of_sql(con_by_scale(scale), sql))
