"""Every job with reference SQL returns exactly what DuckDB computes from the same tables."""

import pytest

from seqrec.plans.reference_sql import reference_sql
from tests.compare import assert_same, job

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    assert_same(df, SQL[name], sf001)
