"""Jobs over the table copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from seqrec.plans.reference_sql import reference_sql
from tests.compare import assert_same, job

SQL = reference_sql()


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_on_odd_tables(spark, odd, name):
    assert_same(job(name)(spark, odd), SQL[name], odd)
