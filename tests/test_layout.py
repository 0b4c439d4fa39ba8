"""Every reference SQL file states the result of a job that exists."""

from seqrec.plans.reference_sql import reference_sql
from tests.compare import job


def test_reference_sql_names_jobs():
    names = reference_sql()
    assert names
    for name, text in names.items():
        assert callable(job(name)), name
        assert "SELECT" in text
