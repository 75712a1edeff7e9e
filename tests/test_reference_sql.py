"""Every job with reference SQL returns exactly the rows DuckDB computes."""

import pytest

from boxstar.plans import jobs
from boxstar.plans.sql import reference_queries
from tests.reference import compare, duckdb_over

REFERENCES = reference_queries()


@pytest.fixture(scope="module")
def con(data_root):
    return duckdb_over(f"{data_root}/sf0.01")


@pytest.mark.parametrize("name", sorted(REFERENCES))
def test_job_matches_reference_sql(spark, data_root, con, name):
    only_spark, only_sql = compare(getattr(jobs, name)(spark, f"{data_root}/sf0.01"), con,
                                   REFERENCES[name])
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
