"""Each query with a SQL statement returns the same rows as DuckDB running that statement."""

import pytest

from ledgerstack.plans import jobs
from ledgerstack.plans.duckdb_sql import all_queries
from tests.duckdb_check import diff, duckdb_rows

SQL = all_queries()


@pytest.fixture(scope="module")
def sources(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, sources, name):
    df = getattr(jobs, name)(spark, sources)
    cols, expected = duckdb_rows(sources, SQL[name])
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected) == ""
