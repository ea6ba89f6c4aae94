"""Tables with NULLs, repeated rows and conflicting keys: checks agree with DuckDB, gold refuses."""

import os

import pytest

from ledgerstack.operators.star import KeyViolation
from ledgerstack.plans import jobs
from ledgerstack.plans.duckdb_sql import all_queries
from tests.duckdb_check import diff, duckdb_rows

SQL = all_queries()
RUNS_ON_CONFLICTS = [
    "silver_quality_report", "clean_transactions", "clean_customers", "clean_cities",
    "ingest_csv_transactions", "ingest_excel_transactions", "ingest_db_transactions",
    "null_profile", "not_null_violations", "duplicate_key_report", "uppercase_violations",
    "orphan_key_report", "length_limit_violations", "spelling_variants_report",
    "feed_overlap_reconciliation", "feed_conflicts", "primary_key_violations", "foreign_key_violations",
    "stream_ingest_transactions", "stream_daily_totals", "stream_account_balances",
    "customer_household_groups", "fact_load_with_quarantine",
]


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.mark.parametrize("name", RUNS_ON_CONFLICTS)
def test_matches_sql_on_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    cols, expected = duckdb_rows(odd, SQL[name])
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected) == ""


def test_gold_refuses_conflicting_keys(spark, odd):
    with pytest.raises(KeyViolation):
        jobs.gold_refresh(spark, odd)
    conflicts = jobs.feed_conflicts(spark, odd)
    assert conflicts.count() > 0
    assert conflicts.where("versions < 2 OR size(differing_columns) = 0").count() == 0
