"""Physical plans: filters reach the scan, columns are pruned, and no Python runs per row."""

import pytest

from ledgerstack.operators.duplicates import duplicate_candidates
from ledgerstack.plans import copies, jobs, refresh
from ledgerstack.schemas import SILVER
from ledgerstack.sources.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
PAIRING_NODES = ("NestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_daily_report_range_reaches_the_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(jobs.daily_transaction_report(spark, small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(TransactionDate), GreaterThanOrEqual(TransactionDate,2024-01-18" in plan
    assert "LessThan(TransactionDate,2024-01-21" in plan
    assert "ReadSchema: struct<TransactionDate:timestamp_ntz,Amount:int>" in plan


@pytest.mark.parametrize("name", [
    "daily_transaction_report", "customer_balance_report", "account_balances",
    "running_account_balance", "monthly_account_statement", "state_city_totals",
    "feed_conflicts", "type_conformance_rejects", "null_profile", "approx_distinct_profile",
    "heavy_hitter_accounts", "silver_quality_report", "account_inactivity_gaps",
    "branch_customer_reach", "transaction_anomaly_scoring", "backdated_transactions",
    "customer_summary", "top_accounts_by_volume",
])
def test_no_python_evaluation_and_no_pairing_joins(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert not any(node in plan for node in PYTHON_NODES + PAIRING_NODES), plan


def test_landing_is_one_generated_stage(spark, small):
    df = jobs.landed(spark, small, "transaction_csv_raw")
    plan = _plan(df)
    assert "WholeStageCodegen" in plan or plan.lstrip().startswith("*(")
    assert "Exchange" not in plan


def test_names_are_never_sent_whole_to_every_task(spark, scratch):
    rows = [(i, f"ANA ROE {i}", "X", None) for i in range(50)]  # made-up customers
    spark.createDataFrame(rows, "CustomerID long, CustomerName string, CityName string, StateName string").write.parquet(f"{scratch}/c")
    assert "Broadcast" not in _plan(duplicate_candidates(spark.read.parquet(f"{scratch}/c")))


def test_larger_tables_take_more_tasks(spark, small, monkeypatch):
    monkeypatch.setattr(refresh, "ROWS_A_TASK", 500)
    wh = jobs.ensure_silver(spark, small)
    rows = refresh.build_silver(wh, "TransactionClean")
    fact = refresh.gold_candidates(wh)["FactTransaction"]
    for df in (rows, fact):
        assert df.rdd.getNumPartitions() > wh.current(SILVER, "TransactionClean").rows / 500


def test_new_values_of_a_copy_are_computed_once(spark, small, scratch, monkeypatch):
    staged = []
    stage = Warehouse.stage
    monkeypatch.setattr(Warehouse, "stage", lambda self, layer, name, df, **k: staged.append(df) or stage(self, layer, name, df, **k))
    gold = jobs.gold(spark, small)
    staged.clear()
    copies.pseudonymised_copy(gold, Warehouse(spark, f"{scratch}/copy", new=True), "made-up secret")
    assert len(staged) == 4 and all("rangepartitioning" not in _plan(df) for df in staged)


def test_stored_tables_are_compressed_well(spark, small):
    assert all(f.endswith(".zstd.parquet") for t in jobs.gold(spark, small).values() for f in t.inputFiles())
