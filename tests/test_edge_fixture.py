"""The whole warehouse on a hand-made bank: layers, findings and both reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerstack.plans import refresh as rf
from ledgerstack.plans import reports
from ledgerstack.schemas import GOLD, SILVER
from ledgerstack.sources.catalog import SourceFolder
from ledgerstack.sources.warehouse import Warehouse
from tests.fixtures import edge_rows, write_sources


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("edge")
    src = write_sources(spark, str(root / "src"), edge_rows())
    wh = Warehouse(spark, str(root / "wh"))
    results = rf.daily_refresh(SourceFolder(spark, src), wh)
    return wh, results


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_silver_row_counts(warehouse):
    _, results = warehouse
    counts = {r.table_name: r.rows for r in results if r.layer == "silver"}
    assert counts == {"TransactionClean": 7, "AccountClean": 5, "CustomerClean": 4,
                      "BranchClean": 1, "CityClean": 2, "StateClean": 2}


def test_silver_findings(warehouse):
    wh, _ = warehouse
    f = wh.read("quality", "silver_findings")
    dups = _rows(f.where("check_name = 'duplicate_pk'").select("table_name", "value", "n"))
    assert dups == [("CustomerClean", "1", 1), ("StateClean", "1", 1)]
    nulls = _rows(f.where("check_name = 'nulls'").select("table_name", "column_name", "n"))
    assert nulls == [("CustomerClean", "Email", 1), ("TransactionClean", "AccountID", 1),
                     ("TransactionClean", "Amount", 1), ("TransactionClean", "TransactionType", 1)]


def test_dim_customer_lookups(warehouse):
    wh, _ = warehouse
    dim = wh.read(GOLD, "DimCustomer").select("CustomerID", "CityName", "StateName")
    assert _rows(dim) == [(1, "ALDER", "NORTH"), (2, "BIRCH", None), (3, None, None)]


def test_gold_findings_report_null_fact_account(warehouse):
    wh, _ = warehouse
    fk = wh.read("quality", "gold_findings").where("check_name = 'fk_issues'")
    assert _rows(fk.select("table_name", "column_name", "value", "n")) == [
        ("FactTransaction", "AccountID", None, 1)]


def test_daily_report(warehouse):
    wh, _ = warehouse
    fact = wh.read(GOLD, "FactTransaction")
    out = reports.daily_transaction_report(fact, "2024-03-01", "2024-03-02").collect()
    assert [tuple(r) for r in out] == [(dt.date(2024, 3, 1), 3, 355), (dt.date(2024, 3, 2), 2, 110)]
    out = reports.daily_transaction_report(fact, dt.date(2024, 3, 4), dt.date(2024, 3, 5)).collect()
    assert [tuple(r) for r in out] == [(dt.date(2024, 3, 4), 1, None)]
    assert reports.daily_transaction_report(fact, "2024-03-05", "2024-03-01").count() == 0
    assert reports.daily_transaction_report(fact, None, "2024-03-05").count() == 0


@pytest.mark.parametrize("name,expected", [
    ("", [("ANA ROE", "saving", 1000, 1250), ("BO DIAZ", "checking", 500, 500),
          ("DANA WU", "saving", 200, -130)]),
    ("ana", [("ANA ROE", "saving", 1000, 1250), ("DANA WU", "saving", 200, -130)]),
    ("d_az", [("BO DIAZ", "checking", 500, 500)]),
    ("[a-c]o", [("BO DIAZ", "checking", 500, 500)]),
    ("%", [("ANA ROE", "saving", 1000, 1250), ("BO DIAZ", "checking", 500, 500),
           ("DANA WU", "saving", 200, -130)]),
    (None, []),
])
def test_balance_report(warehouse, name, expected):
    wh, _ = warehouse
    out = reports.customer_balance_report(wh.read(GOLD, "DimAccount"), wh.read(GOLD, "DimCustomer"),
                                          wh.read(GOLD, "FactTransaction"), name)
    assert _rows(out) == expected


def test_balance_report_from_sql(spark, warehouse):
    from ledgerstack.plans.sql_functions import register_report_functions

    wh, _ = warehouse
    register_report_functions(spark, rf.read_layer(wh, GOLD, ["FactTransaction", "DimAccount",
                                                               "DimCustomer"]), prefix="edge_")
    pos = spark.sql("SELECT * FROM balance_per_customer(:n)", args={"n": "ana"})
    named = spark.sql("SELECT * FROM balance_per_customer(name => :n)", args={"n": "ana"})
    assert _rows(pos) == _rows(named) == [("ANA ROE", "saving", 1000, 1250),
                                           ("DANA WU", "saving", 200, -130)]
    days = spark.sql("SELECT * FROM daily_transactions(start_date => :a, end_date => :b) ORDER BY Date",
                     args={"a": dt.date(2024, 3, 1), "b": dt.date(2024, 3, 2)})
    assert [tuple(r) for r in days.collect()] == [(dt.date(2024, 3, 1), 3, 355),
                                                  (dt.date(2024, 3, 2), 2, 110)]


def test_refresh_is_idempotent(spark, warehouse):
    wh, _ = warehouse
    before = {t: _rows(wh.read(SILVER, t)) for t in ("TransactionClean", "CustomerClean")}
    before_fact = _rows(wh.read(GOLD, "FactTransaction"))
    rf.silver_refresh(wh)
    rf.gold_refresh(wh)
    assert {t: _rows(wh.read(SILVER, t)) for t in before} == before
    assert _rows(wh.read(GOLD, "FactTransaction")) == before_fact


def test_account_reports_agree(warehouse):
    wh, _ = warehouse
    acc, fact = wh.read(GOLD, "DimAccount"), wh.read(GOLD, "FactTransaction")
    balances = {r.AccountID: r.CurrentBalance for r in reports.account_balances(acc, fact).collect()}
    assert balances == {100: 1300, 101: 950, 102: 500, 103: -130, 104: 905}
    running = reports.running_account_balance(acc, fact)
    last = (running.groupBy("AccountID").agg(F.max_by("BalanceAfter", F.struct("TransactionDate",
                                                                              "TransactionID")))
            .collect())
    assert {r[0]: r[1] for r in last} == {100: 1300, 101: 950, 103: -130, 104: 905}
    without = reports.accounts_without_transactions(acc, fact).select("AccountID").collect()
    assert [r[0] for r in without] == [102]
