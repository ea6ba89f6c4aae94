"""Laws that tie the reports to each other and to the star schema, on the sf0.001 sources."""

import pytest
from pyspark.sql import functions as F

from ledgerstack.functions.text import credit, debit, fold, matches_like
from ledgerstack.operators.cleanse import clean_table
from ledgerstack.plans import jobs, reports
from ledgerstack.schemas import TRANSACTION_CLEAN


@pytest.fixture(scope="module")
def g(spark, data_dir):
    return jobs.gold(spark, f"{data_dir}/sf0.001")


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_daily_report_over_all_dates_counts_every_dated_row(g):
    fact = g["FactTransaction"]
    out = reports.daily_transaction_report(fact, "1900-01-01", "2999-12-31")
    assert _total(out, "TotalTransactions") == fact.where("TransactionDate IS NOT NULL").count()
    dates = [r.Date for r in out.collect()]
    assert dates == sorted(dates)


def test_daily_breakdowns_add_up(g):
    fact = g["FactTransaction"]
    daily = {r.Date: r.TotalTransactions for r in
             reports.daily_transaction_report(fact, "1900-01-01", "2999-12-31").collect()}
    by_branch = reports.daily_totals_by_branch(fact).groupBy("Date").agg(
        F.sum("TotalTransactions").alias("n"))
    assert {r.Date: r.n for r in by_branch.collect()} == daily
    cd = reports.daily_credit_debit_totals(fact).select(
        "Date", (F.col("DepositCount") + F.col("DebitCount") + F.col("UntypedCount")).alias("n"))
    assert {r.Date: r.n for r in cd.collect()} == daily


def test_account_laws(g):
    acc, fact = g["DimAccount"], g["FactTransaction"]
    balances = reports.account_balances(acc, fact)
    assert balances.count() == acc.count()
    assert _total(balances, "TransactionCount") == fact.where("AccountID IS NOT NULL").count()
    without = reports.accounts_without_transactions(acc, fact).select("AccountID")
    used = fact.where("AccountID IS NOT NULL").select("AccountID").distinct()
    assert without.join(used, "AccountID").count() == 0
    assert without.count() + used.count() == acc.count()


def test_monthly_statement_chains_and_ends_at_current_balance(g):
    acc, fact = g["DimAccount"], g["FactTransaction"]
    st = reports.monthly_account_statement(acc, fact)
    nxt = st.alias("a").join(st.alias("b"), "AccountID").where("b.Month > a.Month").groupBy(
        "AccountID", "a.Month", "a.ClosingBalance").agg(F.min_by("b.OpeningBalance", "b.Month").alias("o"))
    assert nxt.where("NOT (ClosingBalance <=> o)").count() == 0
    undated = fact.where("TransactionDate IS NULL AND AccountID IS NOT NULL").select("AccountID").distinct()
    last = (reports.running_account_balance(acc, fact)
            .groupBy("AccountID").agg(F.max_by("BalanceAfter", F.struct("TransactionDate", "TransactionID")).alias("last"))
            .join(undated, "AccountID", "left_anti"))
    current = reports.account_balances(acc, fact).select("AccountID", "CurrentBalance")
    assert last.join(current, "AccountID").where("NOT (last <=> CurrentBalance)").count() == 0


def test_totals_over_dimensions(g):
    acc, cust, fact = g["DimAccount"], g["DimCustomer"], g["FactTransaction"]
    assert _total(reports.state_city_totals(fact, acc, cust), "Transactions") == fact.count()
    assert _total(reports.portfolio_by_account_type(acc), "Accounts") == acc.count()
    summary = reports.customer_summary(cust, acc, fact)
    assert summary.count() == cust.count()
    owned = fact.join(acc.where("CustomerID IS NOT NULL").select("AccountID"), "AccountID").count()
    assert _total(summary, "Transactions") == owned


def test_balance_report_equals_join_then_group(g):
    acc, cust, fact = g["DimAccount"], g["DimCustomer"], g["FactTransaction"]
    for name in ("", "a", "[m-z]e"):
        fast = reports.customer_balance_report(acc, cust, fact, name)
        detail = (acc.where(fold("Status") == "active")
                  .join(cust.where(matches_like("CustomerName", name)), "CustomerID")
                  .join(fact.select("AccountID", "Amount", "TransactionType"), "AccountID", "left")
                  .groupBy(fold("CustomerName"), fold("AccountType"), "Balance")
                  .agg(F.min("CustomerName").alias("CustomerName"), F.min("AccountType").alias("AccountType"),
                       (F.col("Balance").cast("bigint") + F.sum(credit("Amount", "TransactionType"))
                        - F.sum(debit("Amount", "TransactionType"))).alias("CurrentBalance"))
                  .select("CustomerName", "AccountType", F.col("Balance").alias("InitialBalance"),
                          "CurrentBalance"))
        assert sorted(map(repr, fast.collect())) == sorted(map(repr, detail.collect()))


def test_feed_order_and_partitioning_do_not_matter(spark, data_dir):
    feeds = jobs.landed_feeds(spark, f"{data_dir}/sf0.001")
    a = clean_table([feeds["excel"], feeds["csv"], feeds["db"]], TRANSACTION_CLEAN)
    b = clean_table([feeds["db"].repartition(7), feeds["csv"].repartition(3), feeds["excel"]],
                    TRANSACTION_CLEAN)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
