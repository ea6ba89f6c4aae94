"""Balances over time and deposit holding times: money beyond a bigint's seconds, and how little is shuffled."""

import datetime as dt

import pytest

from ledgerstack.operators import holding
from ledgerstack.plans import jobs, refresh
from ledgerstack.session import SCAN_A_TASK, SCAN_SIZE, SHUFFLE_A_TASK, SHUFFLE_PARTS, SHUFFLE_SIZE
from tests.test_plans import _plan

FACT = "TransactionID long, AccountID long, TransactionDate timestamp_ntz, Amount int, TransactionType string"


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_busy_accounts_hold_more_than_a_bigint_of_money_times_seconds(spark):
    start, big = dt.datetime(2024, 1, 1), 2_000_000_000
    rows = [(i, 1, start, big, "Deposit") for i in range(5)] + [(10 + i, 1, start + dt.timedelta(days=2), big, "Payment") for i in range(5)]
    accounts = spark.createDataFrame([(1, 0)], "AccountID long, Balance int")
    found = holding.deposit_holding_times(accounts, spark.createDataFrame(rows, FACT)).collect()
    assert sorted((r.TransactionID, r.SpentAmount, r.AverageDaysHeld) for r in found) == [(i, big, 2.0) for i in range(5)]


def test_movements_are_prepared_once(spark, small):
    # the fact for single movements and for sums per hour, and the accounts
    assert _plan(jobs.deposit_holding_times(spark, small)).count("FileScan") == 3


def test_jobs_bound_what_a_task_reads_of_a_shuffle(spark, small):
    before = spark.conf.get(SHUFFLE_SIZE, None)
    try:
        spark.conf.unset(SHUFFLE_SIZE)
        jobs.gold(spark, small)
        assert spark.conf.get(SHUFFLE_SIZE) == SHUFFLE_A_TASK
        spark.conf.set(SHUFFLE_SIZE, "99m")
        jobs.gold(spark, small)
        assert spark.conf.get(SHUFFLE_SIZE) == "99m"
    finally:
        spark.conf.set(SHUFFLE_SIZE, before) if before else spark.conf.unset(SHUFFLE_SIZE)


def test_jobs_bound_what_a_task_reads_of_the_tables(spark, data_dir, monkeypatch):
    before = {c: spark.conf.get(c, None) for c in (SCAN_SIZE, SHUFFLE_PARTS)}
    monkeypatch.setattr(refresh, "ROWS_A_TASK", 100)
    try:
        for c in before:
            spark.conf.unset(c)
        rows = sum(r.rows_loaded for r in jobs.bronze_refresh(spark, f"{data_dir}/sf0.001").collect())
        assert spark.conf.get(SCAN_SIZE) == SCAN_A_TASK and int(spark.conf.get(SHUFFLE_PARTS)) == 1 + rows // 100
    finally:
        for c, value in before.items():
            spark.conf.set(c, value) if value else spark.conf.unset(c)
