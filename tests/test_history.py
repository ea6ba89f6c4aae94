"""The history of a dimension equals what its snapshots say, month by month."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerstack.plans import history
from ledgerstack.sources.warehouse import Warehouse

DATES = [dt.date(2024, m, 1) for m in range(1, 6)]
SCHEMA = "AccountID long, Status string, Balance long"


def _snapshots(rnd):
    """Accounts that change, stay, leave and come back."""
    return {date: [(i, rnd.choice([None, "a", "a "]), rnd.choice([None, 0, 1])) for i in range(40) if rnd.random() < 0.8]
            for date in DATES}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_history_holds_every_snapshot(spark, scratch):
    wh = Warehouse(spark, scratch, new=True)
    snapshots = _snapshots(random.Random(2))
    for date, rows in snapshots.items():
        history.apply_snapshot(wh, "Accounts", spark.createDataFrame(rows, SCHEMA), "AccountID", date)
    found = history.read_history(wh, "Accounts")
    for date, rows in snapshots.items():
        valid = found.where((F.col("ValidFrom") <= F.lit(date)) & (F.col("ValidTo").isNull() | (F.col("ValidTo") > F.lit(date))))
        assert _rows(valid.select("AccountID", "Status", "Balance")) == sorted(rows, key=repr)
    # neighbouring versions of an account differ, or there is a gap between them
    versions = _rows(found.select("AccountID", "ValidFrom", "ValidTo", "Status", "Balance"))
    for a, b in zip(versions, versions[1:], strict=False):
        assert a[0] != b[0] or a[2] < b[1] or a[3:] != b[3:]


def test_latest_snapshot_may_come_again(spark, scratch):
    wh = Warehouse(spark, scratch, new=True)
    snapshots = _snapshots(random.Random(3))
    for date in DATES[:3]:
        history.apply_snapshot(wh, "Accounts", spark.createDataFrame(snapshots[date], SCHEMA), "AccountID", date)
    before = _rows(history.read_history(wh, "Accounts"))
    wrong, right = (spark.createDataFrame(snapshots[d], SCHEMA) for d in (DATES[4], DATES[2]))
    history.apply_snapshot(wh, "Accounts", right, "AccountID", DATES[2])
    assert _rows(history.read_history(wh, "Accounts")) == before
    history.apply_snapshot(wh, "Accounts", wrong, "AccountID", DATES[2])
    history.apply_snapshot(wh, "Accounts", right, "AccountID", DATES[2])
    assert _rows(history.read_history(wh, "Accounts")) == before
    with pytest.raises(history.SnapshotOrder):
        history.apply_snapshot(wh, "Accounts", right, "AccountID", DATES[0])
    assert _rows(history.read_history(Warehouse(spark, scratch), "Accounts")) == before


def test_merge_sends_no_rows(spark, scratch):
    wh = Warehouse(spark, scratch, new=True)
    rows = spark.range(1000).selectExpr("id AS AccountID", "'a' AS Status", "id AS Balance")
    history.apply_snapshot(wh, "Accounts", rows, "AccountID", DATES[0], buckets=4)
    snapshot = wh.open(wh.stage("snapshots", "Accounts", rows, key="AccountID", buckets=4))
    valid = wh.read(history.HISTORY, f"Accounts/{DATES[0]}").drop("ValidTo")
    merged = history.merge_versions(valid, snapshot, "AccountID", DATES[1])
    assert merged.count() == 1000
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
