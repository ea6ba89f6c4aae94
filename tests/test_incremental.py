"""Incremental loads give the tables of a full refresh and leave unchanged blocks in place."""

import datetime as dt

import pytest

from ledgerstack.plans import incremental
from ledgerstack.plans import refresh as rf
from ledgerstack.plans.incremental import incremental_refresh
from ledgerstack.schemas import GOLD, GOLD_TABLES, table
from ledgerstack.sources.catalog import SourceFolder
from ledgerstack.sources.warehouse import Warehouse
from tests.fixtures import T0, edge_rows, write_sources


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(rf, "KEYS_A_BLOCK", 3)


def _gold(wh):
    return {t.name: sorted(map(tuple, wh.read(GOLD, t.name).collect()), key=repr) for t in GOLD_TABLES}


def _counts(changes):
    return {c.table_name: (c.inserted, c.updated, c.deleted, c.unchanged) for c in changes}


def test_equals_full_refresh_after_each_load(spark, scratch):
    rows = edge_rows()
    wh, full = (Warehouse(spark, f"{scratch}/{name}", new=True) for name in ("wh", "full"))
    source = SourceFolder(spark, write_sources(spark, f"{scratch}/src", rows))
    assert _counts(incremental_refresh(source, wh))["FactTransaction"] == (7, 0, 0, 0)
    folders = wh.current(GOLD, "FactTransaction").folders
    assert sorted(folders) == ["0", "1", "2"]

    # id 7 gets another amount and moves its account's value to another column's place, 8 is new
    changed = [r for r in rows["src_txn"] if r[0] != 7] + [(7, None, dt.datetime(2024, 3, 1), 5, "Deposit", 1), (8, 100, None, 1, None, None)]
    write_sources(spark, source.folder, {"src_txn": changed, "src_account": rows["src_account"] + [(105, 3, "term", None, T0, None)]})
    assert _counts(incremental_refresh(source, wh)) == {
        "DimBranch": (0, 0, 0, 1), "DimCustomer": (0, 0, 0, 3), "DimAccount": (1, 0, 0, 5), "FactTransaction": (1, 1, 0, 6)}
    now = wh.current(GOLD, "FactTransaction")
    assert {b for b in now.folders if now.folders[b] == folders.get(b)} == {"0", "1"} and now.rows == 8
    rf.daily_refresh(source, full)
    assert _gold(wh) == _gold(full)
    assert all(c[:3] == (0, 0, 0) for c in _counts(incremental_refresh(source, wh)).values())

    # removals, over a table that a full refresh published whole
    write_sources(spark, source.folder, {"src_txn": []})
    assert _counts(incremental_refresh(source, full))["FactTransaction"] == (0, 0, 6, 2)
    assert _counts(incremental_refresh(source, wh))["FactTransaction"] == (0, 0, 6, 2)
    assert _gold(Warehouse(spark, wh.root)) == _gold(full)


def test_failed_check_publishes_nothing(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", new=True)
    rows = edge_rows()
    source = SourceFolder(spark, write_sources(spark, f"{scratch}/src", rows))
    incremental_refresh(source, wh)
    before = _gold(wh)
    write_sources(spark, source.folder, {"src_account": [r for r in rows["src_account"] if r[0] != 103] + [(106, 1, "term", 1, T0, None)]})
    with pytest.raises(Exception, match="AccountID -> DimAccount"):
        incremental_refresh(source, wh)
    assert _gold(wh) == _gold(Warehouse(spark, wh.root)) == before


def test_upsert_leaves_other_blocks_in_place(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", new=True)
    source = SourceFolder(spark, write_sources(spark, f"{scratch}/src", edge_rows()))
    incremental_refresh(source, wh)
    before, rows = wh.current(GOLD, "FactTransaction").folders, _gold(wh)["FactTransaction"]
    batch = wh.read(GOLD, "FactTransaction").where("TransactionID = 4").selectExpr(
        "TransactionID", "AccountID", "BranchID", "TransactionDate", "99 AS Amount", "TransactionType")
    for _ in range(2):
        rf.upsert_fact(wh, batch, rf.read_layer(wh, GOLD, ["DimAccount", "DimBranch"]))
        after = wh.current(GOLD, "FactTransaction").folders
        assert {b for b in after if after[b] == before[b]} == {"0", "2"}
        assert _gold(wh)["FactTransaction"] == sorted([r for r in rows if r[0] != 4] + [tuple(batch.first())], key=repr)


def test_upsert_computes_its_batch_once(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh", new=True)
    incremental_refresh(SourceFolder(spark, write_sources(spark, f"{scratch}/src", edge_rows())), wh)
    merge, files = rf.merge_fact_batch, []
    monkeypatch.setattr(rf, "merge_fact_batch", lambda existing, batch: files.extend(batch.inputFiles()) or merge(existing, batch))
    rf.upsert_fact(wh, wh.read(GOLD, "FactTransaction"), rf.read_layer(wh, GOLD, ["DimAccount", "DimBranch"]))
    assert files and not any(f"{scratch}/wh" in f for f in files)


def test_rows_are_compared_by_key_and_hash(spark):
    spec = table("DimBranch")
    before = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "x"), (4, "d", "x")], spec.schema)
    after = spark.createDataFrame([(1, None, "a"), (2, "b", "x"), (2, "b", "x"), (4, "d", "x"), (4, "d", "y"), (6, "e", None)], spec.schema)
    compared = incremental._compare(before, after, spec)
    assert sorted(map(tuple, compared.collect())) == [(0, 0, 1, 0, 1), (1, 0, 1, 1, 0), (2, 1, 0, 0, 0)]
