"""Loading sound transactions while bad ones are set aside."""

import datetime as dt

import pytest

from ledgerstack.plans import refresh as rf
from ledgerstack.schemas import GOLD
from ledgerstack.sources.catalog import SourceFolder
from ledgerstack.sources.warehouse import Warehouse
from tests.fixtures import edge_rows, write_sources

# made-up rows, each bad in its own way
BAD_CSV = [
    ("20", "1o0", "31-02-2024 00:00:00", "5", "Deposit", "1"),
    (None, "100", "01-03-2024 00:00:00", "5", "Deposit", "1"),
    ("21", "999", "01-03-2024 00:00:00", "5", "Deposit", "77"),
    ("22", "100", "01-03-2024 00:00:00", "5", "Deposit", "1"),
    ("22", "100", "01-03-2024 00:00:00", "5", "deposit", "1"),
    ("23", "100", "01-03-2024 00:00:00", "5", "Deposit", "1"),
]
BAD_EXCEL = [("22", "100", "2024-03-01 00:00:00", "5", "Deposit", "1"), ("23", "100", "2024-03-01 00:00:00", "x", "Deposit", "1")]
LONG_TYPE = "t" * 51


def _load(spark, folder, rows):
    source = SourceFolder(spark, write_sources(spark, f"{folder}/src", rows))
    wh = Warehouse(spark, f"{folder}/wh")
    rf.load_fact_with_quarantine(source, wh)
    return source, wh


def test_every_row_is_loaded_or_set_aside_with_all_reasons(spark, scratch):
    rows = edge_rows()
    sound = {r[0] for r in rows["src_txn"]} | {1, 2}
    rows["feed_csv_txn"] += BAD_CSV
    rows["feed_excel_txn"] += BAD_EXCEL
    rows["src_txn"] += [(24, 999, dt.datetime(2024, 3, 1, 0, 0, 0, 600_000), 5, LONG_TYPE, None)]
    _, wh = _load(spark, scratch, rows)
    fact = wh.read(GOLD, "FactTransaction").collect()
    # id 23: only its sound row lands, so nothing contradicts it
    assert sorted(r.TransactionID for r in fact) == sorted(sound | {23})
    aside = {(r.feed, r.transaction_id, r.amount, r.transaction_type): sorted(r.reasons)
             for r in wh.read(rf.QUALITY, "transaction_quarantine").collect()}
    conflict = ["transaction_id has conflicting rows"]
    assert aside == {
        ("csv", "20", "5", "Deposit"): ["account_id does not convert", "transaction_date does not convert"],
        ("csv", None, "5", "Deposit"): ["transaction_id is NULL"],
        ("csv", "21", "5", "Deposit"): ["account_id is unknown", "branch_id is unknown"],
        ("csv", "22", "5", "Deposit"): conflict, ("csv", "22", "5", "deposit"): conflict, ("excel", "22", "5", "Deposit"): conflict,
        ("excel", "23", "x", "Deposit"): ["amount does not convert"],
        ("db", "24", "5", LONG_TYPE): ["account_id is unknown", "transaction_type is longer than 50 characters"],
    }
    assert wh.read(rf.QUALITY, "transaction_quarantine").where("transaction_id = 24").first().transaction_date == "2024-03-01 00:00:00.6"


def test_equals_the_checked_build_on_sound_sources(spark, scratch):
    source, wh = _load(spark, scratch, edge_rows())
    loaded = sorted(map(tuple, wh.read(GOLD, "FactTransaction").collect()), key=repr)
    assert wh.read(rf.QUALITY, "transaction_quarantine").count() == 0
    rf.daily_refresh(source, wh)
    assert sorted(map(tuple, wh.read(GOLD, "FactTransaction").collect()), key=repr) == loaded


def test_failure_keeps_both_tables(spark, scratch, monkeypatch):
    source, wh = _load(spark, scratch, {**edge_rows(), "feed_csv_txn": BAD_CSV})
    tables = [(GOLD, "FactTransaction"), (rf.QUALITY, "transaction_quarantine")]
    before = [wh.read(*t).count() for t in tables]
    write_sources(spark, source.folder, {"feed_csv_txn": BAD_CSV * 2})
    real = wh.stage

    def fail(layer, name, *args, **kwargs):
        if name == "transaction_quarantine":
            raise OSError("disk full")
        return real(layer, name, *args, **kwargs)

    monkeypatch.setattr(wh, "stage", fail)
    with pytest.raises(rf.RefreshError):
        rf.load_fact_with_quarantine(source, wh)
    assert [Warehouse(spark, wh.root).read(*t).count() for t in tables] == before
