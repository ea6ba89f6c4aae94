"""Bad inputs fail their layer and leave the previously published tables readable."""

import datetime as dt

import pytest

from ledgerstack.plans import refresh as rf
from ledgerstack.schemas import BRONZE, BRONZE_TABLES, GOLD
from ledgerstack.sources.catalog import SourceFolder
from ledgerstack.sources.warehouse import Warehouse
from tests.fixtures import edge_rows, write_sources


def _published(wh, layer, names):
    return {n: sorted(map(tuple, wh.read(layer, n).collect()), key=repr) for n in names}


def _refresh(spark, root, rows):
    src = write_sources(spark, f"{root}/src", rows)
    wh = Warehouse(spark, f"{root}/wh")
    rf.daily_refresh(SourceFolder(spark, src), wh)
    return src, wh


def _change(rows, table, new_rows=None, extend=None):
    out = {k: list(v) for k, v in rows.items()}
    if new_rows is not None:
        out[table] = new_rows
    if extend:
        out[table] = out[table] + extend
    return out


BRONZE_CASES = {
    "impossible CSV date": ("feed_csv_txn", [("2", "101", "31-02-2024 00:00:00", "50", "Payment", "1")]),
    "non-digit amount": ("feed_csv_txn", [("2", "101", "01-03-2024 12:00:00", "abc", "Payment", "1")]),
    "int overflow": ("feed_csv_txn", [("2", "101", "01-03-2024 12:00:00", "3000000000", "Payment", "1")]),
    "NULL transaction id": ("feed_excel_txn", [(None, "100", "2024-03-01 00:00:00", "300", "Deposit", "1")]),
    "city without state": ("src_city", [(10, "Alder", None)]),
    "over-long age": ("src_customer", [(1, "Ana Roe", "1 Elm St", 10, "1000", "female", None)]),
}


@pytest.mark.parametrize("case", sorted(BRONZE_CASES))
def test_bronze_rejects_and_keeps_old_table(spark, tmp_path, case):
    table, bad_rows = BRONZE_CASES[case]
    rows = edge_rows()
    src, wh = _refresh(spark, str(tmp_path), rows)
    bronze_names = [t.name for t in BRONZE_TABLES]
    before = _published(wh, BRONZE, bronze_names)
    # every source changes, so a table replaced in spite of the failure shows
    write_sources(spark, src, {**{name: data + data[:1] for name, data in rows.items()}, table: bad_rows})
    with pytest.raises(Exception):
        rf.bronze_refresh(SourceFolder(spark, src), wh)
    wh.forget()
    assert _published(wh, BRONZE, bronze_names) == before


def test_unknown_csv_column_fails(spark, tmp_path):
    from ledgerstack.operators.landing import LandingError, land_text_table
    from ledgerstack.schemas import TRANSACTION_CSV_RAW

    df = spark.createDataFrame([("1", "x")], "transaction_id string, surprise string")
    with pytest.raises(LandingError):
        land_text_table(df, TRANSACTION_CSV_RAW, "dd-MM-yyyy HH:mm:ss")


GOLD_CASES = {
    "conflicting copy of a transaction": ("src_txn", [(1, 100, dt.datetime(2024, 3, 1), 301, "Deposit", 1)]),
    "unknown account": ("src_txn", [(8, 999, dt.datetime(2024, 3, 1), 1, "Deposit", 1)]),
    "unknown branch": ("src_txn", [(8, 100, dt.datetime(2024, 3, 1), 1, "Deposit", 999)]),
    "unknown owner": ("src_account", [(105, 999, "saving", 1, dt.datetime(2024, 1, 1), "Active")]),
}


@pytest.mark.parametrize("case", sorted(GOLD_CASES))
def test_gold_rejects_and_keeps_all_four(spark, tmp_path, case):
    table, extra = GOLD_CASES[case]
    rows = edge_rows()
    src, wh = _refresh(spark, str(tmp_path), rows)
    gold_names = ["DimBranch", "DimCustomer", "DimAccount", "FactTransaction"]
    before = _published(wh, GOLD, gold_names)
    write_sources(spark, src, {table: rows[table] + extra})
    rf.bronze_refresh(SourceFolder(spark, src), wh)
    rf.silver_refresh(wh)
    with pytest.raises(Exception):
        rf.gold_refresh(wh)
    wh.forget()
    assert _published(wh, GOLD, gold_names) == before


def test_removing_parent_with_children_succeeds(spark, tmp_path):
    rows = edge_rows()
    src, wh = _refresh(spark, str(tmp_path), rows)
    write_sources(spark, src, {
        "src_account": [r for r in rows["src_account"] if r[0] != 104],
        "src_txn": [r for r in rows["src_txn"] if r[0] != 7],
    })
    out = {r.table_name: r.rows for r in rf.daily_refresh(SourceFolder(spark, src), wh)}
    assert out["DimAccount"] == 4 and out["FactTransaction"] == 6


def test_typed_value_out_of_range_fails(spark):
    from ledgerstack.operators.landing import land_typed_table
    from ledgerstack.schemas import ACCOUNT_DB_RAW

    df = spark.createDataFrame([(1, 3_000_000_000)], "account_id bigint, balance bigint")
    with pytest.raises(Exception):
        land_typed_table(df, ACCOUNT_DB_RAW).collect()
    ok = land_typed_table(spark.createDataFrame([(1, 5)], "account_id bigint, balance bigint"),
                          ACCOUNT_DB_RAW).collect()
    assert ok[0].balance == 5 and ok[0].status is None


def test_text_rejects_lists_every_bad_cell(spark):
    from ledgerstack.operators.landing import text_rejects
    from ledgerstack.schemas import TRANSACTION_CSV_RAW

    # made-up feed rows with one or more bad cells each
    rows = [
        ("1", "100", "01-03-2024 00:00:00", "300", "Deposit", "1"),
        ("2", "1o1", "31-02-2024 00:00:00", "50", "Payment", "1"),
        (None, "101", "01-03-2024 12:00:00", "3000000000", "Payment", None),
        ("4", None, "2024-03-01 00:00:00", "-5", "x" * 51 + "  ", "1"),
        ("5", "7", "01-03-2024 00:00:00", "5", "y" * 50 + "   ", "2"),
    ]
    rows.append(rows[1])
    df = spark.createDataFrame(rows, "transaction_id string, account_id string, transaction_date string, "
                                     "amount string, transaction_type string, branch_id string")
    got = sorted((tuple(r) for r in text_rejects(df, TRANSACTION_CSV_RAW, "dd-MM-yyyy HH:mm:ss", "csv",
                                                 "transaction_id").collect()), key=repr)
    expected = sorted([
        ("csv", "2", "account_id", "1o1"), ("csv", "2", "transaction_date", "31-02-2024 00:00:00"),
        ("csv", "2", "account_id", "1o1"), ("csv", "2", "transaction_date", "31-02-2024 00:00:00"),
        ("csv", None, "transaction_id", None), ("csv", None, "amount", "3000000000"),
        ("csv", "4", "transaction_date", "2024-03-01 00:00:00"), ("csv", "4", "amount", "-5"),
        ("csv", "4", "transaction_type", "x" * 51 + "  "),
    ], key=repr)
    assert got == expected


def test_length_violations_count_characters_without_trailing_spaces(spark):
    from ledgerstack.operators.landing import length_violations
    from ledgerstack.schemas import CUSTOMER_DB_RAW

    # made-up customers: an over-long name (with trailing spaces), an age of four digits,
    # a name of exactly fifty characters that only exceeds the limit with its trailing spaces
    long_name = "É" * 51
    rows = [(1, long_name + "   ", "1000", "f"), (2, long_name + "   ", "30", "m"),
            (3, "Z" * 50 + "     ", "1000", None), (4, None, None, None)]
    df = spark.createDataFrame(rows, "customer_id bigint, customer_name string, age string, gender string")
    got = sorted(tuple(r) for r in length_violations(df, CUSTOMER_DB_RAW, "src_customer").collect())
    assert got == [("src_customer", "age", "1000", 4, 2),
                   ("src_customer", "customer_name", long_name + "   ", 51, 2)]
