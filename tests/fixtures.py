"""A small bank, built in the tests, with the awkward rows the warehouse must handle.

All names, addresses and emails are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)

TXN_TEXT = ("transaction_id string, account_id string, transaction_date string, amount string, "
            "transaction_type string, branch_id string")
TXN_TYPED = ("transaction_id bigint, account_id bigint, transaction_date timestamp_ntz, amount int, "
             "transaction_type string, branch_id bigint")

SCHEMAS = {
    "src_state": "state_id bigint, state_name string",
    "src_city": "city_id bigint, city_name string, state_id bigint",
    "src_branch": "branch_id bigint, branch_name string, branch_location string",
    "src_customer": ("customer_id bigint, customer_name string, address string, city_id bigint, "
                     "age string, gender string, email string"),
    "src_account": ("account_id bigint, customer_id bigint, account_type string, balance int, "
                    "date_opened timestamp_ntz, status string"),
    "feed_excel_txn": TXN_TEXT,
    "feed_csv_txn": TXN_TEXT,
    "src_txn": TXN_TYPED,
}


def edge_rows() -> dict[str, list[tuple]]:
    return {
        "src_state": [(1, "north"), (1, "NORTH")],
        "src_city": [(10, "Alder", 1), (11, "Birch", 9)],
        "src_branch": [(1, "Main", "Alder"), (1, "Main", "Alder")],
        "src_customer": [
            (1, "Ana Roe", "1 Elm St", 10, "30", "female", "ana@example.com"),
            (1, "ANA ROE", "1 Elm St", 10, "30", "female", "ana@example.com"),
            (2, "Bo Diaz", "2 Oak St", 11, "41", "male", None),
            (3, "Dana Wu", "3 Fir St", 99, "27", "female", "dana@example.com"),
        ],
        "src_account": [
            (100, 1, "saving", 1000, T0, "Active"),
            (101, 1, "saving", 1000, T0, "active"),
            (102, 2, "checking", 500, T0, "Active "),
            (103, 3, "saving", 200, T0, "ACTIVE"),
            (104, 3, "checking", 900, T0, "closed"),
        ],
        "feed_excel_txn": [("1", "100", "2024-03-01 00:00:00", "300", "Deposit", "1")],
        "feed_csv_txn": [
            ("1", "100", "01-03-2024 00:00:00", "300", "Deposit", "1"),
            ("2", "101", "01-03-2024 12:00:00", "50", "Payment", "1"),
        ],
        "src_txn": [
            (3, 103, dt.datetime(2024, 3, 2, 23, 59, 59), 70, "deposit", 1),
            (4, 103, dt.datetime(2024, 3, 2, 8, 0, 0), 40, None, 1),
            (5, 103, dt.datetime(2024, 3, 3, 0, 0, 0), 400, "Transfer", 1),
            (6, None, dt.datetime(2024, 3, 4, 9, 0, 0), None, "Payment", 1),
            (7, 104, dt.datetime(2024, 3, 1, 10, 0, 0), 5, "Deposit", 1),
        ],
    }


def write_sources(spark: SparkSession, folder: str, rows: dict[str, list[tuple]],
                  schemas: dict[str, str] | None = None) -> str:
    """Write each table as ``<folder>/<name>.parquet``."""
    schemas = {**SCHEMAS, **(schemas or {})}
    for name, data in rows.items():
        spark.createDataFrame(data, schemas[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return folder
