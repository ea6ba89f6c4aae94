"""Where each bronze table comes from.

The bank delivers eight sources each day: a workbook and a CSV file of
transactions (text cells), and six extracts of the core database (typed).
``SourceFolder`` reads a folder holding one Parquet table per source, named
``<source>.parquet``; the file and database readers in this package produce the
same DataFrames from the original formats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Day-first timestamps of the CSV feed and year-first timestamps of the workbook.
CSV_DATE_FORMAT = "dd-MM-yyyy HH:mm:ss"
WORKBOOK_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class SourceSpec:
    bronze: str
    source: str
    text: bool
    date_format: str | None = None
    feed: str | None = None


SOURCES = (
    SourceSpec("transaction_excel_raw", "feed_excel_txn", True, WORKBOOK_DATE_FORMAT, "excel"),
    SourceSpec("transaction_csv_raw", "feed_csv_txn", True, CSV_DATE_FORMAT, "csv"),
    SourceSpec("transaction_db_raw", "src_txn", False, None, "db"),
    SourceSpec("account_db_raw", "src_account", False),
    SourceSpec("customer_db_raw", "src_customer", False),
    SourceSpec("branch_db_raw", "src_branch", False),
    SourceSpec("city_db_raw", "src_city", False),
    SourceSpec("state_db_raw", "src_state", False),
)

SOURCE_BY_BRONZE = {s.bronze: s for s in SOURCES}
SOURCE_BY_NAME = {s.source: s for s in SOURCES}
TRANSACTION_SOURCES = tuple(s for s in SOURCES if s.feed is not None)


class SourceFolder:
    """A folder with one Parquet table per source (``<folder>/<source>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, source: str) -> str:
        return f"{self.folder}/{source}.parquet"

    def read(self, source: str) -> DataFrame:
        return self.spark.read.parquet(self.path(source))
