"""Reconciliation of the three transaction feeds (workbook, CSV, core database).

The landed feeds are stacked with a feed tag. Distinct rows are found by a
grouping over all six values (NULL equal to NULL, text compared exactly), with
map-side partial aggregation so exact repeats collapse before the shuffle; the
per-transaction view is a second, much smaller grouping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TXN_COLUMNS = ["transaction_id", "account_id", "transaction_date", "amount", "transaction_type",
               "branch_id"]
FEEDS = ("csv", "db", "excel")


def tag_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Stack landed feeds by column name with a ``feed`` column."""
    return reduce(DataFrame.unionByName,
                  [df.select(*TXN_COLUMNS, F.lit(name).alias("feed")) for name, df in feeds.items()])


def distinct_versions(tagged: DataFrame) -> DataFrame:
    """One row per distinct transaction row: its values, landed rows and a flag per feed.

    Plain counts and maxima only, so the grouping stays in generated code and
    combines map-side.
    """
    return tagged.groupBy(*TXN_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.max(F.col("feed") == F.lit(f)).alias(f"in_{f}") for f in FEEDS],
    )


def _feed_names() -> Column:
    """Sorted names of the feeds whose flag is set."""
    names = F.array(*[F.when(F.col(f"in_{f}"), F.lit(f)) for f in sorted(FEEDS)])
    return F.filter(names, lambda x: x.isNotNull())


def feed_conflicts(tagged: DataFrame) -> DataFrame:
    """Transaction ids with two or more distinct landed rows.

    versions: distinct rows; feeds: sorted feeds holding the id; differing_columns:
    sorted columns whose values are not all equal across versions (NULL differs
    from any value).
    """
    versions = distinct_versions(tagged)
    value_cols = [c for c in TXN_COLUMNS if c != "transaction_id"]
    per_id = versions.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("versions"),
        *[F.max(f"in_{f}").alias(f"in_{f}") for f in FEEDS],
        *[F.min(c).alias(f"_min_{c}") for c in value_cols],
        *[F.max(c).alias(f"_max_{c}") for c in value_cols],
        *[F.count(c).alias(f"_cnt_{c}") for c in value_cols],
    ).where(F.col("versions") > 1)

    def differs(c: str) -> Column:
        some_null = F.col(f"_cnt_{c}") < F.col("versions")
        some_value = F.col(f"_cnt_{c}") > 0
        return (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | (some_null & some_value)

    flags = F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(value_cols)])
    return per_id.select(
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        F.col("versions").cast("bigint").alias("versions"),
        _feed_names().alias("feeds"),
        F.filter(flags, lambda x: x.isNotNull()).alias("differing_columns"),
    )


def feed_overlap(tagged: DataFrame) -> DataFrame:
    """Transactions classed by the set of feeds holding them, with row counts per class."""
    versions = distinct_versions(tagged)
    per_id = versions.groupBy("transaction_id").agg(
        F.max("in_excel").alias("in_excel"),
        F.max("in_csv").alias("in_csv"),
        F.max("in_db").alias("in_db"),
        F.sum("rows").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_id.groupBy("in_excel", "in_csv", "in_db").agg(
        F.count(F.lit(1)).alias("ids"),
        F.sum("landed_rows").cast("bigint").alias("landed_rows"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
    )
