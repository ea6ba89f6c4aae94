"""Profiles of source and landed tables: counts, NULLs, spellings and rule breaches.

Every profile is a DataFrame built from one aggregate or one grouping per table,
unioned across tables; offending cells are exploded before any shuffle so only
they travel. Nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.functions.text import fold, not_upper


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack DataFrames by column name."""
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, n (rows, repeats included)."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
        for name, df in tables.items()
    ])


def null_counts(df: DataFrame, table_name: str, columns: list[str] | None = None,
                keep_zero: bool = False) -> DataFrame:
    """NULLs per column from one aggregate: table_name, column_name, n."""
    columns = list(columns if columns is not None else df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n"))
                      for i, c in enumerate(columns)])
    out = counts.select(F.explode(cells).alias("c")).select(
        F.lit(table_name).alias("table_name"), F.col("c.column_name").alias("column_name"),
        F.col("c.n").cast("bigint").alias("n"))
    return out if keep_zero else out.where(F.col("n") > 0)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns of every table holding at least one NULL, with the NULL count."""
    return union_all([null_counts(df, name) for name, df in tables.items()])


def not_null_violations(tables: dict[str, DataFrame], rules: list[tuple[str, str]]) -> DataFrame:
    """NULL count of each declared NOT NULL column, zeros included."""
    by_table: dict[str, list[str]] = {}
    for t, c in rules:
        by_table.setdefault(t, []).append(c)
    return union_all([null_counts(tables[t], t, cols, keep_zero=True) for t, cols in by_table.items()])


def uppercase_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-NULL values not equal to their upper-case form: column_name, value, n."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in columns])
    return (
        df.select(F.explode(F.filter(cells, lambda s: not_upper(s["value"]))).alias("c"))
        .groupBy(F.col("c.column_name").alias("column_name"), F.col("c.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct child values absent from the parent, NULL always counting as absent.

    Child rows are counted per value first (map-side), then anti-joined to the
    parent's distinct keys; an equi-join never matches NULL, so NULL stays.
    """
    refs = child.groupBy(F.col(column).alias(column)).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return refs.join(keys, column, "left_anti")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values occurring k > 1 times, with n = k - 1 surplus rows."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("k"))
        .where(F.col("k") > 1)
        .select(key, (F.col("k") - 1).cast("bigint").alias("n"))
    )


def spelling_variants(columns: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Every stored spelling of loosely compared columns, its folded form and frequency.

    ``columns`` holds (table_label, column_name, frame); frames with the same label
    and column are counted together.
    """
    parts = [
        df.select(F.lit(label).alias("table_name"), F.lit(column).alias("column_name"),
                  F.col(column).alias("value"))
        for label, column, df in columns
    ]
    return (
        union_all(parts)
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("table_name", "column_name", "value", fold("value").alias("normalized"), "n")
    )
