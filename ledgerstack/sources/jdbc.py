"""Copying a whole table out of the core database over JDBC.

A large table is read in parallel slices on a numeric column (usually its id):
Spark splits ``[lower, upper]`` into ``num_partitions`` ranges, one query per
task. Connection settings come from the caller; nothing is hard-coded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def id_bounds(spark: SparkSession, url: str, table: str, column: str,
              properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest value of ``column``, pushed to the database as one query."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` whole; slice it on ``partition_column`` when given.

    Timestamps without a zone are read as ``timestamp_ntz`` so wall-clock times are
    kept as stored. Rows whose slice column is NULL are read by the first slice.
    """
    props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = id_bounds(spark, url, table, partition_column, props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )
