"""Structured Streaming over the core database's transactions as they arrive.

Rows are landed exactly as the batch landing does (times rounded to whole
seconds, NOT NULL and length rules raising inside the stream) and renamed to the
silver column names. Every job keeps its progress in a checkpoint folder, so a
restart after a stop resumes where the last committed micro-batch ended:

- ingest: exact repeats are dropped across the whole stream by Spark's stateful
  de-duplication, and rows go to a Parquet file sink, which commits each batch
  exactly once;
- daily totals and account balances: de-duplicated rows feed a stateful
  aggregation whose complete result replaces a snapshot table each batch, so
  replaying a batch cannot count twice;
- quality counters: a stateful global aggregate over raw rows;
- fact merge: each batch is checked and merged into a fact table by
  TransactionID in ``foreachBatch``; a row already present with identical values
  changes nothing, so a replayed batch is a no-op.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstack.functions.text import credit, debit
from ledgerstack.operators.landing import land_typed_table
from ledgerstack.operators.star import KeyViolation, foreign_key_orphans
from ledgerstack.schemas import FACT_TRANSACTION, TRANSACTION_CLEAN, TRANSACTION_DB_RAW
from ledgerstack.sources.warehouse import Warehouse

# The streamed fact is stored in blocks of TransactionID, so a batch's ids prune
# the fact to the blocks they fall in when the batch is checked and merged.
ID_BLOCK = 1_000_000
BLOCK_COLUMN = "IdBlock"

SOURCE_SCHEMA = ("transaction_id bigint, account_id bigint, transaction_date timestamp_ntz, "
                 "amount int, transaction_type string, branch_id bigint")


def read_transaction_stream(spark: SparkSession, folder: str, file_glob: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files in ``folder`` matching ``file_glob``, as they appear.

    ``folder`` may be a pattern, which may then match single files too.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landed_stream(raw: DataFrame) -> DataFrame:
    """Land raw rows and rename them to the silver transaction columns."""
    landed = land_typed_table(raw, TRANSACTION_DB_RAW)
    return landed.select([F.col(TRANSACTION_CLEAN.renamed_from[c]).alias(c)
                          for c in TRANSACTION_CLEAN.column_names])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest(raw: DataFrame, output_path: str, checkpoint: str) -> None:
    """Append every distinct landed row once to a Parquet table at ``output_path``."""
    q = (
        landed_stream(raw).dropDuplicates()
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output_path)
    )
    _run(q)


def _snapshot_sink(wh: Warehouse, layer: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        wh.publish(layer, name, batch, batch=batch_id)
    return write


def daily_totals(raw: DataFrame, wh: Warehouse, layer: str, name: str, checkpoint: str) -> None:
    """Per calendar day: distinct rows and gross amount, kept current as rows arrive."""
    agg = (
        landed_stream(raw).dropDuplicates()
        .where(F.col("TransactionDate").isNotNull())
        .groupBy(F.col("TransactionDate").cast("date").alias("Date"))
        .agg(F.count(F.lit(1)).alias("TotalTransactions"),
             F.sum(F.col("Amount").cast("bigint")).alias("TotalAmount"))
    )
    q = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_snapshot_sink(wh, layer, name)).trigger(availableNow=True).start())
    _run(q)


def account_balances(raw: DataFrame, wh: Warehouse, layer: str, name: str, checkpoint: str) -> None:
    """Per account: distinct rows, deposits, other typed amounts and net movement."""
    agg = (
        landed_stream(raw).dropDuplicates()
        .where(F.col("AccountID").isNotNull())
        .groupBy("AccountID")
        .agg(F.count(F.lit(1)).alias("TransactionCount"),
             F.sum(credit("Amount", "TransactionType")).alias("Credits"),
             F.sum(debit("Amount", "TransactionType")).alias("Debits"))
        .withColumn("Net", F.col("Credits") - F.col("Debits"))
    )
    q = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_snapshot_sink(wh, layer, name)).trigger(availableNow=True).start())
    _run(q)


def quality_counters(raw: DataFrame, wh: Warehouse, layer: str, name: str, checkpoint: str) -> None:
    """Raw row count and NULLs per column of the incoming stream, repeats included."""
    columns = raw.columns
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])

    def write(batch: DataFrame, batch_id: int) -> None:
        cells = F.array(
            F.struct(F.lit("rows").alias("metric"), F.lit(None).cast("string").alias("column_name"),
                     F.col("_rows").cast("bigint").alias("n")),
            *[F.struct(F.lit("nulls").alias("metric"), F.lit(c).alias("column_name"),
                       F.col(f"_n{i}").cast("bigint").alias("n")) for i, c in enumerate(columns)],
        )
        wh.publish(layer, name, batch.select(F.explode(cells).alias("m")).select("m.*"),
                   batch=batch_id)

    q = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(write).trigger(availableNow=True).start())
    _run(q)


def merge_batch_into_fact(batch: DataFrame, fact_path: str, dim_account: DataFrame,
                          dim_branch: DataFrame, spark: SparkSession) -> None:
    """Check a batch of fact rows and add the ones whose TransactionID is new.

    Fails when one TransactionID meets two different rows (inside the batch or
    against the fact) or when a non-NULL account or branch has no dimension row.
    """
    cols = FACT_TRANSACTION.column_names
    rows = batch.select(cols).distinct().persist()
    try:
        _merge_checked(rows, fact_path, dim_account, dim_branch, spark)
    finally:
        rows.unpersist()


def _batch_problems(rows: DataFrame, existing: DataFrame | None, dim_account: DataFrame,
                    dim_branch: DataFrame) -> DataFrame:
    """Every reason to reject a batch, as (problem, value) rows of one plan."""
    cols = FACT_TRANSACTION.column_names
    parts = [rows.groupBy("TransactionID").count().where(F.col("count") > 1).select(
        F.lit("TransactionID with conflicting rows in the batch").alias("problem"),
        F.col("TransactionID").cast("string").alias("value"))]
    if existing is not None:
        differs = None
        for c in cols[1:]:
            d = ~F.col(f"b.{c}").eqNullSafe(F.col(f"f.{c}"))
            differs = d if differs is None else differs | d
        parts.append(rows.alias("b").join(existing.alias("f"), "TransactionID").where(differs)
                     .select(F.lit("TransactionID conflicting with the fact").alias("problem"),
                             F.col("TransactionID").cast("string").alias("value")))
    for column, parent in (("AccountID", dim_account), ("BranchID", dim_branch)):
        parts.append(foreign_key_orphans(rows.select(column), column, parent.select(column), column)
                     .select(F.lit(f"{column} without a dimension row").alias("problem"),
                             F.col("value").cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _merge_checked(rows: DataFrame, fact_path: str, dim_account: DataFrame,
                   dim_branch: DataFrame, spark: SparkSession) -> None:
    try:
        stored = spark.read.parquet(fact_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    existing = None
    if stored is not None:
        # the batch's id blocks, one row each, prune the fact's partitions
        blocks = rows.where("TransactionID is not null").select(
            (F.col("TransactionID") / ID_BLOCK).cast("bigint").alias(BLOCK_COLUMN)).distinct()
        existing = stored.join(blocks, BLOCK_COLUMN, "left_semi").drop(BLOCK_COLUMN)
    problems = _batch_problems(rows, existing, dim_account, dim_branch).limit(5).collect()
    if problems:
        shown = "; ".join(f"{p['problem']}: {p['value']}" for p in problems)
        raise KeyViolation(f"batch rejected: {shown}")
    new = rows if existing is None else rows.join(existing.select("TransactionID"),
                                                  "TransactionID", "left_anti")
    new.withColumn(BLOCK_COLUMN, (F.col("TransactionID") / ID_BLOCK).cast("bigint")) \
        .repartition(BLOCK_COLUMN).write.mode("append").partitionBy(BLOCK_COLUMN).parquet(fact_path)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The streamed fact in fact columns."""
    return spark.read.parquet(fact_path).select(FACT_TRANSACTION.column_names)


def fact_merge(raw: DataFrame, fact_path: str, dim_account: DataFrame, dim_branch: DataFrame,
               checkpoint: str) -> None:
    """Upsert the stream into the fact table at ``fact_path``, batch by batch."""
    spark = raw.sparkSession
    landed = landed_stream(raw).select(FACT_TRANSACTION.column_names)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch_into_fact(batch, fact_path, dim_account, dim_branch, spark)

    q = (landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
         .trigger(availableNow=True).start())
    _run(q)
