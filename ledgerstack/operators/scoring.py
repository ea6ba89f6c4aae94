"""Behavioural analytics: customer segments and transaction anomaly scores.

Both start from per-account and per-customer aggregates of the star schema
(map-side combined, so hot accounts collapse early). Segments come from
distributed k-means in Spark ML over standardised, log-scaled features.
Anomaly scores compare each transaction with its own account's history through a
robust z-score of the log amount against the account's median and median
absolute deviation, both from mergeable quantile summaries.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstack.functions.text import credit, fold
from ledgerstack.session import stored

SEGMENT_FEATURES = [
    "accounts",
    "active_share",
    "log_opening_balance",
    "log_transactions",
    "log_gross_amount",
    "deposit_share",
    "days_since_last",
]
SEGMENTS = 4
SEED = 42

# Robust z-score above which a transaction is flagged, and the history an
# account needs before its transactions are scored.
ANOMALY_THRESHOLD = 3.5
# Smallest typical deviation assumed, on the log scale: about 5 %.
LEAST_SPREAD = 0.05
MIN_HISTORY = 5
QUANTILE_ACCURACY = 1_000


def customer_features(dim_customer: DataFrame, dim_account: DataFrame, fact: DataFrame) -> DataFrame:
    """Per customer: accounts, active share, log balances and activity, deposit share, recency."""
    per_account = fact.where(F.col("AccountID").isNotNull()).groupBy("AccountID").agg(
        F.count(F.lit(1)).alias("tx"),
        F.sum(F.col("Amount").cast("bigint")).alias("amount"),
        F.sum(credit("Amount", "TransactionType")).alias("deposits"),
        F.max("TransactionDate").alias("last"),
    )
    # the latest transaction time, as a scalar subquery
    as_of = fact.agg(F.max("TransactionDate")).scalar()
    per_customer = (
        dim_account.where(F.col("CustomerID").isNotNull())
        .join(per_account, "AccountID", "left")
        .groupBy("CustomerID")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.avg(F.when(fold("Status") == "active", 1.0).otherwise(0.0)).alias("active_share"),
            F.sum(F.greatest(F.col("Balance"), F.lit(0)).cast("double")).alias("opening"),
            F.sum(F.coalesce("tx", F.lit(0))).alias("transactions"),
            F.sum(F.coalesce("amount", F.lit(0))).alias("gross"),
            F.sum(F.coalesce("deposits", F.lit(0))).alias("deposits"),
            F.max("last").alias("last"),
        )
    )
    return (
        dim_customer.select("CustomerID")
        .join(per_customer, "CustomerID", "left")
        .select(
            "CustomerID",
            F.coalesce("accounts", F.lit(0)).cast("double").alias("accounts"),
            F.coalesce("active_share", F.lit(0.0)).alias("active_share"),
            F.log1p(F.coalesce("opening", F.lit(0.0))).alias("log_opening_balance"),
            F.log1p(F.coalesce("transactions", F.lit(0)).cast("double")).alias("log_transactions"),
            F.log1p(F.greatest(F.coalesce("gross", F.lit(0)), F.lit(0)).cast("double"))
            .alias("log_gross_amount"),
            F.coalesce(F.col("deposits") / F.nullif(F.col("gross"), F.lit(0)), F.lit(0.0))
            .cast("double").alias("deposit_share"),
            F.coalesce(F.datediff(as_of, F.col("last")), F.lit(3650)).cast("double")
            .alias("days_since_last"),
        )
    )


def segment_customers(features: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Assign each customer to one of ``k`` behavioural segments (k-means on scaled features)."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="Segment", k=k, seed=seed, maxIter=30),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(
        F.col("CustomerID").cast("bigint").alias("CustomerID"),
        F.col("Segment").cast("int").alias("Segment"),
        *[F.col(c) for c in SEGMENT_FEATURES],
    )


def score_transactions(fact: DataFrame, dim_account: DataFrame) -> DataFrame:
    """Robust z-score of each transaction's log amount within its account's history.

    score = |log1p(amount) - median| / (1.4826 * MAD). Accounts with fewer than
    ``MIN_HISTORY`` amounts, and transactions without an account, are held against
    all amounts; an account whose amounts are mostly equal takes the spread of all
    amounts, or ``LEAST_SPREAD`` where those are mostly equal too. Also reports the
    transaction's share of the account's opening balance.
    """
    amounts = fact.where(F.col("Amount").isNotNull()).select(
        "AccountID", F.log1p(F.col("Amount").cast("double")).alias("x"))
    middle = F.percentile_approx("x", 0.5, QUANTILE_ACCURACY)
    spread = F.percentile_approx(F.abs(F.col("x") - F.col("median")), 0.5, QUANTILE_ACCURACY)
    # stored, so that the joins can split an account with very many transactions
    medians = stored(amounts.where(F.col("AccountID").isNotNull()).groupBy("AccountID").agg(
        F.count(F.lit(1)).alias("history"), middle.alias("median")), "account-medians")
    spreads = amounts.join(medians, "AccountID").groupBy("AccountID").agg(spread.alias("mad"))
    stats = stored(medians.join(spreads, "AccountID"), "account-spreads")
    all_median = F.lit(amounts.agg(middle).first()[0])
    all_mad = F.lit(amounts.withColumn("median", all_median).agg(spread).first()[0] or LEAST_SPREAD)
    known = F.coalesce(F.col("history") >= MIN_HISTORY, F.lit(False))
    scale = F.lit(1.4826) * F.when(known & (F.col("mad") > 0), F.col("mad")).otherwise(all_mad)
    score = F.abs(F.log1p(F.col("Amount").cast("double")) - F.when(known, F.col("median")).otherwise(all_median)) / scale
    return (
        fact.join(stats, "AccountID", "left")
        .join(dim_account.select("AccountID", "Balance"), "AccountID", "left")
        .select(
            "TransactionID", "AccountID", "TransactionDate", "Amount", "TransactionType",
            F.coalesce("history", F.lit(0)).cast("bigint").alias("AccountHistory"),
            score.alias("AnomalyScore"),
            F.coalesce(score >= F.lit(ANOMALY_THRESHOLD), F.lit(False)).alias("IsAnomaly"),
            (F.col("Amount") / F.nullif(F.abs(F.col("Balance")), F.lit(0))).alias("BalanceShare"),
        )
    )


# Transactions whose id neighbours (ids arrive in ascending order) are this many
# days later are reported as back-dated; neighbours are this many ids each side.
BACKDATED_MIN_DAYS = 2
NEIGHBOURS = 10
ID_BLOCK = 100_000


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def backdated_transactions(fact: DataFrame, min_days: int = BACKDATED_MIN_DAYS,
                           neighbours: int = NEIGHBOURS, id_block: int = ID_BLOCK) -> DataFrame:
    """Transactions dated well before the transactions booked around them.

    Ids rise in arrival order, so a transaction's neighbours by id were booked at
    about the same time. The typical date of the ``neighbours`` ids on each side
    (their median, excluding the row itself) is compared with the row's own date;
    rows at least ``min_days`` earlier are listed with the gap in days. At either
    end of the table there are fewer neighbours on one side. The rows are windowed
    in blocks of ``id_block`` by their place in the id order, each with the
    neighbours just outside it, so the work spreads over many tasks.
    """
    dated = fact.where(F.col("TransactionDate").isNotNull()).select(
        "TransactionID", "AccountID", "TransactionDate", "Amount", "TransactionType",
        F.floor(F.col("TransactionID") / F.lit(id_block)).alias("_ids"),
        F.timestamp_diff("MICROSECOND", _epoch(), F.col("TransactionDate")).alias("_t"))
    counts = dated.groupBy("_ids").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_ids").rowsBetween(Window.unboundedPreceding, -1)  # one row per id range
    offsets = counts.select("_ids", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = dated.join(offsets, "_ids").withColumn("_rank", F.col("_before") + F.row_number().over(
        Window.partitionBy("_ids").orderBy("TransactionID")))

    def block(rank):
        return F.floor(rank / F.lit(id_block))

    # rows near a border also serve as neighbours in the block beyond it
    rank = F.col("_rank")
    placed = ranked.withColumn("_block", F.explode(F.array_distinct(F.array(
        block(rank - neighbours), block(rank), block(rank + neighbours)))))
    by_id = Window.partitionBy("_block").orderBy("_rank")
    before = by_id.rowsBetween(-neighbours, -1)
    after = by_id.rowsBetween(1, neighbours)
    around = F.concat(F.collect_list("_t").over(before), F.collect_list("_t").over(after))
    with_median = placed.withColumn("_around", around).where(
        (F.col("_block") == block(rank)) & (F.size("_around") > 0)).withColumn(
        "_sorted", F.array_sort("_around")).withColumn(
        "_median", F.element_at("_sorted", (F.floor(F.size("_sorted") / 2) + 1).cast("int")))
    gap = (F.col("_median") - F.col("_t")) / F.lit(86_400_000_000)
    return with_median.where(gap >= F.lit(min_days)).select(
        "TransactionID", "AccountID", "TransactionDate", "Amount", "TransactionType",
        F.timestamp_add("MICROSECOND", F.col("_median"), _epoch()).alias("NeighbourDate"),
        F.round(gap, 2).alias("DaysBack"))
