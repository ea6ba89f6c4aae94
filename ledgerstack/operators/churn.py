"""Which recently active customers will make no transaction next month.

Customers who behaved alike so far stay away about equally often. So the probability is the share of
earlier customers with the same recent activity who stayed away in the month after, over all past months
whose outcome was known by then. Everything is a count per kind of behaviour, and each month's counts
add to the next one's; a back-test over all months therefore costs one more grouping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstack.operators.activity import monthly_activity
from ledgerstack.operators.balances import months_of
from ledgerstack.session import stored

#: A customer counts as recently active for so many months.
RECENT_MONTHS = 6
#: Earlier customers of one kind at which their own share counts half against that of all customers.
PRIOR_CUSTOMERS = 20
#: Months of history before a month is part of the back-test.
LEAST_HISTORY = 12
_KIND = ["active_months", "quiet_months", "volume"]


def _customer_months(dim_account: DataFrame, fact: DataFrame) -> DataFrame:
    """Recently active customers in every ``Month``: what kind they are, and whether they were ``away`` after it."""
    offset = F.explode(F.sequence(F.lit(-1), F.lit(RECENT_MONTHS - 1)))
    seen = monthly_activity(dim_account, fact).select("CustomerID", "TransactionCount", offset.alias("ago"),
                                                      F.add_months("Month", F.col("ago")).alias("Month"))
    past = F.col("ago") >= 0
    volume = F.floor(F.log2(F.sum(F.when(past, F.col("TransactionCount")))))  # 1, 2 to 3, 4 to 7 ...
    return seen.groupBy("CustomerID", "Month").agg(
        F.count_if(past).alias("active_months"), F.min(F.when(past, F.col("ago"))).alias("quiet_months"),
        volume.alias("volume"), (F.count_if(~past) == 0).cast("int").alias("away")).where("active_months > 0")


def _known_shares(months: DataFrame) -> DataFrame:
    """For each kind and ``Month``, the probability of staying away as known at that month's end."""
    # a month's outcome is known one month later
    kinds = months.groupBy(*_KIND, "Month").agg(F.count(F.lit(1)).alias("n"), F.sum("away").alias("away"))
    earlier = Window.orderBy("Month").rowsBetween(Window.unboundedPreceding, -1)
    total = kinds.groupBy("Month").agg(F.sum("n").alias("n"), F.sum("away").alias("away")).select(
        "Month", ((F.coalesce(F.sum("away").over(earlier), F.lit(0)) + 1) / (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 2)).alias("share"))
    of_kind = Window.partitionBy(_KIND).orderBy("Month").rowsBetween(Window.unboundedPreceding, -1)
    known = kinds.select(*_KIND, "Month", *[F.coalesce(F.sum(c).over(of_kind), F.lit(0)).alias(c) for c in ("n", "away")])
    return known.join(total, "Month").select(
        *_KIND, "Month", ((F.col("away") + PRIOR_CUSTOMERS * F.col("share")) / (F.col("n") + PRIOR_CUSTOMERS)).alias("ChurnProbability"))


def churn_probabilities(dim_account: DataFrame, fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Each recently active customer's probability of no transaction in the month after ``as_of``'s.

    ``as_of`` defaults to the latest month; later transactions are ignored.
    """
    if as_of is not None:
        fact = fact.where(F.col("TransactionDate") < F.add_months(F.trunc(F.lit(as_of), "month"), 1).cast("timestamp_ntz"))
        month = F.trunc(F.lit(as_of), "month")
    else:
        month = F.element_at(months_of(fact), -1)
    months = stored(_customer_months(dim_account, fact).where(F.col("Month") <= month), "customer-months")
    return months.where(F.col("Month") == month).join(_known_shares(months), [*_KIND, "Month"]).select("CustomerID", "ChurnProbability")


def churn_back_test(dim_account: DataFrame, fact: DataFrame) -> DataFrame:
    """Mean log loss of the predictions made in every past month, against its share of all customers.

    One row per month with at least ``LEAST_HISTORY`` months before and one after: ``Customers``, ``LogLoss``
    and ``BaselineLogLoss``, that of giving every customer the share who really stayed away.
    """
    span = months_of(fact)
    months = stored(_customer_months(dim_account, fact), "customer-months")
    tested = months.join(_known_shares(months), [*_KIND, "Month"]).where(
        F.col("Month").between(F.add_months(F.element_at(span, 1), LEAST_HISTORY), F.add_months(F.element_at(span, -1), -1)))
    p, away = F.col("ChurnProbability"), F.col("away")
    share = F.avg("away")
    return tested.groupBy("Month").agg(
        F.count(F.lit(1)).alias("Customers"), F.avg(-F.log(F.when(away == 1, p).otherwise(1 - p))).alias("LogLoss"),
        F.when(share.between(1e-12, 1 - 1e-12), -share * F.log(share) - (1 - share) * F.log(1 - share)).otherwise(0.0).alias("BaselineLogLoss"))
