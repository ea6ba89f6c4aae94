"""Forecast of each branch's daily net cash flow from its weekdays and month ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstack.functions.text import signed_amount

FORECAST_DAYS = 30
#: Days of history at which a branch's own weekday or month-end effect counts half. Daily cash flows
#: vary much more than their seasons do, so effects seen on few days are mostly chance.
PRIOR_DAYS = 100
#: About four in five days lie within so many standard deviations.
SPREAD = 1.28


def _seasons(day: Column) -> Column:
    """A day's weekday, and how close it is to the month's end as far as that matters."""
    left = F.least(F.datediff(F.last_day(day), day), F.lit(3))
    return F.array(F.concat(F.lit("weekday "), F.weekday(day)), F.concat(F.lit("days left "), left))


def daily_net_flow(fact: DataFrame) -> DataFrame:
    """``BranchID``, ``Date`` and ``net``: deposits less all other typed amounts."""
    return fact.where("BranchID IS NOT NULL AND TransactionDate IS NOT NULL").groupBy(
        "BranchID", F.col("TransactionDate").cast("date").alias("Date")).agg(
        F.sum(signed_amount("Amount", "TransactionType")).alias("net"))


def cash_forecast(fact: DataFrame, days: int = FORECAST_DAYS, as_of: dt.date | None = None) -> DataFrame:
    """Expected net cash flow of every branch for each of the ``days`` after ``as_of``.

    ``as_of`` defaults to the fact's latest day; later transactions are ignored. A branch's flow is its
    daily average plus the effects of the weekday and of the month's last days, each drawn towards none
    the fewer days it was seen on. Days without transactions count as 0. ``Low`` and ``High`` hold about
    four in five days. All of it comes from sums per branch and day.
    """
    day = F.col("TransactionDate").cast("date")
    if as_of is not None:
        fact = fact.where(day <= F.lit(as_of))
    span = fact.agg(F.struct(F.min(day).alias("first"), F.max(day).alias("last"))).scalar()
    last = F.lit(as_of) if as_of is not None else span["last"]
    calendar = fact.sparkSession.range(1).select(F.explode(F.sequence(span["first"], last)).alias("day")) \
        .select(F.explode(_seasons(F.col("day"))).alias("season")).groupBy("season").agg(F.count(F.lit(1)).alias("days"))
    daily = daily_net_flow(fact)
    known = F.datediff(last, span["first"]) + 1
    level = daily.groupBy("BranchID").agg((F.sum("net") / known).alias("level"), (F.sum(F.col("net").cast("double") ** 2) / known).alias("square"))
    seasonal = daily.select("BranchID", "net", F.explode(_seasons(F.col("Date"))).alias("season")).groupBy("BranchID", "season").agg(F.sum("net").alias("net"))
    ahead = level.withColumn("Date", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days)))) \
        .withColumn("season", F.explode(_seasons(F.col("Date"))))
    effect = F.coalesce((F.coalesce("net", F.lit(0)) - F.col("level") * F.col("days")) / (F.col("days") + PRIOR_DAYS), F.lit(0.0))
    found = ahead.join(calendar, "season", "left").join(seasonal, ["BranchID", "season"], "left") \
        .groupBy("BranchID", "Date").agg((F.first("level") + F.sum(effect)).alias("NetCashFlow"),
                                         F.sqrt(F.greatest(F.first("square") - F.first("level") ** 2, F.lit(0.0))).alias("spread"))
    return found.select("BranchID", "Date", "NetCashFlow", (F.col("NetCashFlow") - SPREAD * F.col("spread")).alias("Low"),
                        (F.col("NetCashFlow") + SPREAD * F.col("spread")).alias("High"))


def forecast_errors(fact: DataFrame, as_of: dt.date, days: int = FORECAST_DAYS) -> DataFrame:
    """How far a forecast made on ``as_of`` was off, per branch, and what repeating the last week would have given.

    ``ForecastError`` and ``LastWeekError`` are mean absolute errors over the ``days`` after ``as_of``.
    """
    daily = daily_net_flow(fact)
    truth = daily.withColumnRenamed("net", "true_net")
    week = daily.select("BranchID", F.col("Date").alias("before"), F.col("net").alias("week_net"))
    same_day = F.date_sub("Date", 7 * F.ceil(F.datediff("Date", F.lit(as_of)) / 7).cast("int"))

    def error(guess: Column) -> Column:
        return F.avg(F.abs(guess - F.coalesce("true_net", F.lit(0))))

    return (
        cash_forecast(fact, days, as_of).withColumn("before", same_day)
        .join(truth, ["BranchID", "Date"], "left").join(week, ["BranchID", "before"], "left")
        .groupBy("BranchID").agg(error(F.col("NetCashFlow")).alias("ForecastError"),
                                 error(F.coalesce("week_net", F.lit(0))).alias("LastWeekError"))
    )
