"""How long deposited money stays in an account, first in, first out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstack.functions.text import is_deposit

#: Payments of average size that one stretch of an account's money covers; a busy account has many stretches.
PAYMENTS_A_STRETCH = 1_000
_DAY = 86_400


def _in_and_out_before(dim_account: DataFrame, fact: DataFrame) -> DataFrame:
    """Every movement with the money that came in and went out before it.

    ``came`` and ``went`` count currency units from the account's opening balance on. ``weighted`` is the
    sum over earlier payments of their amount times their second. Sums run over hours first and
    then within each hour, so no task needs all rows of a busy account.
    """
    since = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    moves = fact.where("AccountID IS NOT NULL AND TransactionDate IS NOT NULL AND TransactionType IS NOT NULL AND Amount >= 1").select(
        "TransactionID", "AccountID", "Amount", F.timestamp_diff("SECOND", since, F.col("TransactionDate")).alias("at"),
        is_deposit("TransactionType").alias("deposit")).withColumn("hour", F.floor(F.col("at") / 3600))
    amount = F.col("Amount").cast("bigint")
    sums = {"came": F.when(F.col("deposit"), amount).otherwise(0), "went": F.when(F.col("deposit"), 0).otherwise(amount),
            "weighted": F.when(F.col("deposit"), 0).otherwise(amount * F.col("at")).cast("decimal(38,0)")}

    def before(column: str | Column, window) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    account = Window.partitionBy("AccountID")
    hours = moves.groupBy("AccountID", "hour").agg(*[F.sum(s).alias(f"hour_{n}") for n, s in sums.items()], F.count_if(~F.col("deposit")).alias("payments"))
    opening = dim_account.select("AccountID", F.coalesce(F.col("Balance").cast("bigint"), F.lit(0)).alias("balance"))
    owed = F.greatest(-F.col("balance"), F.lit(0))
    earlier = hours.join(opening, "AccountID").select(
        "AccountID", "hour", *[before(f"hour_{n}", account.orderBy("hour")).alias(f"earlier_{n}") for n in sums],
        F.greatest("balance", F.lit(0)).alias("saved"), owed.alias("owed"), (owed + F.sum("hour_went").over(account)).alias("spent"),
        F.sum("payments").over(account).alias("payments"))
    within = Window.partitionBy("AccountID", "hour").orderBy("at", "TransactionID")
    return moves.select("*", *[before(s, within).alias(n) for n, s in sums.items()]).join(earlier, ["AccountID", "hour"]).select(
        "TransactionID", "AccountID", "Amount", "at", "deposit",
        (F.col("came") + F.col("earlier_came") + F.col("saved")).alias("came"),
        (F.col("went") + F.col("earlier_went") + F.col("owed")).alias("went"),
        (F.col("weighted") + F.col("earlier_weighted")).cast("decimal(38,0)").alias("weighted"), "spent",
        F.greatest(F.ceil(F.col("spent") * PAYMENTS_A_STRETCH / F.greatest("payments", F.lit(1))), F.lit(1)).cast("bigint").alias("stretch"))


def deposit_holding_times(dim_account: DataFrame, fact: DataFrame) -> DataFrame:
    """For every deposit, how much of it was spent and how many days that stayed in the account on average.

    The first unit in pays for the first unit out; an opening balance comes before all transactions. Units
    that pay for something earlier, such as an overdraft, count as 0 days. Movements without account, date,
    type or amount, or of less than 1, are left out.

    A deposit's units pay for one stretch of the units that go out, so the times of those payments sum up
    to the difference of two running sums, one at each end of the stretch. Both are looked up among the
    payments around them, which takes one sort and no join of deposits with payments.
    """
    moves = _in_and_out_before(dim_account, fact)
    amount, came, went, spent, stretch = (F.col(c) for c in ("Amount", "came", "went", "spent", "stretch"))
    first, last = F.greatest("came", "went"), F.least(came + amount, spent)

    def place(unit: Column, part: Column, sign: Column) -> Column:
        return F.struct(unit.cast("bigint").alias("unit"), part.cast("bigint").alias("part"), sign.cast("int").alias("sign"))

    def end(unit: Column, sign: int) -> Column:
        return place(unit, F.call_function("div", unit - 1, stretch), F.lit(sign))

    # one pass gives every movement its places: the two ends of a deposit's stretch, one without weight for a
    # deposit that pays for nothing later, and every part that a payment reaches into
    parts = F.sequence(F.call_function("div", went, stretch), F.call_function("div", went + amount - 1, stretch))
    places = F.when(~F.col("deposit"), F.transform(parts, lambda p: place(went, p, F.lit(None)))) \
        .when(last > first, F.array(end(first, -1), end(last, 1))).otherwise(F.array(end(first, 0)))
    looked_up = moves.select(
        "TransactionID", "AccountID", "Amount", "at", F.greatest(last - came, F.lit(0)).cast("bigint").alias("SpentAmount"),
        F.when(~F.col("deposit"), F.struct("went", "at", "weighted")).alias("payment"), F.explode(places).alias("place")) \
        .select("*", "place.*").drop("place")
    # a payment follows the deposits that end where it starts
    order = Window.partitionBy("AccountID", "part").orderBy("unit", F.col("payment").isNotNull())
    paid = F.last("payment", ignorenulls=True).over(order)

    def times(units: Column, at: Column) -> Column:
        # a busy account's money times seconds is beyond a bigint
        return units.cast("decimal(19,0)") * at.cast("decimal(12,0)")

    total = F.coalesce(paid["weighted"] + times(F.col("unit") - paid["went"], paid["at"]), F.lit(0)) - times(F.col("unit"), F.col("at"))
    kept = ["TransactionID", "AccountID", "Amount", "SpentAmount"]
    seconds = looked_up.withColumn("total", total.cast("decimal(38,0)")).where("sign IS NOT NULL") \
        .groupBy(kept).agg(F.sum(F.col("sign") * F.col("total")).alias("seconds"))
    days = F.col("seconds").cast("double") / F.col("SpentAmount") / _DAY
    return seconds.select(*kept, F.when(F.col("SpentAmount") > 0, days).alias("AverageDaysHeld"))
