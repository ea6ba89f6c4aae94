"""Reports over the gold star schema.

Each report is a function of gold DataFrames returning a DataFrame. Reports that
join transactions to accounts first sum the fact per account (a map-side
partial aggregation), so the join sees one row per account however skewed the
fact is, and the hot clearing account never lands whole in one task.

Coded text (transaction type, account status and type) is compared loosely:
case ignored, trailing spaces dropped (``functions.text.fold``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstack.functions.text import credit, debit, fold, is_deposit, matches_like, signed_amount
from ledgerstack.functions.timeutil import month_start

DateLike = str | dt.date | None


def _date_lit(d: DateLike) -> Column:
    return F.lit(d).cast("date") if d is not None else F.lit(None).cast("date")


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("TransactionDate").isNotNull())


def daily_transaction_report(fact: DataFrame, start_date: DateLike, end_date: DateLike) -> DataFrame:
    """Count and gross amount of transactions per calendar day in ``[start_date, end_date]``.

    Gross volume: every type counts, withdrawals included, and account status is
    ignored. A day whose amounts are all NULL totals NULL. Undated rows never
    appear; a NULL or reversed range gives no rows. Ordered by day.

    The day range is applied as a half-open timestamp range on the stored column,
    so it reaches the Parquet scan as a pushed filter.
    """
    lo = _date_lit(start_date)
    hi = F.date_add(_date_lit(end_date), 1)
    ts = F.col("TransactionDate")
    return (
        fact.where((ts >= lo.cast("timestamp_ntz")) & (ts < hi.cast("timestamp_ntz")))
        .groupBy(ts.cast("date").alias("Date"))
        .agg(F.count(F.lit(1)).alias("TotalTransactions"),
             F.sum(F.col("Amount").cast("bigint")).alias("TotalAmount"))
        .orderBy("Date")
    )


def account_movements(fact: DataFrame) -> DataFrame:
    """Per AccountID: fact rows, deposits (credits) and other typed amounts (debits)."""
    return fact.groupBy("AccountID").agg(
        F.count(F.lit(1)).alias("TransactionCount"),
        F.sum(credit("Amount", "TransactionType")).alias("Credits"),
        F.sum(debit("Amount", "TransactionType")).alias("Debits"),
    )


def customer_balance_report(dim_account: DataFrame, dim_customer: DataFrame, fact: DataFrame,
                            name: str | None) -> DataFrame:
    """Opening and current balance of active accounts of customers matching ``name``.

    ``name`` is a search pattern (see ``functions.text.like_to_regex``) passed
    as a value, never spliced into query text; NULL matches nothing and '' matches
    every named customer. Rows group by customer name, account type (both compared
    ignoring case and trailing spaces, shown as the smallest spelling) and opening
    balance. Note that this grouping is not by account: accounts of equal name,
    type and opening balance merge, even across customers, and their opening
    balance counts once. ``account_balances`` gives one row per account.
    """
    accounts = dim_account.where(fold("Status") == F.lit("active")).select(
        "AccountID", "CustomerID", "AccountType", "Balance")
    customers = dim_customer.where(matches_like("CustomerName", name)) \
        .select("CustomerID", "CustomerName")
    moves = account_movements(fact.where(F.col("AccountID").isNotNull()))
    joined = (
        accounts.join(customers, "CustomerID", "inner")
        .join(moves, "AccountID", "left")
    )
    return (
        joined.groupBy(fold("CustomerName").alias("_name"), fold("AccountType").alias("_type"),
                       F.col("Balance"))
        .agg(F.min("CustomerName").alias("CustomerName"), F.min("AccountType").alias("AccountType"),
             F.sum("Credits").alias("_cr"), F.sum("Debits").alias("_db"))
        .select(
            "CustomerName",
            "AccountType",
            F.col("Balance").cast("int").alias("InitialBalance"),
            (F.col("Balance").cast("bigint") + F.coalesce(F.col("_cr"), F.lit(0))
             - F.coalesce(F.col("_db"), F.lit(0))).cast("bigint").alias("CurrentBalance"),
        )
    )


def customer_name_search(dim_customer: DataFrame, name: str | None) -> DataFrame:
    """Customers whose name contains ``name`` as a case-insensitive warehouse pattern."""
    return dim_customer.where(matches_like("CustomerName", name)).select(
        "CustomerID", "CustomerName", "CityName", "StateName")


def account_balances(dim_account: DataFrame, fact: DataFrame) -> DataFrame:
    """Current balance of every account, one row per account, every status."""
    moves = account_movements(fact.where(F.col("AccountID").isNotNull()))
    zero = F.lit(0).cast("bigint")
    return dim_account.join(moves, "AccountID", "left").select(
        "AccountID",
        "CustomerID",
        "Status",
        F.col("Balance").alias("OpeningBalance"),
        F.coalesce("TransactionCount", zero).alias("TransactionCount"),
        F.coalesce("Credits", zero).alias("Credits"),
        F.coalesce("Debits", zero).alias("Debits"),
        (F.col("Balance").cast("bigint") + F.coalesce("Credits", zero)
         - F.coalesce("Debits", zero)).alias("CurrentBalance"),
    )


def daily_totals_by_branch(fact: DataFrame) -> DataFrame:
    """Rows and gross amount per calendar day and branch (NULL branch its own group)."""
    return (
        _dated(fact)
        .groupBy(F.col("TransactionDate").cast("date").alias("Date"), "BranchID")
        .agg(F.count(F.lit(1)).alias("TotalTransactions"),
             F.sum(F.col("Amount").cast("bigint")).alias("TotalAmount"))
    )


def daily_credit_debit_totals(fact: DataFrame) -> DataFrame:
    """Per day: deposits against all other types, untyped rows, and net flow."""
    t = F.col("TransactionType")
    deposit = F.coalesce(is_deposit(t), F.lit(False))
    other = t.isNotNull() & ~deposit
    return (
        _dated(fact)
        .groupBy(F.col("TransactionDate").cast("date").alias("Date"))
        .agg(
            F.count_if(deposit).alias("DepositCount"),
            F.sum(credit("Amount", t)).alias("DepositAmount"),
            F.count_if(other).alias("DebitCount"),
            F.sum(debit("Amount", t)).alias("DebitAmount"),
            F.count_if(t.isNull()).alias("UntypedCount"),
        )
        .withColumn("NetFlow", F.col("DepositAmount") - F.col("DebitAmount"))
    )


def monthly_account_statement(dim_account: DataFrame, fact: DataFrame) -> DataFrame:
    """Per account and month with dated activity: opening, credits, debits, closing.

    The fact is first summed per (account, month); the running balance is then a
    window over that small table, never over raw transactions.
    """
    monthly = (
        _dated(fact).where(F.col("AccountID").isNotNull())
        .groupBy("AccountID", month_start(F.col("TransactionDate")).alias("Month"))
        .agg(F.count(F.lit(1)).alias("TransactionCount"),
             F.sum(credit("Amount", "TransactionType")).alias("Credits"),
             F.sum(debit("Amount", "TransactionType")).alias("Debits"))
    )
    before = Window.partitionBy("AccountID").orderBy("Month").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum(F.col("Credits") - F.col("Debits")).over(before), F.lit(0))
    balances = dim_account.select("AccountID", F.col("Balance").cast("bigint").alias("_balance"))
    return (
        monthly.join(balances, "AccountID", "inner")
        .withColumn("OpeningBalance", F.col("_balance") + prior)
        .select("AccountID", "Month", "TransactionCount", "OpeningBalance", "Credits", "Debits",
                (F.col("OpeningBalance") + F.col("Credits") - F.col("Debits")).alias("ClosingBalance"))
    )


def running_account_balance(dim_account: DataFrame, fact: DataFrame) -> DataFrame:
    """Balance after each dated transaction of an account, in (time, id) order.

    A running sum over one account would put all of a hot account's rows into one
    task. Instead the prefix sum is split by calendar day: per (account, day) totals
    give each day's starting offset through a window over the small per-day table,
    and the running sum inside a day is a window partitioned by (account, day).
    """
    rows = (
        _dated(fact).where(F.col("AccountID").isNotNull())
        .select("TransactionID", "AccountID", "TransactionDate", "Amount", "TransactionType",
                F.col("TransactionDate").cast("date").alias("_day"),
                signed_amount("Amount", "TransactionType").alias("_move"))
    )
    per_day = rows.groupBy("AccountID", "_day").agg(F.sum("_move").alias("_day_total"))
    earlier_days = Window.partitionBy("AccountID").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (
        per_day.withColumn("_offset", F.coalesce(F.sum("_day_total").over(earlier_days), F.lit(0)))
        .join(dim_account.select("AccountID", F.col("Balance").cast("bigint").alias("_balance")),
              "AccountID", "inner")
        .select("AccountID", "_day", (F.col("_balance") + F.col("_offset")).alias("_start"))
    )
    within_day = Window.partitionBy("AccountID", "_day").orderBy(
        "TransactionDate", "TransactionID").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_run", F.sum("_move").over(within_day))
        .join(offsets, ["AccountID", "_day"], "inner")
        .select("TransactionID", "AccountID", "TransactionDate", "Amount", "TransactionType",
                (F.col("_start") + F.col("_run")).alias("BalanceAfter"))
    )


def accounts_without_transactions(dim_account: DataFrame, fact: DataFrame) -> DataFrame:
    """DimAccount rows whose AccountID appears in no fact row."""
    used = fact.where(F.col("AccountID").isNotNull()).select("AccountID").distinct()
    return dim_account.join(used, "AccountID", "left_anti")


def top_accounts_by_volume(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the largest gross amount, ranked (ties by AccountID).

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k merged once, so
    only k rows per partition travel.
    """
    if k < 1:
        raise ValueError("k must be positive")
    totals = (
        fact.where(F.col("AccountID").isNotNull())
        .groupBy("AccountID")
        .agg(F.count(F.lit(1)).alias("TotalTransactions"),
             F.coalesce(F.sum(F.col("Amount").cast("bigint")), F.lit(0).cast("bigint"))
             .alias("TotalAmount"))
    )
    top = totals.orderBy(F.col("TotalAmount").desc(), F.col("AccountID").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("TotalAmount").desc(), F.col("AccountID").asc()))
    return top.select(rank.cast("int").alias("Rank"), "AccountID", "TotalTransactions",
                      "TotalAmount")


def customer_summary(dim_customer: DataFrame, dim_account: DataFrame, fact: DataFrame) -> DataFrame:
    """One line per customer: accounts, active accounts, balances and activity."""
    per_account = fact.where(F.col("AccountID").isNotNull()).groupBy("AccountID").agg(
        F.count(F.lit(1)).alias("_tx"),
        F.sum(F.col("Amount").cast("bigint")).alias("_amount"),
        F.max("TransactionDate").alias("_last"),
    )
    per_customer = (
        dim_account.where(F.col("CustomerID").isNotNull())
        .join(per_account, "AccountID", "left")
        .groupBy("CustomerID")
        .agg(
            F.count(F.lit(1)).alias("Accounts"),
            F.count_if(F.coalesce(fold("Status") == F.lit("active"), F.lit(False)))
            .alias("ActiveAccounts"),
            F.sum(F.col("Balance").cast("bigint")).alias("OpeningBalanceTotal"),
            F.sum("_tx").alias("Transactions"),
            F.sum("_amount").alias("GrossAmount"),
            F.max("_last").alias("LastTransactionDate"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return dim_customer.select("CustomerID", "CustomerName").join(
        per_customer, "CustomerID", "left").select(
        "CustomerID",
        "CustomerName",
        F.coalesce("Accounts", zero).alias("Accounts"),
        F.coalesce("ActiveAccounts", zero).alias("ActiveAccounts"),
        F.coalesce("OpeningBalanceTotal", zero).alias("OpeningBalanceTotal"),
        F.coalesce("Transactions", zero).alias("Transactions"),
        F.coalesce("GrossAmount", zero).alias("GrossAmount"),
        "LastTransactionDate",
    )


def state_city_totals(fact: DataFrame, dim_account: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Transaction volume by the account holder's state and city (NULL names a group)."""
    per_account = fact.groupBy("AccountID").agg(
        F.count(F.lit(1)).alias("_tx"), F.sum(F.col("Amount").cast("bigint")).alias("_amount"))
    return (
        per_account.join(dim_account.select("AccountID", "CustomerID"), "AccountID", "left")
        .join(dim_customer.select("CustomerID", "StateName", "CityName"), "CustomerID", "left")
        .groupBy("StateName", "CityName")
        .agg(F.count_distinct("CustomerID").alias("Customers"),
             F.sum("_tx").alias("Transactions"),
             F.sum("_amount").alias("TotalAmount"))
    )


def branch_monthly_ranking(fact: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Branches ranked by gross amount within each month (ties share a rank)."""
    monthly = (
        _dated(fact).where(F.col("BranchID").isNotNull())
        .groupBy(month_start(F.col("TransactionDate")).alias("Month"), "BranchID")
        .agg(F.count(F.lit(1)).alias("TotalTransactions"),
             F.coalesce(F.sum(F.col("Amount").cast("bigint")), F.lit(0).cast("bigint"))
             .alias("TotalAmount"))
    )
    by_month = Window.partitionBy("Month").orderBy(F.col("TotalAmount").desc())
    return (
        monthly.join(dim_branch.select("BranchID", "BranchName"), "BranchID", "left")
        .select("Month", "BranchID", "BranchName", "TotalTransactions", "TotalAmount",
                F.rank().over(by_month).cast("int").alias("Rank"))
    )


def monthly_type_summary(fact: DataFrame) -> DataFrame:
    """Monthly rows, amount and distinct accounts per folded transaction type."""
    return (
        _dated(fact)
        .groupBy(month_start(F.col("TransactionDate")).alias("Month"),
                 fold("TransactionType").alias("TransactionType"))
        .agg(F.count(F.lit(1)).alias("TotalTransactions"),
             F.sum(F.col("Amount").cast("bigint")).alias("TotalAmount"),
             F.count_distinct("AccountID").alias("DistinctAccounts"))
    )


def portfolio_by_account_type(dim_account: DataFrame) -> DataFrame:
    """The account book by folded account type and status."""
    return dim_account.groupBy(fold("AccountType").alias("AccountType"),
                               fold("Status").alias("Status")).agg(
        F.count(F.lit(1)).alias("Accounts"),
        F.count_distinct("CustomerID").alias("Customers"),
        F.sum(F.col("Balance").cast("bigint")).alias("OpeningBalanceTotal"),
        F.min("DateOpened").alias("FirstOpened"),
        F.max("DateOpened").alias("LastOpened"),
    )


INACTIVE_STATUSES = ("dormant", "closed")


def dormant_account_activity(dim_account: DataFrame, fact: DataFrame) -> DataFrame:
    """Activity booked on accounts whose status is dormant or closed (compared loosely).

    One row per such account with at least one fact row: its status and opening
    date, the number of transactions, their gross amount, and the first and last
    transaction times. The fact is summed per account before the join.
    """
    per_account = fact.where(F.col("AccountID").isNotNull()).groupBy("AccountID").agg(
        F.count(F.lit(1)).alias("Transactions"),
        F.sum(F.col("Amount").cast("bigint")).alias("GrossAmount"),
        F.min("TransactionDate").alias("FirstTransactionDate"),
        F.max("TransactionDate").alias("LastTransactionDate"),
    )
    inactive = dim_account.where(fold("Status").isin(*INACTIVE_STATUSES)).select(
        "AccountID", "CustomerID", "Status", "DateOpened")
    return inactive.join(per_account, "AccountID", "inner").select(
        "AccountID", "CustomerID", "Status", "DateOpened", "Transactions", "GrossAmount",
        "FirstTransactionDate", "LastTransactionDate")


def account_inactivity_gaps(fact: DataFrame) -> DataFrame:
    """Per account: active days, first and last, the longest quiet spell and days since last.

    An account's dated transactions are first reduced to its distinct active days
    (a grouping combined map-side), so the window that measures gaps between
    consecutive active days holds at most one row per calendar day, however busy
    the account. DaysSinceLast counts from the latest date in the whole fact.
    """
    days = (
        _dated(fact).where(F.col("AccountID").isNotNull())
        .select("AccountID", F.col("TransactionDate").cast("date").alias("Day"))
        .distinct()
    )
    previous = Window.partitionBy("AccountID").orderBy("Day")
    gaps = days.withColumn("_gap", F.datediff("Day", F.lag("Day").over(previous)))
    per_account = gaps.groupBy("AccountID").agg(
        F.count(F.lit(1)).alias("ActiveDays"),
        F.min("Day").alias("FirstActiveDay"),
        F.max("Day").alias("LastActiveDay"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("LongestGapDays"),
    )
    # the latest date in the fact, as a scalar subquery
    as_of = fact.agg(F.max("TransactionDate").cast("date")).scalar()
    return per_account.select(
        "AccountID", F.col("ActiveDays").cast("bigint").alias("ActiveDays"),
        "FirstActiveDay", "LastActiveDay",
        F.col("LongestGapDays").cast("int").alias("LongestGapDays"),
        F.datediff(as_of, F.col("LastActiveDay")).cast("int").alias("DaysSinceLast"))


def branch_customer_reach(fact: DataFrame, dim_account: DataFrame, dim_customer: DataFrame,
                          dim_branch: DataFrame) -> DataFrame:
    """Per month and branch: distinct customers served and those living elsewhere.

    A customer is served by a branch in a month when one of the customer's
    accounts has a fact row of that branch dated in that month. OutOfTownCustomers
    counts those whose city is known and differs from the branch location,
    compared in upper case with surrounding spaces removed; OutOfTownShare is
    their share of Customers. The fact is reduced to distinct (month, branch,
    account) before any join.
    """
    served = (
        _dated(fact).where(F.col("BranchID").isNotNull() & F.col("AccountID").isNotNull())
        .select(month_start(F.col("TransactionDate")).alias("Month"), "BranchID", "AccountID")
        .distinct()
        .join(dim_account.select("AccountID", "CustomerID"), "AccountID", "inner")
        .where(F.col("CustomerID").isNotNull())
        .join(dim_customer.select("CustomerID", "CityName"), "CustomerID", "left")
        .join(dim_branch.select("BranchID", "BranchLocation"), "BranchID", "left")
    )
    elsewhere = (F.col("CityName").isNotNull() & F.col("BranchLocation").isNotNull()
                 & (F.upper(F.trim("CityName")) != F.upper(F.trim("BranchLocation"))))
    return (
        served.groupBy("Month", "BranchID")
        .agg(F.count_distinct("CustomerID").alias("Customers"),
             F.count_distinct(F.when(elsewhere, F.col("CustomerID"))).alias("OutOfTownCustomers"))
        .select("Month", "BranchID", "Customers", "OutOfTownCustomers",
                (F.col("OutOfTownCustomers") / F.col("Customers")).alias("OutOfTownShare"))
    )
