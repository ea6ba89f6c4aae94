"""Runnable jobs: one function of ``(spark, source_dir)`` per warehouse job or report.

``source_dir`` is a folder with one Parquet table per source (see
``sources.catalog``). Jobs that publish tables, and reports that read published
gold tables, use a warehouse kept in the cluster's shared folder
(``spark.checkpoint.dir``), one per Spark application and source folder. The
first report of an application runs the refresh that publishes the layers it
needs; later reports read the published tables, as they would in production
after the daily run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import secrets
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstack.operators import activity, balances, churn, duplicates, feeds, forecast, holding, households, landing, monitoring, profiling, scoring, sketches
from ledgerstack.operators.star import (
    foreign_key_orphans,
    key_violations,
    require_parents,
    require_unique_key,
)
from ledgerstack.plans import copies
from ledgerstack.plans import refresh as rf
from ledgerstack.plans import reports
from ledgerstack.schemas import (
    BRONZE,
    BRONZE_TABLES,
    GOLD,
    GOLD_TABLES,
    SILVER,
    SILVER_TABLES,
    table,
)
from ledgerstack.session import application_id, bound_task_memory, shared_folder
from ledgerstack.sources.catalog import SOURCE_BY_BRONZE, SOURCES, TRANSACTION_SOURCES, SourceFolder
from ledgerstack.sources.warehouse import Warehouse
from ledgerstack.streaming import transactions as streaming

# Default daily report range (18 to 20 January 2024) and default size of the top list.
DAILY_REPORT_START = "2024-01-18"
DAILY_REPORT_END = "2024-01-20"
TOP_ACCOUNTS_K = 100
# An empty search pattern matches every named customer.
NAME_PATTERN = ""

_lock = threading.RLock()
_warehouses: dict[tuple[str, str], Warehouse] = {}


def job_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse this application keeps for ``source_dir`` in the shared folder."""
    bound_task_memory(spark)
    key = (application_id(spark), source_dir.rstrip("/"))
    with _lock:
        wh = _warehouses.get(key)
        if wh is None:
            digest = hashlib.sha1(key[1].encode()).hexdigest()[:12]
            root = f"{shared_folder(spark)}/ledgerstack/{key[0]}/{digest}"
            # the root names this application, so nothing has been published there yet
            wh = Warehouse(spark, root, new=True)
            _warehouses[key] = wh
        return wh


def _has_all(wh: Warehouse, layer: str, tables) -> bool:
    return all(wh.exists(layer, t.name) for t in tables)


def ensure_bronze(spark: SparkSession, source_dir: str) -> Warehouse:
    """The application's warehouse, with all bronze tables landed once."""
    wh = job_warehouse(spark, source_dir)
    with _lock:
        if not _has_all(wh, BRONZE, BRONZE_TABLES):
            rf.bronze_refresh(SourceFolder(spark, source_dir), wh)
    return wh


def ensure_silver(spark: SparkSession, source_dir: str) -> Warehouse:
    """The application's warehouse, with bronze and silver published once."""
    wh = ensure_bronze(spark, source_dir)
    with _lock:
        if not _has_all(wh, SILVER, SILVER_TABLES):
            rf.silver_refresh(wh)
    return wh


def ensure_gold(spark: SparkSession, source_dir: str) -> Warehouse:
    """The application's warehouse, with bronze, silver and gold published once."""
    wh = ensure_silver(spark, source_dir)
    with _lock:
        if not _has_all(wh, GOLD, GOLD_TABLES):
            rf.gold_refresh(wh)
    return wh


def gold(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The published gold tables by name."""
    wh = ensure_gold(spark, source_dir)
    return rf.read_layer(wh, GOLD, [t.name for t in GOLD_TABLES])


def silver(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The published silver tables by name."""
    wh = ensure_silver(spark, source_dir)
    return rf.read_layer(wh, SILVER, [t.name for t in SILVER_TABLES])


def bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The published bronze tables by name."""
    wh = ensure_bronze(spark, source_dir)
    return rf.read_layer(wh, BRONZE, [t.name for t in BRONZE_TABLES])


def landed(spark: SparkSession, source_dir: str, bronze_name: str) -> DataFrame:
    """The landed form of one source, computed from the source (not published)."""
    return rf.land_source(SourceFolder(spark, source_dir), SOURCE_BY_BRONZE[bronze_name])


# -- landing jobs ---------------------------------------------------------------

def _ingest(spark: SparkSession, source_dir: str, bronze_name: str) -> DataFrame:
    """Land one source, publish it as its bronze table, and return the published table."""
    wh = job_warehouse(spark, source_dir)
    wh.publish(BRONZE, bronze_name, landed(spark, source_dir, bronze_name))
    return wh.read(BRONZE, bronze_name)


def ingest_csv_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the CSV transaction feed (day-first dates) as transaction_csv_raw."""
    return _ingest(spark, source_dir, "transaction_csv_raw")


def ingest_excel_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the workbook transaction feed (year-first dates) as transaction_excel_raw."""
    return _ingest(spark, source_dir, "transaction_excel_raw")


def ingest_db_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the core transaction extract into transaction_db_raw, times rounded to seconds."""
    return _ingest(spark, source_dir, "transaction_db_raw")


def ingest_db_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the account extract into account_db_raw with its length and NOT NULL rules."""
    return _ingest(spark, source_dir, "account_db_raw")


def ingest_db_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the customer extract into customer_db_raw with its length limits."""
    return _ingest(spark, source_dir, "customer_db_raw")


def ingest_db_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the branch extract into branch_db_raw with its length limits."""
    return _ingest(spark, source_dir, "branch_db_raw")


def ingest_db_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the city extract into city_db_raw; both ids must be filled."""
    return _ingest(spark, source_dir, "city_db_raw")


def ingest_db_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the state extract into state_db_raw with its rules."""
    return _ingest(spark, source_dir, "state_db_raw")


def bronze_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all eight sources; rows landed per bronze table."""
    wh = job_warehouse(spark, source_dir)
    results = rf.bronze_refresh(SourceFolder(spark, source_dir), wh)
    return rf.results_frame(spark, results, False, "rows_loaded")


# -- silver jobs ----------------------------------------------------------------

def _clean(spark: SparkSession, source_dir: str, silver_name: str) -> DataFrame:
    wh = ensure_bronze(spark, source_dir)
    wh.publish(SILVER, silver_name, rf.build_silver(wh, silver_name),
               sort_within=rf.SORT_WITHIN.get(silver_name))
    return wh.read(SILVER, silver_name)


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stack the three landed feeds, drop exact repeats and publish TransactionClean."""
    return _clean(spark, source_dir, "TransactionClean")


def clean_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop exact repeats of landed accounts and publish AccountClean."""
    return _clean(spark, source_dir, "AccountClean")


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop exact repeats, upper-case name, address and gender; publish CustomerClean."""
    return _clean(spark, source_dir, "CustomerClean")


def clean_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop exact repeats of landed branches and publish BranchClean."""
    return _clean(spark, source_dir, "BranchClean")


def clean_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop exact repeats, upper-case city names; publish CityClean."""
    return _clean(spark, source_dir, "CityClean")


def clean_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop exact repeats, upper-case state names; publish StateClean."""
    return _clean(spark, source_dir, "StateClean")


def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six silver tables from bronze; rows written per table."""
    wh = ensure_bronze(spark, source_dir)
    return rf.results_frame(spark, rf.silver_refresh(wh), False, "rows_written")


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality findings on the six silver tables, also written as a findings table."""
    return rf.publish_silver_findings(ensure_silver(spark, source_dir))


# -- gold jobs ------------------------------------------------------------------

def _build_gold_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Build one gold table, check its key and references, publish it and return it."""
    wh = ensure_silver(spark, source_dir)
    candidates = rf.gold_candidates(wh)
    spec = table(name)
    staged = wh.stage(GOLD, name, candidates[name], sort_within=rf.SORT_WITHIN.get(name))
    written = wh.open(staged)
    require_unique_key(written, spec)
    require_parents(written, spec, candidates)
    wh.commit(staged)
    return wh.read(GOLD, name)


def build_dim_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish DimBranch after checking its key."""
    return _build_gold_table(spark, source_dir, "DimBranch")


def build_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish DimCustomer (city and state names looked up) after checking its key."""
    return _build_gold_table(spark, source_dir, "DimCustomer")


def build_dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish DimAccount after checking its key and owners."""
    return _build_gold_table(spark, source_dir, "DimAccount")


def build_fact_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish FactTransaction after checking its key, accounts and branches."""
    return _build_gold_table(spark, source_dir, "FactTransaction")


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild, check together and publish the four gold tables; rows written per table."""
    wh = ensure_silver(spark, source_dir)
    return rf.results_frame(spark, rf.gold_refresh(wh), False, "rows_written")


def gold_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality findings on the four gold tables, also written as a findings table."""
    return rf.publish_gold_findings(ensure_gold(spark, source_dir))


def warehouse_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sources → bronze → silver → checks → gold → checks; rows written per table."""
    wh = job_warehouse(spark, source_dir)
    results = rf.daily_refresh(SourceFolder(spark, source_dir), wh)
    return rf.results_frame(spark, results, True, "rows_written")


def fact_load_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the fact from the sound rows of the three feeds, and the others with their reasons."""
    wh = job_warehouse(spark, source_dir)
    rf.load_fact_with_quarantine(SourceFolder(spark, source_dir), wh)
    return wh.read(GOLD, "FactTransaction")


# -- reports --------------------------------------------------------------------

def daily_transaction_report(spark: SparkSession, source_dir: str,
                             start_date: str | None = DAILY_REPORT_START,
                             end_date: str | None = DAILY_REPORT_END) -> DataFrame:
    """Rows and gross amount per day over a date range, ordered by day."""
    return reports.daily_transaction_report(gold(spark, source_dir)["FactTransaction"],
                                            start_date, end_date)


def customer_balance_report(spark: SparkSession, source_dir: str,
                            name: str | None = NAME_PATTERN) -> DataFrame:
    """Opening and current balance of active accounts of customers matching a name pattern."""
    g = gold(spark, source_dir)
    return reports.customer_balance_report(g["DimAccount"], g["DimCustomer"],
                                           g["FactTransaction"], name)


def customer_name_search(spark: SparkSession, source_dir: str,
                         name: str | None = NAME_PATTERN) -> DataFrame:
    """Customers whose name contains a pattern, with their city and state."""
    return reports.customer_name_search(gold(spark, source_dir)["DimCustomer"], name)


def account_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current balance of every account: opening balance plus deposits minus other types."""
    g = gold(spark, source_dir)
    return reports.account_balances(g["DimAccount"], g["FactTransaction"])


def daily_totals_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and gross amount per day and branch."""
    return reports.daily_totals_by_branch(gold(spark, source_dir)["FactTransaction"])


def daily_credit_debit_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deposits against other types per day, with untyped rows and net flow."""
    return reports.daily_credit_debit_totals(gold(spark, source_dir)["FactTransaction"])


def monthly_account_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening, deposits, other debits and closing balance per account and month."""
    g = gold(spark, source_dir)
    return reports.monthly_account_statement(g["DimAccount"], g["FactTransaction"])


def running_account_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance after each dated transaction of an account."""
    g = gold(spark, source_dir)
    return reports.running_account_balance(g["DimAccount"], g["FactTransaction"])


def accounts_without_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with no transaction in the fact."""
    g = gold(spark, source_dir)
    return reports.accounts_without_transactions(g["DimAccount"], g["FactTransaction"])


def top_accounts_by_volume(spark: SparkSession, source_dir: str,
                           k: int = TOP_ACCOUNTS_K) -> DataFrame:
    """The k accounts with the largest gross amount, ranked."""
    return reports.top_accounts_by_volume(gold(spark, source_dir)["FactTransaction"], k)


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts, balances and activity per customer."""
    g = gold(spark, source_dir)
    return reports.customer_summary(g["DimCustomer"], g["DimAccount"], g["FactTransaction"])


def state_city_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction volume by the account holder's state and city."""
    g = gold(spark, source_dir)
    return reports.state_city_totals(g["FactTransaction"], g["DimAccount"], g["DimCustomer"])


def branch_monthly_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branches ranked by gross amount within each month."""
    g = gold(spark, source_dir)
    return reports.branch_monthly_ranking(g["FactTransaction"], g["DimBranch"])


def monthly_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, amount and distinct accounts per month and folded transaction type."""
    return reports.monthly_type_summary(gold(spark, source_dir)["FactTransaction"])


def portfolio_by_account_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts, customers, balances and opening dates by folded type and status."""
    return reports.portfolio_by_account_type(gold(spark, source_dir)["DimAccount"])


# -- source profiling and rule checks ------------------------------------------

def source_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every source table of ``source_dir`` by name, as delivered."""
    folder = SourceFolder(spark, source_dir)
    return {s.source: folder.read(s.source) for s in SOURCES}


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every source table, repeats included."""
    return profiling.row_counts(source_tables(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per column of every source table, columns without NULLs left out."""
    return profiling.null_profile(source_tables(spark, source_dir))


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every column the warehouse declares NOT NULL, zeros included."""
    rules = [(s.source, c.name) for s in SOURCES for c in table(s.bronze).columns if c.not_null]
    return profiling.not_null_violations(source_tables(spark, source_dir), rules)


def length_limit_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source text values over their warehouse length limit."""
    srcs = source_tables(spark, source_dir)
    return profiling.union_all([landing.length_violations(srcs[s.source], table(s.bronze), s.source)
                             for s in SOURCES])


def type_conformance_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text cell of the CSV and workbook feeds that would fail landing."""
    srcs = source_tables(spark, source_dir)
    parts = [landing.text_rejects(srcs[s.source], table(s.bronze), s.date_format, s.feed,
                                  "transaction_id")
             for s in SOURCES if s.text]
    return profiling.union_all(parts)


def uppercase_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed customer names, addresses and genders not in upper case."""
    return profiling.uppercase_violations(landed(spark, source_dir, "customer_db_raw"),
                                          ["customer_name", "address", "gender"])


def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers' city ids missing from the cities (NULL included), with customer rows."""
    return profiling.orphan_values(landed(spark, source_dir, "customer_db_raw"), "city_id",
                                   landed(spark, source_dir, "city_db_raw"), "city_id")


def landed_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three transaction feeds in landed form, by feed name."""
    return {s.feed: landed(spark, source_dir, s.bronze) for s in TRANSACTION_SOURCES}


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids occurring more than once across the landed feeds, with surplus rows."""
    stacked = profiling.union_all([df.select("transaction_id")
                                for df in landed_feeds(spark, source_dir).values()])
    return profiling.duplicate_keys(stacked, "transaction_id")


def spelling_variants_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored spellings of loosely compared coded columns with their folded form."""
    srcs = source_tables(spark, source_dir)
    cols = [("transactions", "transaction_type", srcs[s.source]) for s in TRANSACTION_SOURCES]
    cols += [("src_account", "account_type", srcs["src_account"]),
             ("src_account", "status", srcs["src_account"]),
             ("src_customer", "gender", srcs["src_customer"])]
    return profiling.spelling_variants(cols)


def feed_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids with more than one distinct landed row across feeds."""
    return feeds.feed_conflicts(feeds.tag_feeds(landed_feeds(spark, source_dir)))


def feed_overlap_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions classed by the feeds carrying them, with landed and distinct rows."""
    return feeds.feed_overlap(feeds.tag_feeds(landed_feeds(spark, source_dir)))


def _candidates(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return rf.build_gold(silver(spark, source_dir))


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids held by more than one distinct candidate row of a gold table."""
    cands = _candidates(spark, source_dir)
    parts = [
        key_violations(cands[t.name].select(t.key), t.key).where(F.col("n") > 1)
        .select(F.lit(t.name).alias("table_name"), F.col("key_value").cast("bigint"),
                F.col("n").cast("bigint"))
        for t in GOLD_TABLES
    ]
    return profiling.union_all(parts)


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL references of candidate gold rows that have no candidate parent."""
    cands = _candidates(spark, source_dir)
    parts = []
    for t in GOLD_TABLES:
        for fk in t.foreign_keys:
            parts.append(
                foreign_key_orphans(cands[t.name].select(fk.column), fk.column,
                                    cands[fk.parent].select(fk.parent_column), fk.parent_column)
                .select(F.lit(t.name).alias("table_name"), F.lit(fk.column).alias("column_name"),
                        F.col("value").cast("bigint").alias("value"),
                        F.col("n").cast("bigint").alias("n")))
    return profiling.union_all(parts)


# -- approximate statistics and analytics --------------------------------------

def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values of every column of every source table."""
    return sketches.approx_distinct_profile(source_tables(spark, source_dir))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per folded type."""
    return sketches.approx_amount_quantiles(gold(spark, source_dir)["FactTransaction"])


def approx_daily_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct accounts transacting per day."""
    return sketches.approx_daily_active_accounts(gold(spark, source_dir)["FactTransaction"])


def heavy_hitter_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts holding at least 1% of all fact rows, with their share."""
    return sketches.heavy_hitters(gold(spark, source_dir)["FactTransaction"])


def customer_household_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers grouped into households by shared email or address in a city."""
    return households.households(landed(spark, source_dir, "customer_db_raw"))


def customer_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural customer segments from accounts, balances and activity."""
    g = gold(spark, source_dir)
    features = scoring.customer_features(g["DimCustomer"], g["DimAccount"], g["FactTransaction"])
    return scoring.segment_customers(features)


def dormant_account_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity on dormant or closed accounts."""
    g = gold(spark, source_dir)
    return reports.dormant_account_activity(g["DimAccount"], g["FactTransaction"])


def account_inactivity_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active days, longest quiet spell and days since the last transaction, per account."""
    return reports.account_inactivity_gaps(gold(spark, source_dir)["FactTransaction"])


def branch_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers served per branch and month, and the share living elsewhere."""
    g = gold(spark, source_dir)
    return reports.branch_customer_reach(g["FactTransaction"], g["DimAccount"], g["DimCustomer"],
                                         g["DimBranch"])


def backdated_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions dated days before the transactions booked around them."""
    return scoring.backdated_transactions(gold(spark, source_dir)["FactTransaction"])


def transaction_anomaly_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-transaction anomaly score against its own account's history."""
    g = gold(spark, source_dir)
    return scoring.score_transactions(g["FactTransaction"], g["DimAccount"])


# -- customers and accounts to look after ----------------------------------------

def monthly_average_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average and lowest end-of-day balance and days overdrawn per account and month."""
    g = gold(spark, source_dir)
    return balances.monthly_average_balances(g["DimAccount"], g["FactTransaction"])


def customer_duplicate_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of customers with equal or nearly equal names in one city."""
    return duplicates.duplicate_candidates(gold(spark, source_dir)["DimCustomer"])


def structuring_alerts(spark: SparkSession, source_dir: str, threshold: int = monitoring.REPORTING_THRESHOLD,
                       days: int = monitoring.WATCHED_DAYS) -> DataFrame:
    """Accounts whose small deposits reach the reporting threshold within a few days."""
    return monitoring.structuring_alerts(gold(spark, source_dir)["FactTransaction"], threshold, days)


def double_booking_candidates(spark: SparkSession, source_dir: str,
                              hours: float = monitoring.DOUBLE_BOOKING_HOURS) -> DataFrame:
    """Transactions that repeat one of the same account, amount and type within hours."""
    return monitoring.double_booking_candidates(gold(spark, source_dir)["FactTransaction"], hours)


def customer_activity_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and months with less than half of their recent average activity."""
    g = gold(spark, source_dir)
    return activity.activity_drops(g["DimAccount"], g["FactTransaction"])


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each starting month's customers still active in later months."""
    g = gold(spark, source_dir)
    return activity.cohort_retention(g["DimAccount"], g["FactTransaction"])


def branch_cash_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net cash flow expected at every branch on each of the next 30 days."""
    return forecast.cash_forecast(gold(spark, source_dir)["FactTransaction"])


def deposit_holding_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every deposit was spent, and after how many days on average."""
    g = gold(spark, source_dir)
    return holding.deposit_holding_times(g["DimAccount"], g["FactTransaction"])


def customer_churn_prediction(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Probability that a recently active customer makes no transaction next month.

    How well earlier months would have been predicted is written beside it, as the table ``churn_back_test``.
    """
    g = gold(spark, source_dir)
    job_warehouse(spark, source_dir).publish(rf.QUALITY, "churn_back_test", churn.churn_back_test(g["DimAccount"], g["FactTransaction"]))
    return churn.churn_probabilities(g["DimAccount"], g["FactTransaction"], as_of)


def pseudonymised_warehouse_copy(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Copy the gold tables without personal data; the copied customers with their activity.

    Without a ``secret``, a random one is made and forgotten, so the copy can't be linked to later ones.
    """
    wh = job_warehouse(spark, source_dir)
    copy = Warehouse(spark, f"{wh.root}/copies/{uuid.uuid4().hex}", new=True)
    copies.pseudonymised_copy(gold(spark, source_dir), copy, secret or secrets.token_hex(32))
    return copies.customers_with_activity(*[copy.read(GOLD, t) for t in ("DimCustomer", "DimAccount", "FactTransaction")])


# -- streaming ------------------------------------------------------------------

STREAM = "stream"


def _stream_source(spark: SparkSession, source_dir: str) -> DataFrame:
    # the pattern lets the table be one file or a folder of parts; a plain path must be a folder
    return streaming.read_transaction_stream(spark, f"{source_dir}/src_txn.parque[t]", "*.parquet")


def _stream_warehouse(spark: SparkSession, source_dir: str, root: str | None) -> Warehouse:
    """Where a stream keeps its result and progress.

    Under a ``root`` that stays the same, a stream goes on in a later Spark application where
    it ended. Without one it lives as long as the application.
    """
    return Warehouse(spark, root.rstrip("/")) if root else job_warehouse(spark, source_dir)


def _stream_dir(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/{STREAM}/{name}"


def stream_ingest_transactions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream src_txn into an append-only silver table of distinct landed rows."""
    out = _stream_dir(_stream_warehouse(spark, source_dir, root), "TransactionStream")
    streaming.ingest(_stream_source(spark, source_dir), f"{out}/data", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/data")


def stream_daily_totals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Daily count and gross amount maintained as transactions stream in."""
    wh = _stream_warehouse(spark, source_dir, root)
    streaming.daily_totals(_stream_source(spark, source_dir), wh, STREAM, "DailyTotals",
                           _stream_dir(wh, "DailyTotals") + "/_checkpoint")
    return wh.read(STREAM, "DailyTotals")


def stream_account_balances(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Running deposits, debits and net movement per account from the stream."""
    wh = _stream_warehouse(spark, source_dir, root)
    streaming.account_balances(_stream_source(spark, source_dir), wh, STREAM, "AccountMovements",
                               _stream_dir(wh, "AccountMovements") + "/_checkpoint")
    return wh.read(STREAM, "AccountMovements")


def stream_quality_counters(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Running row and NULL counts of the raw transaction stream."""
    wh = _stream_warehouse(spark, source_dir, root)
    streaming.quality_counters(_stream_source(spark, source_dir), wh, STREAM, "QualityCounters",
                               _stream_dir(wh, "QualityCounters") + "/_checkpoint")
    return wh.read(STREAM, "QualityCounters")


def stream_fact_merge(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the transaction stream into a fact table, checking keys and references."""
    g = gold(spark, source_dir)
    out = _stream_dir(_stream_warehouse(spark, source_dir, root), "FactStream")
    streaming.fact_merge(_stream_source(spark, source_dir), f"{out}/data", g["DimAccount"],
                         g["DimBranch"], f"{out}/_checkpoint")
    return streaming.read_fact(spark, f"{out}/data")
