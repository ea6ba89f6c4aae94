"""Layer refreshes: sources → bronze → silver → gold, with quality findings in between.

Every refresh replaces whole tables and is idempotent: rerunning it from the
same sources publishes tables with the same rows. A table is only published
after its write (and, for gold, its key checks) succeeded, so a failure leaves
the previously published table readable.

Independent table loads of one layer are submitted as concurrent Spark jobs, so
small tables do not leave the cluster idle while a large one loads.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstack.operators.cleanse import clean_table, stack
from ledgerstack.operators.landing import checked_rows, land_text_table, land_typed_table
from ledgerstack.operators.quality import ForeignKeyRule, table_findings
from ledgerstack.operators.quarantine import judge_transactions
from ledgerstack.operators.star import (
    build_dim_account,
    build_dim_branch,
    build_dim_customer,
    build_fact_transaction,
    merge_fact_batch,
    require_parents,
    require_unique_key,
    validate_star,
)
from ledgerstack.schemas import (
    ALL_TABLES,
    BRONZE,
    FACT_TRANSACTION,
    GOLD,
    GOLD_TABLES,
    SILVER,
    SILVER_INPUTS,
    SILVER_TABLES,
    TRANSACTION_CLEAN,
    table,
)
from ledgerstack.session import deal_shuffles, stored
from ledgerstack.sources.catalog import SOURCES, TRANSACTION_SOURCES, SourceFolder, SourceSpec
from ledgerstack.sources.warehouse import Staged, Warehouse

QUALITY = "quality"
MAX_CONCURRENT_LOADS = 4

# How each published table is laid out inside its files: sorted on the column
# later reads filter or join on (the fact on its date, every other table on its
# key), so Parquet row-group statistics can skip data. Sorting is within each
# task's output only; it adds no shuffle.
SORT_WITHIN = {t.name: [t.key] for t in SILVER_TABLES + GOLD_TABLES}
SORT_WITHIN["FactTransaction"] = ["TransactionDate"]

# Key values that share a block when a gold table is changed in part. Ids ascend in order of arrival, so
# a day's new rows touch few blocks.
KEYS_A_BLOCK = 10_000_000


# Rows that one task removes repeats from and sorts. The number of tasks follows from it, so a task's
# memory stays the same however large a table grows.
ROWS_A_TASK = 500_000


class RefreshError(RuntimeError):
    pass


@dataclass
class LoadResult:
    layer: str
    table_name: str
    rows: int


def define_tables(wh: Warehouse, layers: tuple[str, ...] = (BRONZE, SILVER, GOLD)) -> list[str]:
    """Publish an empty, typed table for every described table of ``layers`` not yet present.

    Gives readers a table with the declared schema before the first load.
    """
    created = []
    for t in ALL_TABLES.values():
        if t.layer in layers and not wh.exists(t.layer, t.name):
            created.append(wh.stage(t.layer, t.name, wh.spark.createDataFrame([], t.schema)))
    wh.commit(*created)
    return [s.name for s in created]


def land_source(sources: SourceFolder, spec: SourceSpec) -> DataFrame:
    """The landed (bronze) form of one source table."""
    df = sources.read(spec.source)
    bronze = table(spec.bronze)
    if spec.text:
        return land_text_table(df, bronze, spec.date_format)
    return land_typed_table(df, bronze)


def _run_all(jobs: dict[str, callable]) -> tuple[dict[str, Staged], dict[str, BaseException]]:
    done: dict[str, Staged] = {}
    failed: dict[str, BaseException] = {}
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_LOADS) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        for name, fut in futures.items():
            try:
                done[name] = fut.result()
            except BaseException as e:
                failed[name] = e
    return done, failed


def _raise_failures(layer: str, failed: dict[str, BaseException]) -> None:
    if failed:
        first = next(iter(failed.values()))
        names = ", ".join(sorted(failed))
        raise RefreshError(f"{layer} load failed for {names}: {first}") from first


def bronze_refresh(sources: SourceFolder, wh: Warehouse) -> list[LoadResult]:
    """Land all eight sources; each bronze table is replaced whole.

    The eight are committed together once all have loaded; if any load fails, all
    of them keep their previous version and the refresh fails.
    """
    jobs = {
        spec.bronze: (lambda spec=spec: wh.stage(BRONZE, spec.bronze, land_source(sources, spec)))
        for spec in SOURCES
    }
    done, failed = _run_all(jobs)
    _raise_failures(BRONZE, failed)
    wh.commit(*[done[s.bronze] for s in SOURCES])
    deal_shuffles(wh.spark, _tasks_for(wh, BRONZE, *done))
    return [LoadResult(BRONZE, s.bronze, done[s.bronze].rows) for s in SOURCES]


def landed_transactions(frames: list[DataFrame]) -> DataFrame:
    """Landed feeds in the columns of TransactionClean, repeats included: building the fact removes them anyway."""
    return stack(frames).select([F.col(old).alias(new) for new, old in TRANSACTION_CLEAN.renamed_from.items()])


def _tasks_for(wh: Warehouse, layer: str, *names: str) -> int:
    return 1 + sum(wh.current(layer, n).rows for n in names) // ROWS_A_TASK


def build_silver(wh: Warehouse, name: str) -> DataFrame:
    """The silver table ``name`` built from the published bronze tables."""
    frames = [wh.read(BRONZE, b) for b in SILVER_INPUTS[name]]
    return clean_table(frames, table(name), _tasks_for(wh, BRONZE, *SILVER_INPUTS[name]))


def silver_refresh(wh: Warehouse) -> list[LoadResult]:
    """Rebuild the six silver tables from the published bronze tables."""
    jobs = {
        t.name: (lambda t=t: wh.stage(SILVER, t.name, build_silver(wh, t.name),
                                      sort_within=SORT_WITHIN.get(t.name)))
        for t in SILVER_TABLES
    }
    done, failed = _run_all(jobs)
    _raise_failures(SILVER, failed)
    wh.commit(*[done[t.name] for t in SILVER_TABLES])
    return [LoadResult(SILVER, t.name, done[t.name].rows) for t in SILVER_TABLES]


def build_gold(silver: dict[str, DataFrame], fact_tasks: int | None = None) -> dict[str, DataFrame]:
    """Candidate gold tables from silver DataFrames (not yet checked); the fact by so many tasks, if given."""
    return {
        "DimBranch": build_dim_branch(silver["BranchClean"]),
        "DimCustomer": build_dim_customer(silver["CustomerClean"], silver["CityClean"],
                                          silver["StateClean"]),
        "DimAccount": build_dim_account(silver["AccountClean"]),
        "FactTransaction": build_fact_transaction(silver["TransactionClean"], fact_tasks),
    }


def gold_candidates(wh: Warehouse) -> dict[str, DataFrame]:
    """Candidate gold tables from the published silver tables."""
    return build_gold(read_layer(wh, SILVER, [t.name for t in SILVER_TABLES]), _tasks_for(wh, SILVER, "TransactionClean"))


def read_layer(wh: Warehouse, layer: str, names) -> dict[str, DataFrame]:
    """The published tables ``names`` of one layer."""
    return {n: wh.read(layer, n) for n in names}


def key_block(key: str) -> Column:
    """The block that a key value belongs to; NULL keys share one with 0."""
    return F.floor(F.coalesce(key, F.lit(0)) / KEYS_A_BLOCK).cast("bigint").alias("block")


def changed_blocks(wh: Warehouse, name: str, touched: set[str]) -> DataFrame:
    """The published rows of the ``touched`` blocks of a gold table; all of a table not yet in blocks."""
    current = wh.current(GOLD, name)
    return wh.open(current, {"", *touched}) if current else wh.spark.createDataFrame([], table(name).schema)


def stage_blocks(wh: Warehouse, name: str, rows: DataFrame, touched: set[str]) -> Staged:
    """Stage the distinct ``rows`` in place of the ``touched`` blocks of a gold table, whose other blocks stay.

    A table that was published whole is written in blocks from then on, so ``rows`` must then be all of it.
    """
    current = wh.current(GOLD, name)
    keep = {b: f for b, f in current.folders.items() if b and b not in touched} if current else {}
    spec = table(name)
    placed = rows.withColumn("block", key_block(spec.key))
    # by date or key as well, so that a large block is several tasks' work
    within = SORT_WITHIN.get(name, [spec.key])
    # equal rows meet in one task, so removing repeats sends no rows again
    dealt = placed.repartitionByRange("block", *within).distinct()
    return wh.stage(GOLD, name, dealt, sort_within=within, block_column="block", keep=keep)


def gold_refresh(wh: Warehouse) -> list[LoadResult]:
    """Build the star schema, check the four new tables together, then publish all four.

    The new tables are written to unpublished versions first and the key and
    foreign-key checks run on those files (reading only the key columns) as one
    job. If any check fails nothing is published and all previous gold tables stay
    current; otherwise the four become current in one commit.
    """
    candidates = gold_candidates(wh)
    jobs = {
        name: (lambda name=name, df=df: wh.stage(GOLD, name, df, sort_within=SORT_WITHIN.get(name)))
        for name, df in candidates.items()
    }
    staged, failed = _run_all(jobs)
    _raise_failures(GOLD, failed)
    validate_star({name: wh.open(s) for name, s in staged.items()}, {name: 1 + s.rows // ROWS_A_TASK for name, s in staged.items()})
    ordered = [staged[t.name] for t in GOLD_TABLES]
    wh.commit(*ordered)
    return [LoadResult(GOLD, s.name, s.rows) for s in ordered]


def silver_findings(silver: dict[str, DataFrame]) -> DataFrame:
    """Quality findings over the six silver tables."""
    parts = [table_findings(silver[t.name], t.name, t.key, t.upper) for t in SILVER_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_findings(gold: dict[str, DataFrame], key_tasks: dict[str, int] | None = None) -> DataFrame:
    """Quality findings over the four gold tables, with their foreign keys."""
    parts = []
    for t in GOLD_TABLES:
        rules = [ForeignKeyRule(fk.column, gold[fk.parent], fk.parent_column)
                 for fk in t.foreign_keys]
        parts.append(table_findings(gold[t.name], t.name, t.key, t.upper, rules, (key_tasks or {}).get(t.name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_silver_findings(wh: Warehouse) -> DataFrame:
    """Compute and publish the silver findings table; return it."""
    findings = silver_findings(read_layer(wh, SILVER, [t.name for t in SILVER_TABLES]))
    wh.publish(QUALITY, "silver_findings", findings)
    return wh.read(QUALITY, "silver_findings")


def publish_gold_findings(wh: Warehouse) -> DataFrame:
    """Compute and publish the gold findings table; return it."""
    names = [t.name for t in GOLD_TABLES]
    findings = gold_findings(read_layer(wh, GOLD, names), {n: _tasks_for(wh, GOLD, n) for n in names})
    wh.publish(QUALITY, "gold_findings", findings)
    return wh.read(QUALITY, "gold_findings")


def results_frame(spark: SparkSession, results: list[LoadResult], with_layer: bool,
                  count_name: str) -> DataFrame:
    if with_layer:
        return spark.createDataFrame(
            [(r.layer, r.table_name, r.rows) for r in results],
            f"layer string, table_name string, {count_name} bigint")
    return spark.createDataFrame([(r.table_name, r.rows) for r in results],
                                 f"table_name string, {count_name} bigint")


def daily_refresh(sources: SourceFolder, wh: Warehouse) -> list[LoadResult]:
    """Sources to star schema in order, each step only after the previous one succeeded.

    Findings tables for silver and gold are written along the way and never stop
    the run. A failing layer stops the run with later layers untouched.
    """
    results = bronze_refresh(sources, wh)
    results += silver_refresh(wh)
    publish_silver_findings(wh)
    results += gold_refresh(wh)
    publish_gold_findings(wh)
    return results


def upsert_fact(wh: Warehouse, batch: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Merge a batch of new or corrected transactions into the published fact by id.

    The batch (fact columns) must hold one distinct row per TransactionID. Only the id blocks that
    it touches are read and written anew, unpublished at first; once all account and branch references
    of the new fact are found in ``parents`` (DimAccount, DimBranch), they replace the old ones and all
    other blocks stay in place. Re-applying a batch gives the same table; a failure leaves the previous fact readable.
    """
    rows = stored(batch.select(FACT_TRANSACTION.column_names).distinct(), "fact-batch")
    require_unique_key(rows, FACT_TRANSACTION)
    touched = {str(b) for (b,) in rows.select(key_block("TransactionID")).distinct().collect()}
    existing = changed_blocks(wh, "FactTransaction", touched)
    staged = stage_blocks(wh, "FactTransaction", merge_fact_batch(existing, rows), touched)
    require_parents(wh.open(staged), FACT_TRANSACTION, parents)
    wh.commit(staged)
    return wh.read(GOLD, "FactTransaction")


def load_fact_with_quarantine(sources: SourceFolder, wh: Warehouse) -> list[LoadResult]:
    """Load the sound transactions of the three feeds and set the others aside with reasons.

    The fact and the quarantine table are published together, so a reader finds each row of
    the feeds in exactly one of them. Bad rows never fail the load; if anything else does, both
    tables keep their previous version.
    """
    feeds = {s.feed: checked_rows(sources.read(s.source), table(s.bronze), s.date_format) for s in TRANSACTION_SOURCES}
    judged = stored(judge_transactions(feeds, sources.read("src_account").select("account_id"),
                                       sources.read("src_branch").select("branch_id")), "judged-transactions")
    sound = judged.where("size(reasons) = 0")
    fact = build_fact_transaction(sound.select([sound["landed"][old].alias(new) for new, old in TRANSACTION_CLEAN.renamed_from.items()]))
    jobs = {
        "FactTransaction": lambda: wh.stage(GOLD, "FactTransaction", fact, sort_within=SORT_WITHIN["FactTransaction"]),
        "quarantine": lambda: wh.stage(QUALITY, "transaction_quarantine",
                                       judged.where("size(reasons) > 0").select("feed", "received.*", "reasons")),
    }
    done, failed = _run_all(jobs)
    _raise_failures(GOLD, failed)
    wh.commit(*done.values())
    return [LoadResult(s.layer, s.name, s.rows) for s in done.values()]
