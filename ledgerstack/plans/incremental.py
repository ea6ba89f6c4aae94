"""Bringing the gold star schema up to date by writing only what changed in the sources.

The sources are full extracts, so finding changes takes one pass over them; what it saves is writing,
and sending whole rows. Each gold table is compared by its key and a hash of each row's values. Only
blocks that differ are built and written again; all others stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.operators.cleanse import clean_table
from ledgerstack.operators.star import validate_star
from ledgerstack.plans.refresh import build_gold, key_block, land_source, landed_transactions, stage_blocks
from ledgerstack.schemas import FACT_TRANSACTION, GOLD, GOLD_TABLES, SILVER_INPUTS, SILVER_TABLES, Table, table
from ledgerstack.sources.catalog import SOURCE_BY_BRONZE, SourceFolder
from ledgerstack.sources.warehouse import Staged, Warehouse


@dataclass
class Changes:
    """How a load changed a gold table, in rows."""

    table_name: str
    inserted: int
    updated: int
    deleted: int
    unchanged: int


def _compare(before: DataFrame, after: DataFrame, spec: Table) -> DataFrame:
    """Rows inserted, updated, deleted and unchanged per block, matched by the table's key.

    Of each row only the key and a hash of its values are sent. Equal rows of ``after`` count once.
    """
    # NULLs leave a hash as it is, so where they are is hashed, too
    hashed = F.xxhash64(*spec.column_names, *[F.isnull(c) for c in spec.column_names])
    none = F.lit(None).cast("bigint")
    rows = before.select(F.col(spec.key).alias("key"), hashed.alias("old"), none.alias("new")).unionByName(
        after.select(F.col(spec.key).alias("key"), none.alias("old"), hashed.alias("new")))
    keys = rows.groupBy("key").agg(F.max("old").alias("old"), F.min("new").alias("new"), F.max("new").alias("other"))
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    same = (F.col("old") == F.col("new")) & (F.col("new") == F.col("other"))
    return keys.groupBy(key_block("key")).agg(
        F.count_if(~had).alias("inserted"), F.count_if(had & has & ~same).alias("updated"),
        F.count_if(~has).alias("deleted"), F.count_if(had & has & same).alias("unchanged"))


def _stage_changes(wh: Warehouse, spec: Table, rows: DataFrame) -> tuple[Staged | None, Changes]:
    """Stage the blocks in which ``rows`` differs from the published table; None if there is none."""
    known = wh.current(GOLD, spec.name)
    before = wh.open(known) if known else wh.spark.createDataFrame([], spec.schema)
    blocks = _compare(before, rows, spec).collect()
    changes = Changes(spec.name, *[sum(b[c] for b in blocks) for c in ("inserted", "updated", "deleted", "unchanged")])
    touched = {str(b.block) for b in blocks if b.inserted or b.updated or b.deleted}
    if known and not touched:
        return None, changes
    if known and "" in known.folders:  # published whole until now
        touched = {str(b.block) for b in blocks}
    staged = stage_blocks(wh, spec.name, rows.where(key_block(spec.key).cast("string").isin(touched)), touched)
    staged.rows += sum(b.unchanged for b in blocks if str(b.block) not in touched)
    return staged, changes


def incremental_refresh(sources: SourceFolder, wh: Warehouse) -> list[Changes]:
    """Make the four gold tables equal to what a full refresh builds from ``sources``.

    Keys and references are checked over the new tables before any is published, and the tables
    that changed become current together. If anything fails, all previous gold tables stay readable.
    """
    landed = {t.name: [land_source(sources, SOURCE_BY_BRONZE[b]) for b in SILVER_INPUTS[t.name]] for t in SILVER_TABLES}
    silver = {t.name: clean_table(landed[t.name], t) for t in SILVER_TABLES}
    # comparing and staging each remove the fact's repeats as they go
    fact = landed_transactions(landed["TransactionClean"]).select([F.col(c.name).cast(c.type).alias(c.name) for c in FACT_TRANSACTION.columns])
    staged, changes = {}, []
    for name, rows in {**build_gold(silver), "FactTransaction": fact}.items():
        staged[name], found = _stage_changes(wh, table(name), rows)
        changes.append(found)
    changed = [s for s in staged.values() if s]
    if changed:
        validate_star({t.name: wh.open(staged[t.name] or wh.current(GOLD, t.name)) for t in GOLD_TABLES})
        wh.commit(*changed)
    return changes
