"""History of a dimension: one row per version of each key with its period of validity.

Each snapshot of the dimension is merged into the history once and stored by its date: the rows
valid from then on, and those that it ended. A merge therefore reads the rows valid before it and
writes them anew, but never touches what ended earlier. Merging the latest snapshot again starts
from the one before and so changes nothing, or corrects what a faulty snapshot brought.

The rows are dealt into buckets by the key, so a merge sends none of them to another task, nor
those of a snapshot dealt alike.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.sources.warehouse import Warehouse

HISTORY = "history"
#: Keys in one bucket, which a single task merges.
KEYS_A_BUCKET = 100_000


class SnapshotOrder(ValueError):
    """A snapshot is older than one already merged."""


def _snapshots(wh: Warehouse, name: str) -> list[str]:
    return [t for t in wh.tables(HISTORY) if t.startswith(f"{name}/")]


def buckets_for(keys: int) -> int:
    """The number of buckets for a dimension with so many ``keys``."""
    return 1 + keys // KEYS_A_BUCKET


def merge_versions(valid: DataFrame, snapshot: DataFrame, key: str, date: dt.date) -> DataFrame:
    """Versions valid after ``snapshot`` and those that it ends.

    ``valid`` has the snapshot's columns and ``ValidFrom``; the result has ``ValidTo`` as well, NULL for
    versions that go on and ``date`` for ended ones. A version goes on while all values stay equal, text
    compared exactly and NULL equal to NULL; it ends when a value changes or the key is gone.
    """
    values = [c for c in snapshot.columns if c != key]
    now = snapshot.select(F.col(key).alias("_key"), F.struct(*values).alias("_now"))
    both = valid.join(now, F.col(key) == F.col("_key"), "full_outer")
    had, has = F.col("ValidFrom").isNotNull(), F.col("_now").isNotNull()
    same = had & has & reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_now.{c}")) for c in values], F.lit(True))
    today, none = F.lit(date), F.lit(None).cast("date")

    def version(source: str, valid_from, valid_to):
        columns = [F.coalesce(key, "_key").alias(key), *[F.col(f"{source}{c}").alias(c) for c in values]]
        return F.struct(*columns, valid_from.alias("ValidFrom"), valid_to.alias("ValidTo"))

    versions = F.when(same, F.array(version("", F.col("ValidFrom"), none))).otherwise(F.array_compact(F.array(
        F.when(had, version("", F.col("ValidFrom"), today)), F.when(has, version("_now.", today, none)))))
    return both.select(F.explode(versions).alias("v")).select("v.*")


def apply_snapshot(wh: Warehouse, name: str, snapshot: DataFrame, key: str, date: dt.date, buckets: int | None = None) -> None:
    """Merge the ``snapshot`` of ``date``, one row per ``key``, into the stored history ``name``.

    Snapshots come in the order of their dates; the latest may come again. A failure leaves the
    history as it was. The first snapshot sets the number of ``buckets``, from its rows if none is given.
    """
    merged = _snapshots(wh, name)
    if merged and merged[-1] > f"{name}/{date}":
        raise SnapshotOrder(f"{merged[-1]} is merged already; {date} comes too late")
    earlier = [t for t in merged if t < f"{name}/{date}"]
    if earlier:
        valid = wh.read(HISTORY, earlier[-1]).where("ValidTo IS NULL").drop("ValidTo")
        buckets = wh.current(HISTORY, earlier[-1]).buckets
    else:
        valid = snapshot.withColumn("ValidFrom", F.lit(date)).limit(0)
    wh.publish(HISTORY, f"{name}/{date}", merge_versions(valid, snapshot, key, date), sort_within=["ValidTo", key],
               key=key, buckets=buckets or buckets_for(snapshot.count()))


def read_history(wh: Warehouse, name: str) -> DataFrame:
    """All versions: those that any snapshot ended, and those valid since the latest."""
    *earlier, latest = [wh.current(HISTORY, t).path for t in _snapshots(wh, name)]
    valid = wh.spark.read.parquet(latest)
    return wh.spark.read.schema(valid.schema).parquet(*earlier).where("ValidTo IS NOT NULL").union(valid) if earlier else valid
