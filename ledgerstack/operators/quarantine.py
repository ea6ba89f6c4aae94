"""Telling sound transactions from those that the gold fact must not hold, with all reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.operators.star import foreign_key_orphans
from ledgerstack.session import stored


def judge_transactions(feeds: dict[str, DataFrame], accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Every row of the feeds with ``feed``, ``received``, ``landed`` and all its ``reasons``.

    ``feeds`` holds checked rows by feed name (``landing.checked_rows``); ``accounts`` and
    ``branches`` have the known ids in their first column. A row without reasons is sound. Besides
    cells that do not land, reasons are:

    - its transaction id has several distinct rows among those that land, in any feed: nobody can
      tell which is right, so none is sound. Exact repeats are no conflict;
    - its account or branch id is filled but unknown.

    Only ids that break a rule are joined back to the rows, so a hot account or a row repeated a
    million times is reduced before any shuffle.
    """
    rows = stored(reduce(DataFrame.union, [df.select(F.lit(name).alias("feed"), "received", "landed", "reasons")
                                           for name, df in feeds.items()]), "checked-transactions")
    landing = rows.where("size(reasons) = 0").select("landed.*").distinct()
    conflicts = landing.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bad = {
        "transaction_id": (conflicts.select("transaction_id"), "transaction_id has conflicting rows"),
        "account_id": (_unknown(rows, "account_id", accounts), "account_id is unknown"),
        "branch_id": (_unknown(rows, "branch_id", branches), "branch_id is unknown"),
    }
    judged, added = rows, []
    for column, (values, reason) in bad.items():
        mark = f"_{column}"
        values = stored(values, f"bad-{column}").toDF(mark)
        lands = F.size("reasons") == 0 if column == "transaction_id" else F.lit(True)
        judged = judged.join(values, lands & (F.col(f"landed.{column}") == F.col(mark)), "left")
        added.append(F.when(F.col(mark).isNotNull(), F.lit(reason)))
    return judged.select("feed", "received", "landed", F.concat("reasons", F.array_compact(F.array(*added))).alias("reasons"))


def _unknown(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    return foreign_key_orphans(rows.select(F.col(f"landed.{column}").alias(column)), column, known, known.columns[0]).select("value")
