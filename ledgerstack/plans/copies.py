"""A copy of the gold star schema without personal data, for tests and analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.operators.pseudonyms import replaced_number, replaced_text
from ledgerstack.operators.star import validate_star
from ledgerstack.plans.refresh import SORT_WITHIN
from ledgerstack.schemas import GOLD, GOLD_TABLES
from ledgerstack.sources.warehouse import Warehouse

NUMBERS = ["CustomerID", "AccountID", "TransactionID"]
TEXTS = ["CustomerName", "Address", "Email"]


def pseudonymised_copy(gold: dict[str, DataFrame], wh: Warehouse, secret: str) -> None:
    """Publish the gold tables in ``wh`` with new numbers, names, addresses and emails.

    The same secret gives the same new values in every table and in later copies, so all joins work; all
    other values stay. The four tables are checked like any gold tables and become current together.
    """
    if not secret:
        raise ValueError("an empty secret protects nobody")
    staged = []
    for t in GOLD_TABLES:
        cells = [replaced_number(c, secret, c).alias(c) if c in NUMBERS else replaced_text(c, secret, c).alias(c) if c in TEXTS else F.col(c)
                 for c in t.column_names]
        # the order of rows must not tell that of the original numbers, so the new key deals and sorts them;
        # dealing by ranges would compute all new values twice, once to find the ranges
        rows = gold[t.name].select(cells)
        staged.append(wh.stage(GOLD, t.name, rows.repartition(t.key), sort_within=[*SORT_WITHIN[t.name], t.key]))
    validate_star({s.name: wh.open(s) for s in staged})
    wh.commit(*staged)


def customers_with_activity(dim_customer: DataFrame, dim_account: DataFrame, fact: DataFrame) -> DataFrame:
    """Every customer with the number of accounts, and of transactions on them."""
    per_account = fact.where("AccountID IS NOT NULL").groupBy("AccountID").agg(F.count(F.lit(1)).alias("n"))
    counts = dim_account.where("CustomerID IS NOT NULL").join(per_account, "AccountID", "left").groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("Accounts"), F.coalesce(F.sum("n"), F.lit(0)).alias("Transactions"))
    return dim_customer.join(counts, "CustomerID", "left").fillna(0, ["Accounts", "Transactions"])
