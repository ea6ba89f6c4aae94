"""Churn predictions on held-out months, and copies without personal data."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerstack.operators import churn, pseudonyms
from ledgerstack.plans import copies, jobs
from ledgerstack.schemas import GOLD
from ledgerstack.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def gold(spark, data_dir):
    return jobs.gold(spark, f"{data_dir}/sf0.001")


def test_churn_beats_the_true_share(gold):
    months = churn.churn_back_test(gold["DimAccount"], gold["FactTransaction"]).collect()
    assert len(months) == 11
    loss, baseline = (sum(m[c] * m.Customers for m in months) for c in ("LogLoss", "BaselineLogLoss"))
    assert loss < 0.98 * baseline


def test_churn_ignores_what_comes_later(gold):
    as_of = dt.date(2024, 5, 20)
    fact = gold["FactTransaction"]
    found = churn.churn_probabilities(gold["DimAccount"], fact, as_of)
    cut = churn.churn_probabilities(gold["DimAccount"], fact.where(F.col("TransactionDate") < F.lit("2024-06-01")))
    rows = sorted(map(tuple, found.collect()))
    assert rows == sorted(map(tuple, cut.collect())) and all(0 < p < 1 for _, p in rows)
    recent = fact.where("TransactionDate >= '2023-12-01' AND TransactionDate < '2024-06-01'").join(gold["DimAccount"], "AccountID")
    assert [c for c, _ in rows] == sorted(r[0] for r in recent.where("CustomerID IS NOT NULL").select("CustomerID").distinct().collect())


def test_new_numbers_are_a_permutation(spark):
    values = [0, 1, -1, 2**63 - 1, -2**63, None, 1000000000011]
    df = spark.createDataFrame([(v,) for v in values], "n bigint").union(spark.range(20_000).select("id"))
    new = df.select("n", pseudonyms.replaced_number("n", "made-up secret", "x").alias("m"))
    assert new.where("m IS NULL").count() == 1 and new.where("n = m").count() == 0
    assert new.select("m").distinct().count() == new.select("n").distinct().count()
    other = df.select(pseudonyms.replaced_number("n", "another made-up secret", "x").alias("m"))
    assert other.join(new, "m").count() == 0


def test_copy_keeps_all_joins(spark, gold, scratch):
    copy = Warehouse(spark, scratch, new=True)
    copies.pseudonymised_copy(gold, copy, "made-up secret")
    tables = {t: copy.read(GOLD, t) for t in gold}

    def profile(g):
        rows = copies.customers_with_activity(g["DimCustomer"], g["DimAccount"], g["FactTransaction"])
        return sorted(map(tuple, rows.drop("CustomerID", *copies.TEXTS).collect()), key=repr)

    assert profile(tables) == profile(gold)
    for column in copies.TEXTS:
        old, new = (g["DimCustomer"].select(column) for g in (gold, tables))
        assert old.distinct().count() == new.distinct().count() and old.where(f"{column} IS NOT NULL").intersect(new).count() == 0
    total = [g["FactTransaction"].groupBy("BranchID", "TransactionDate", "Amount", "TransactionType").count() for g in (gold, tables)]
    assert total[0].exceptAll(total[1]).count() == 0
