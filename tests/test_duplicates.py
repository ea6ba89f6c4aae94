"""Pairs of nearly equal names against a comparison of all pairs."""

import itertools
import random

from ledgerstack.operators.duplicates import duplicate_candidates


def _distance(a, b):
    """0, 1, or 2 for anything further apart."""
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    if len(long) == len(short):
        return 1 if sum(x != y for x, y in zip(a, b, strict=True)) == 1 else 2
    return 1 if any(long[:i] + long[i + 1:] == short for i in range(len(long))) else 2


def test_equals_comparison_of_all_pairs(spark):
    rnd = random.Random(7)
    names = ["".join(rnd.choice("AÉB ") for _ in range(rnd.randrange(5))) for _ in range(120)] + [None, "ANA ROE", " ANA ROE ", "ANNA ROE"]
    rows = [(i, n, rnd.choice(["X", "Y", None]), rnd.choice(["N", None])) for i, n in enumerate(names)]  # made-up customers
    expected = sorted(
        (a[0], b[0], _distance(a[1].strip(" "), b[1].strip(" "))) for a, b in itertools.combinations(rows, 2)
        if a[2] and a[2:] == b[2:] and (a[1] or "").strip(" ") and (b[1] or "").strip(" ") and _distance(a[1].strip(" "), b[1].strip(" ")) < 2)
    df = spark.createDataFrame(rows, "CustomerID long, CustomerName string, CityName string, StateName string")
    assert sorted(map(tuple, duplicate_candidates(df).collect())) == expected and len(expected) > 50
