"""Periodic runs against a comparison of all words at all distances."""

import random

import numpy as np
import pytest

from ledgerstack.llm import periods, queries


def _expected(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return {(*k, p) for k, p in found.items()}


def _fibonacci(size):
    a, b = [0], [0, 1]
    while len(b) < size:
        a, b = b, b + a
    return b[:size]


def _nested(rnd):
    words = [rnd.randrange(3) for _ in range(rnd.randrange(1, 4))]
    while len(words) < 150:
        words = words * rnd.randrange(1, 9) + [rnd.randrange(3) for _ in range(rnd.randrange(3))]
    return words[:400]


def _touching(rnd):
    """Stretches of one short period that meet out of step, which makes long periods."""
    inner = [rnd.randrange(2) for _ in range(rnd.randrange(1, 4))]
    parts = [(inner * 120)[:rnd.randrange(1, 120)] for _ in range(3)]
    return (parts[0] + parts[1]) * 2 + parts[2][::-1]


CASES = {
    "two words": lambda rnd: [rnd.randrange(2) for _ in range(300)],
    "fibonacci": lambda rnd: _fibonacci(rnd.randrange(100, 300)),
    "nested": _nested,
    "touching": _touching,
    "long period": lambda rnd: [rnd.randrange(60) for _ in range(9)] + [rnd.randrange(60) for _ in range(rnd.randrange(20, 150))] * 3,
}


@pytest.mark.parametrize("case", CASES)
def test_finds_every_run(case):
    rnd = random.Random(case)
    for _ in range(40):
        words = CASES[case](rnd)
        found = periods.find_runs(np.array(words, np.int64), len(words))
        assert set(zip(*(x.tolist() for x in found), strict=True)) == _expected(words)


def test_texts_apart_and_odd_rows(spark):
    # made-up texts; equal neighbours must not form a run together
    texts = ["a b c " * 5 + "x y", "a b c " * 2, "a b c " * 3, None, "", " \n", "é " * 12, "q " * 11, "q " * 11, "w" * 100_000]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, runs string").coalesce(1)
    found = {r.doc_id: r.f for r in docs.select("doc_id", periods.periodic_runs()("text").alias("f")).collect()}
    assert {i: [tuple(r) for r in f.runs] for i, f in found.items() if f.runs} == {0: [(0, 15, 3)], 6: [(0, 12, 1)]}
    assert found[0].collapsed == "a b c x y" and found[6].collapsed == "é" and found[7].collapsed == " ".join("q" * 11)
    assert found[3].collapsed == found[4].collapsed == found[5].collapsed == "" and found[9].collapsed == texts[9]
    assert queries.periodic_run_report(docs.limit(0)).count() == 0
    row = queries.periodic_run_report(docs).where("doc_id = 0").first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 15, 3, 5000)
