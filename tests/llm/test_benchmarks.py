"""Benchmark passages against a search of every window in every document."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerstack.llm import benchmarks


def _words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        size = min(len(item), benchmarks.WINDOW)
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item_id)
    return len(words), len(hit), sorted(found)


def _longest(text, items):
    words, best = _words(text), 0
    for _, item in items:
        item = _words(item)
        least = min(len(item), benchmarks.WINDOW)
        for i in range(len(words)):
            for j in range(len(item)):
                n = 0
                while i + n < len(words) and j + n < len(item) and words[i + n] == item[j + n]:
                    n += 1
                if item and n >= least:
                    best = max(best, n)
    return best


@pytest.fixture(scope="module")
def tables(spark):
    rnd = random.Random(5)

    def text(size, kinds=40):  # made-up words, few enough to repeat
        return "".join(rnd.choice(["w", "W", "é"]) + str(rnd.randrange(kinds)) + rnd.choice([" ", ", ", "\n", "-"]) for _ in range(size))

    items = [(i, text(rnd.randrange(1, 45))) for i in range(3, 30)]
    items += [(30, None), (31, ""), (32, "?!"), (33, items[0][1]), (34, "W1 w2"), (34, "W1 w2")]
    texts = [None, "", "w1 W2", "w1", "a" * 70_000]
    for _ in range(60):
        a, b = rnd.choice(items)[1] or "", rnd.choice(items)[1] or ""
        texts.append(text(rnd.randrange(30)) + a[rnd.randrange(len(a) + 1):] + " " + b[:rnd.randrange(len(b) + 1)] + text(rnd.randrange(30)))
    docs = [(i, t, "x") for i, t in enumerate(texts)]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string, item_id string"), \
        spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("at_a_time", [1 << 20, 50])
def test_equals_search_of_all_windows(tables, monkeypatch, at_a_time):
    import pyarrow as pa

    docs, items, _, benchmark = tables
    monkeypatch.setattr(benchmarks, "SORTED_AT_A_TIME", at_a_time)  # many small parts give the same
    files = benchmarks.stored(benchmark.distinct(), "benchmark-texts").inputFiles()
    found = benchmarks._search(pa.array([d[1] for d in docs]), files).to_pylist()
    for (_, text, _), row in zip(docs, found, strict=True):
        assert (row["n_words"], row["n_hit"], sorted(row["items"])) == _expected(text, items)
        assert row["longest"] == _longest(text, items)


def test_removes_only_affected_documents(tables):
    docs, items, documents, benchmark = tables
    kept = benchmarks.without_benchmark_passages(documents, benchmark).select("doc_id").collect()
    assert {r.doc_id for r in kept} == {i for i, text, _ in docs if not _expected(text, items)[1]}
    assert benchmarks.without_benchmark_passages(documents, benchmark.limit(0)).count() == len(docs)
    assert benchmarks.without_benchmark_passages(documents.limit(0), benchmark).count() == 0
    place = documents.select("text", benchmarks.benchmark_passages(benchmark)("text").alias("f")).where(F.col("f.longest") > 0).first()
    item = dict(items)[place.f.longest_item]
    assert " ".join(_words(place.text)[place.f.longest_start:][:place.f.longest]) in " ".join(_words(item))
