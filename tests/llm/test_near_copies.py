from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerstack.llm.near_copies import agreeing_pairs, near_copy_classes, probability_jaccard, similar_pairs, weighted_shingles


def _similarity(a, b):
    """Probability Jaccard by its definition, from two texts' words."""
    x, y = (Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (a, b))
    return sum(1 / sum(max(x[k] / x[i], y[k] / y[i]) for k in x | y) for i in x.keys() & y.keys())


def _changed(r, words, changes):
    words = list(words)
    for at in r.choice(len(words), changes, replace=False):
        words[at] = f"new{r.integers(10**6)}"
    return words


def _texts(r):
    """Made-up texts: copies of a few with more or fewer changed words, some with repeated passages."""
    texts = []
    for k in range(6):
        base = [f"w{x}" for x in r.integers(0, 500, 150)]
        base += base[:40] if k % 2 else []
        texts += [base] + [_changed(r, base, int(r.integers(1, 7))) for _ in range(12)]
    return texts


def test_similar_pairs_match_the_definition():
    texts = _texts(np.random.default_rng(5))[:40]
    text, shingle, weight = weighted_shingles([" ".join(t) for t in texts])
    packed = [np.repeat(shingle[text == i], weight[text == i]).tobytes() for i in range(len(texts))]
    a, b = np.triu_indices(len(texts), 1)
    expected = [_similarity(texts[i], texts[j]) >= 0.8 for i, j in zip(a, b, strict=True)]
    assert 0 < sum(expected) < len(expected)
    assert similar_pairs(packed, a, b).tolist() == expected
    assert similar_pairs(packed, a[:0], b[:0]).tolist() == []
    i, j = text == 13, text == 14
    assert probability_jaccard((shingle[i], weight[i]), (shingle[j], weight[j])) == pytest.approx(_similarity(texts[13], texts[14]))


def test_classes_match_a_comparison_of_all_pairs(spark):
    texts = _texts(np.random.default_rng(6))
    label = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if label[i] != label[j] and _similarity(texts[i], texts[j]) >= 0.8:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    assert 6 < len(set(label)) < len(texts)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.class_id, r.kept) for r in near_copy_classes(docs).select("doc.doc_id", "class_id", "kept").collect()}
    assert found == {i: (c, i == c) for i, c in enumerate(label)}


def test_texts_without_spaces_have_near_copies(spark):
    r = np.random.default_rng(7)
    text = "".join(map(chr, r.integers(0x4E00, 0x9000, 1000)))  # made-up text of Chinese characters
    other = "".join(map(chr, r.integers(0x4E00, 0x9000, 1000)))
    docs = spark.createDataFrame([(1, text), (2, text + "。"), (3, other)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copy_classes(docs).select("doc.doc_id", "class_id").collect()} == {1: 1, 2: 1, 3: 3}


def test_agreeing_pairs_match_a_comparison_of_all_pairs():
    r = np.random.default_rng(3)
    base = r.integers(0, 2**32, 120, np.uint32)
    # made-up sketches, each sharing between 70 and 100 % of its registers with one base
    changed = r.random((60, 120)) < r.uniform(0, 0.3, 60)[:, None]
    sketch = np.where(changed, r.integers(0, 2**32, (60, 120), np.uint32), base)
    group = r.integers(0, 4, 60)
    agree = (sketch[:, None] == sketch[None]).sum(2)
    expected = {(i, j) for i in range(60) for j in range(i + 1, 60) if group[i] != group[j] and agree[i, j] >= 78}
    maybe = {(i, j) for i in range(60) for j in range(i + 1, 60) if group[i] != group[j] and agree[i, j] >= 74}
    assert 0 < len(expected) < 60 * 59 / 2

    inside = agreeing_pairs(group, sketch, np.arange(60), None)
    assert expected <= set(zip(*map(np.ndarray.tolist, inside))) <= maybe
    across = set(zip(*map(np.ndarray.tolist, agreeing_pairs(group, sketch, np.arange(30), np.arange(30, 60)))))
    assert {p for p in expected if p[0] < 30 <= p[1]} <= across <= maybe


def test_texts_are_not_sent_to_meet_their_classes(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (None, "g h"), (4, None)], "doc_id long, text string")
    found = near_copy_classes(docs)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.doc.doc_id, r.class_id, r.kept) for r in found.collect()} == {(1, 1, True), (2, 1, False), (None, None, True), (4, 4, True)}
