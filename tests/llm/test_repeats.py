"""Removed repeats against a comparison of all strings of all texts."""

import random
from collections import Counter

import pytest

from ledgerstack import session
from ledgerstack.llm import repeats


def _texts(rnd):
    """Made-up texts that share passages of many lengths, with and without edits."""
    passages = ["".join(rnd.choice("abcdé \n") for _ in range(rnd.choice([399, 401, 450, 900, 2500]))) for _ in range(12)]
    texts = [None, "", "x" * 900, "ab" * 300, passages[0], passages[0]]
    for _ in range(70):
        text = ""
        for _ in range(rnd.randrange(1, 5)):
            passage = rnd.choice(passages)
            start = rnd.randrange(len(passage)) if rnd.random() < 0.5 else 0
            text += passage[start:start + rnd.randrange(300, 2500)] + "".join(rnd.choice("efg ") for _ in range(rnd.choice([0, 1, 30, 500])))
        at = rnd.randrange(len(text))
        texts.append(text[:at] + rnd.choice(["", "Z", "long insertion "]) + text[at + rnd.randrange(2):])
    return texts


def _expected(texts, length=400):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        out.append((bytes(b for b, g in zip(d, gone, strict=True) if not g),
                    sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparison_of_all_strings(spark, seed):
    texts = _texts(random.Random(seed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = repeats.remove_repeats(docs).select("doc.doc_id", "kept", "n_spans").collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in found} == dict(enumerate(_expected(texts)))


def test_long_texts_are_no_repeats_of_themselves(spark):
    rnd = random.Random(3)
    texts = [rnd.randbytes(450_000).hex() for _ in range(2)] + [rnd.randbytes(700).hex() for _ in range(600)]  # made-up texts
    texts.append("before " + texts[0][524_000:525_000] + " after")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = repeats.remove_repeats(docs).select("doc.doc_id", "kept").collect()
    kept = {r.doc_id: r.kept.decode() for r in found}
    assert kept == dict(enumerate(texts)) | {0: texts[0][:524_000] + texts[0][525_000:], len(texts) - 1: "before  after"}


def test_words_of_passages(spark):
    rnd = random.Random(4)
    words = [f"w{rnd.randrange(500)}" for _ in range(400)]  # made-up words
    texts = [" ".join(words[:120]), "before " + "\n".join(words[30:90]) + " after", " ".join(words[200:250]), "x " + " ".join(words[200:250])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.kept.decode().split() for r in repeats.remove_repeats(docs, repeats.OVER_50_WORDS).select("doc.doc_id", "kept").collect()}
    assert kept == {0: words[:30] + words[90:120], 1: ["before", "after"], 2: words[200:250], 3: ["x", *words[200:250]]}
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_interim_tables_are_deleted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_folder", lambda spark: str(tmp_path))
    docs = spark.createDataFrame([(1, "x" * 500 + "y" * 500), (2, "z" + "x" * 500)], "doc_id long, text string")
    assert [r.n_spans for r in repeats.remove_repeats(docs).orderBy("doc.doc_id").collect()] == [1, 1]
    assert {f.name.rsplit("-", 1)[0] for f in (tmp_path / "scratch").iterdir()} == {"documents", "repeated-starts", "cuts"}
