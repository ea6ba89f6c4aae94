"""Every corpus operator on nulls, empty and repeated rows, clashing columns and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerstack.llm import credentials, language, near_copies, packing, pieces, quality, repeats, token_files, vectors, warc

SCHEMA = "doc_id long, text string, lang string, source string, row string, class_id int"


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(6)
    long = " ".join(f"w{rnd.randrange(900)}" for _ in range(400))  # made-up words
    texts = [long, long + " end", None, "", "a b", "a b", "1 2 3", "Ünï " * 200]
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None)], SCHEMA)


def test_token_pieces_and_files(docs):
    placed = packing.pack(packing.token_pieces(docs, 2)).collect()
    assert {r.doc_id for r in placed} == {None, *range(8)}
    assert len({(r.sequence_id, r.offset) for r in placed}) == len(placed)
    read = token_files.read_token_files(token_files.write_token_files(docs, 1)).orderBy("start").collect()
    assert [r.doc_id for r in read] == [None, 0, 1, 2, 3, 4, 4, 5, 6, 7]
    assert read[3].n_tokens == read[4].n_tokens == 1
    assert packing.pack(packing.token_pieces(docs.limit(0), 2)).count() == 0


def test_copies_and_repeats(docs):
    rows = near_copies.near_copy_classes(docs).select("doc.doc_id", "class_id", "kept").collect()
    classes = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == 10 and classes[1] == 0 and classes[3] == 2 and classes[5] == 4
    assert sum(r.kept for r in rows) == len(set(classes.values()))
    left = {r.doc_id: (r.n_bytes, len(r.kept), r.n_spans) for r in repeats.remove_repeats(docs).select("doc.*", "n_bytes", "kept", "n_spans")
            .drop("row", "class_id").collect()}
    assert left[0][1:] == (0, 1) and left[1][1:] == (4, 1) and left[2] == (0, 0, 0) and left[7][1:] == (0, 1)


def test_row_by_row_operators(docs):
    found = {r.doc_id: r for r in docs.select("doc_id", language.language_of(language.learn_languages(docs))("text").alias("x")).collect()}
    assert found[0].x.lang == "en" and found[2].x.lang == found[6].x.lang == "und"
    spans = credentials.secrets_in()("text")
    assert docs.where(F.size(spans) > 0).count() == 0
    same = pieces.encode_pieces(docs).join(docs.select("doc_id", "text").distinct(), "doc_id")
    assert same.where(F.col("decoded") != F.coalesce("text", F.lit(""))).count() == 0
    judged = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert judged[0].kept and judged[2].base_failed and judged[7].base_failed and judged[7].n_repeat_words == 200


def test_vectors_and_archives(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [1.0]), (2, [2.0, 0.1])]
    out = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in out) == [
        (1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 0, 6)]
    page = "<p>é</p>" * 40
    pages = spark.createDataFrame([(2, "u", page), (1, None, page), (3, "a\nb", None), (4, "v", "x")], "page_id long, url string, html string")
    read = warc.read_archives(warc.write_archives(pages), split_bytes=64).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in read) == [
        (1, "response", None, 360), (2, "revisit", 1, 360), (3, "response", None, 0), (4, "response", None, 1)]
