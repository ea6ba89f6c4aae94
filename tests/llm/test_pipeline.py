"""The corpus pipeline's stages."""

import numpy as np

import corpus_pipeline
from ledgerstack.llm import tokens


def test_sequences_hold_every_documents_ids(spark):
    texts = {1: "one two three", 2: "word " * 1500 + "end", 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect()
    encoder = tokens.word_encoder(tokens.tokenizer_json(None, "byte_bpe_50k.json"))
    for doc_id, ids in zip(texts, encoder.encode(list(texts.values())), strict=True):
        held = b"".join(r.ids for r in rows if r.doc_id == doc_id)
        assert np.frombuffer(held, "<u4").tolist() == [*ids, 2]
    assert all(r.sequence_id >= 0 and r.offset + r.length <= 1024 for r in rows)


def test_repeated_passages_of_over_50_words_are_cut(spark):
    def words(name, n):  # made-up words
        return " ".join(f"{name}{i}" for i in range(n))

    long, short, signs = words("a", 51), words("b", 50), "".join(chr(0x4E00 + i) for i in range(60))
    assert len(long) < 400
    texts = [f"one {long}\nend", f"two {short} {words('c', 9)}", f"{words('d', 70)} {long.replace(' ', '  ')}",
             f"{short} three", f"x{signs}y", f"{signs} z", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = [r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()]
    assert left == ["one end", texts[1], words("d", 70) + " ", texts[3], "xy", "z", "", ""]


def test_stages_keep_unlabelled_texts_and_clashing_columns(spark):
    rows = [(1, "plain words", None, 11, 1), (2, None, None, None, 2), (2, None, None, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int, left int")
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, "")
        assert found.schema == docs.schema, name
        assert found.count() == (2 if name == "near copies" else 3), name
        assert stage(spark, docs.limit(0), "").count() == 0, name
