"""The corpus pipeline: from raw documents to sequences of token ids for training.

``run(spark, folder)`` applies the stages to the folder's ``documents`` table. Each stage
takes the documents that the one before it kept, as a DataFrame read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstack.llm import credentials, language, near_copies, packing, repeats
from ledgerstack.session import stored


def _with_text(docs: DataFrame, text: Column, row: str = "") -> DataFrame:
    """The columns of ``docs``, or of its struct ``row``, with another text and its length where one is stated."""
    fields = docs.schema[row].dataType if row else docs.schema
    changed = {"text": text, "n_chars": F.length(text)}
    return docs.select([changed.get(f.name, F.col(f"{row}.`{f.name}`" if row else f"`{f.name}`")).cast(f.dataType).alias(f.name)
                        for f in fields])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without a letter go.

    Without any labelled document there is nothing to tell languages by, and all are kept.
    """
    model = language.learn_languages(docs)
    return docs.where(language.language_of(model)("text")["lang"] != language.UNKNOWN) if model.languages else docs


def keep_one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_copies.near_copy_classes(docs).where("kept").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of over 50 words or 400 bytes that occur elsewhere too; none is dropped."""
    found = repeats.remove_repeats(docs, repeats.LONG_STRING, repeats.OVER_50_WORDS, as_text=True)
    return _with_text(found, F.col("kept"), "doc")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by its kind."""
    return _with_text(docs, credentials.without_secrets(credentials.learn_words(docs))("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, and each piece's place in sequences of 1024 ids."""
    return packing.pack(packing.token_pieces(docs, end_id=2))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_copy),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``, each written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
