"""Corpus jobs over a folder of Parquet tables; each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstack.llm import (
    benchmarks, credentials, language, near_copies, packing, periods, pieces, quality, repeats, token_files, vectors, warc)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of at most 1024 ids."""
    pieces = packing.token_pieces(_table(spark, source_dir, "documents"), end_id=2)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' ids to bit-packed files and report what the files hold."""
    files = token_files.write_token_files(_table(spark, source_dir, "documents"), end_id=1)
    return token_files.read_token_files(files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def linked_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """All vectors with the number of others at a cosine of 0.9 or more, and their group."""
    return vectors.near_duplicate_vectors(_table(spark, source_dir, "embeddings"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report each record as read back."""
    files = warc.write_archives(_table(spark, source_dir, "pages"))
    return warc.read_archives(files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language by a model learnt from three quarters of the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.mixture")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets of every document: counts and a digest of the fixed forms, and all spans."""
    docs = _table(spark, source_dir, "documents")
    found = docs.select("doc_id", credentials.secrets_in(credentials.learn_words(docs))("text").alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def listed(*kinds: str) -> Column:
        return F.array_join(F.transform(of(*kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in credentials.KINDS],
        F.sha2(listed("assign", "access", "hex"), 256).alias("base_sha256"), listed(*credentials.KINDS).alias("spans"))


def sentence_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document in sentence pieces: their number, and checksums of the ids and of the decoded text."""
    return pieces.encode_pieces(_table(spark, source_dir, "documents")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return quality.judge_quality(_table(spark, source_dir, "documents"))


def near_copy_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's class of near copies, named by its smallest ``doc_id``."""
    return near_copies.near_copy_classes(_table(spark, source_dir, "documents")).select(
        "doc.doc_id", "class_id", "kept")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur elsewhere too."""
    found = repeats.remove_repeats(_table(spark, source_dir, "documents"))
    return found.select("doc.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands word for word in benchmark texts, and in which of them."""
    find = benchmarks.benchmark_passages(_table(spark, source_dir, "benchmark"))
    found = _table(spark, source_dir, "documents").select("doc_id", find("text").alias("found"))
    ids = F.array_sort(F.transform(F.array_distinct("found.items"), lambda i: i.cast("string")))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.longest", "found.longest_start", "found.longest_item")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Every document's longest periodic run, and digests of all its runs and of what is left without them."""
    found = docs.select("doc_id", periods.periodic_runs()("text").alias("found"))
    longest = F.array_max(F.transform("found.runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    listed = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        found.withColumn("longest", longest)
        .select("doc_id", F.size("found.runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
                "longest.length", (-F.col("longest.shorter")).alias("period"),
                F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
        .withColumn("exponent_milli", F.expr("1000 * length div period")))
