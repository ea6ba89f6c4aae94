"""Near copies among documents by ProbMinHash sketches of their word shingles.

A shingle's weight is how often the text has it. In each sketch register the shingle whose
exponential arrival comes first wins, heavier ones tending to come earlier, so two registers
agree with the probability Jaccard similarity of the texts. Texts that agree in a whole band
of registers are candidates, and every link rests on the exact similarity of its two texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.llm.repeats import units
from ledgerstack.llm.storage import BesideRows
from ledgerstack.llm.tokens import CHARS_AT_A_TIME, portions
from ledgerstack.llm.vectors import merge_labels
from ledgerstack.llm.words import bounds, text_sizes
from ledgerstack.operators.components import connected_components
from ledgerstack.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 5 registers miss a pair of similarity 0.8 once in 15,000.
BANDS, BAND_REGISTERS = 24, 5
_REGISTERS = BANDS * BAND_REGISTERS
#: Sketches agreeing in fewer registers belong to texts below the similarity, by four deviations.
_LEAST_AGREEMENT = 0.65
_TILE = ["bucket", "row", "group", "block", "low", "high"]
#: Pairs of sketches looked at together.
_PAIRS_AT_A_TIME = 100_000
#: Orders in which a bucket's members are led, and members and bytes of text in a compared block.
_LEADERS, _BLOCK, _BLOCK_BYTES = 8, 1000, 8 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, shingle hash, occurrences) of every distinct shingle, sorted.

    White space parts words, and each Chinese or Japanese character is one. A text of fewer
    than five words is one shingle; one without words has none.
    """
    hashes, n = units([t.encode() for t in texts], in_words=True)
    flat = _mix(hashes[:, 0] + _mix(hashes[:, 1]))
    flat = np.concatenate([flat, np.zeros(SHINGLE_WORDS, np.uint64)])
    text, first = np.repeat(np.arange(len(n)), n), np.cumsum(n) - n
    place = np.arange(len(text)) - first[text]
    keep = (place == 0) | (place <= n[text] - SHINGLE_WORDS)
    at, left = np.flatnonzero(keep), (n[text] - place)[keep]
    shingle = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingle = _mix(shingle + np.where(k < left, flat[at + k], np.uint64(0)) + np.uint64(k + 1))
    text = text[keep]
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])])[:len(text)])
    return text[new], shingle[new], np.diff(np.append(new, len(text)))


def sketches(texts: list[str]) -> np.ndarray:
    """The winning shingle (32 bits of its hash) in every register of each text."""
    text, shingle, weight = weighted_shingles(texts)
    best = np.full(len(texts) * _REGISTERS, np.iinfo(np.uint64).max)
    arrival = np.zeros(len(text))
    round_ = 0
    while len(text):
        round_ += 1
        draw = _mix(shingle + np.uint64(round_ * 0x9E3779B97F4A7C15 % 2**64))
        arrival = arrival - np.log(((draw >> np.uint64(11)) + 0.5) * 2.0**-53) / weight
        register = text * _REGISTERS + (_mix(draw) % np.uint64(_REGISTERS)).astype(np.int64)
        # the upper half orders by time, the lower names the shingle
        entry = (arrival.view(np.uint64) & np.uint64(0xFFFFFFFF00000000)) | (shingle & np.uint64(0xFFFFFFFF))
        np.minimum.at(best, register, entry)
        # later arrivals of a shingle can't win once its time is past every register
        open_ = arrival.view(np.uint64) <= best.reshape(-1, _REGISTERS).max(1)[text]
        text, shingle, weight, arrival = text[open_], shingle[open_], weight[open_], arrival[open_]
    return (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(-1, _REGISTERS)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two weighted sets, each as sorted hashes and their weights.

    Every common element adds 1 over the sum, over all elements, of the larger of the two
    weights relative to its own. With equal weights this is the Jaccard similarity.
    """
    common, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    x, y = a[1][in_a].astype(float), b[1][in_b].astype(float)
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    if not len(common):
        return 0.0
    order = np.argsort(y / x, kind="stable")
    x, y = x[order], y[order]
    low, high = np.cumsum(x), y.sum() - np.cumsum(y)
    return float((1 / ((low + only_a) / x + (high + only_b) / y)).sum())


def similar_pairs(shingles: Sequence[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the texts at places ``a`` and ``b`` reach the similarity.

    ``shingles`` has the sorted hashes of every text, as often as they occur in it. Common
    shingles that both texts have equally often add their share exactly; only where others
    could decide is the similarity computed term by term.
    """
    used, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    sizes = np.array([len(shingles[i]) // 8 for i in used], np.int64)
    flat = np.frombuffer(b"".join(shingles[i] for i in used), np.uint64)
    text = np.repeat(np.arange(len(used)), sizes)
    new = np.flatnonzero(np.append(True, (flat[1:] != flat[:-1]) | (text[1:] != text[:-1]))[:len(flat)])
    weight = np.diff(np.append(new, len(flat)))
    start = np.searchsorted(text[new], np.arange(len(used) + 1))
    distinct, code = np.unique(flat[new], return_inverse=True)
    mine, similar = np.zeros(len(distinct), np.int64), np.zeros(len(a), bool)
    order = np.argsort(a, kind="stable")
    for pairs in np.split(order, np.flatnonzero(np.diff(a[order])) + 1) if len(a) else []:
        i, others = a[pairs[0]], b[pairs]
        own = slice(start[i], start[i + 1])
        mine[code[own]] = weight[own]
        n = start[others + 1] - start[others]
        first = np.cumsum(n) - n
        places = np.arange(n.sum()) + np.repeat(start[others] - first, n)
        x, y = mine[code[places]], weight[places]
        less = np.add.reduceat(np.minimum(x, y), first)
        more = np.add.reduceat(np.maximum(x, y) * (x > 0), first)
        enough = (SIMILARITY - 1e-9) * (sizes[i] + sizes[others] - less)
        similar[pairs] = less >= enough
        for k in np.flatnonzero((less < enough) & (more >= enough)):
            other = slice(start[others[k]], start[others[k] + 1])
            similar[pairs[k]] = probability_jaccard((code[own], weight[own]), (code[other], weight[other])) >= SIMILARITY - 1e-9
        mine[code[own]] = 0
    return similar


def _band_keys(sketch: np.ndarray) -> np.ndarray:
    """The bucket of each band of each sketch."""
    band = np.zeros((len(sketch), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_REGISTERS):
        band = _mix(band + sketch[:, k::BAND_REGISTERS])
    return band.view(np.int64)


def _sketched(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in portions(batch.column(1)):
                found = sketches(texts)
                filled = [bool(t.strip(" \t\n\v\f\r")) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)),
                     pa.array([b if f else [] for b, f in zip(_band_keys(found), filled, strict=True)], pa.list_(pa.int64())),
                     pa.array([x.tobytes() for x in found], pa.binary()),
                     pa.array(text_sizes(batch.column(1).slice(first, len(texts))))], names=["row", "bands", "sketch", "bytes"])

    return docs.select("row", "text").mapInArrow(sketch, "row long, bands array<long>, sketch binary, bytes long")


def _shingled(texts: DataFrame) -> DataFrame:
    """``row`` and the sorted hashes of all shingles of its text, repeats included."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in portions(batch.column(1)):
                text, hashes, weight = weighted_shingles(part)
                flat = np.repeat(hashes, weight)
                cut = np.searchsorted(np.repeat(text, weight), np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)),
                     pa.array([flat[i:j].tobytes() for i, j in zip(cut, cut[1:])], pa.binary())], names=["row", "shingles"])

    return texts.select("row", "text").mapInArrow(shingle, "row long, shingles binary")


def _verified(pairs: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs ``a``, ``b`` whose texts reach the similarity, and the texts of all pairs."""
    pairs = stored(pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "candidate-copies")
    needed = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
    texts = stored(texts.where(BesideRows(needed, "candidates").known("row")).select("row", "text"), "candidate-texts")
    both = (pairs.join(texts.select(F.col("row").alias("a"), F.col("text").alias("x")), "a")
            .join(texts.select(F.col("row").alias("b"), F.col("text").alias("y")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, x, y = batch.columns
            keep = []
            for first, last in bounds(text_sizes(x) + text_sizes(y), CHARS_AT_A_TIME):
                size = last - first
                rows = np.concatenate([side.slice(first, size).to_numpy() for side in (a, b)])
                _, once, at = np.unique(rows, return_index=True, return_inverse=True)
                text, shingle, weight = weighted_shingles(
                    [(x if i < size else y)[first + i % size].as_py() for i in once.tolist()])
                cut = np.searchsorted(text, np.arange(len(once) + 1))
                sets = [(shingle[i:j], weight[i:j]) for i, j in zip(cut, cut[1:])]
                keep += [probability_jaccard(sets[i], sets[j]) >= SIMILARITY - 1e-9 for i, j in zip(at[:size], at[size:])]
            kept = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([a.filter(kept), b.filter(kept)], names=["a", "b"])

    return stored(both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"), "near-copies"), texts


def agreeing_pairs(group: np.ndarray, sketch: np.ndarray, first: np.ndarray,
                   second: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Places of members of different groups whose sketches could reach the similarity.

    Compares every place in ``first`` with every one in ``second``, or with the later ones in
    ``first`` where ``second`` is None.
    """
    others, least = first if second is None else second, int(np.ceil(_LEAST_AGREEMENT * _REGISTERS))
    # one byte of a register tells two shingles apart but once in 256 times
    sketch = sketch.view(np.uint8)[:, ::4]
    columns = np.ascontiguousarray(sketch[others].T)
    a, b = [], []
    for k, i in enumerate(first):
        later = k + 1 if second is None else 0
        agree = (columns[:, later:] == sketch[i][:, None]).view(np.uint8).sum(0, dtype=np.uint8)
        near = others[later:][agree >= least]
        near = near[group[near] != group[i]]
        if len(near):
            a.append(np.full(len(near), i))
            b.append(near)
    return (np.concatenate(a), np.concatenate(b)) if a else (first[:0], first[:0])


def _pairs_in(frame: pd.DataFrame, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of members of different groups in one tile whose sketches could reach the similarity.

    A pair belongs to the bucket of its first common band alone.
    """
    group, bucket, block, low, high = (frame[c].to_numpy() for c in ("group", "bucket", "block", "low", "high"))
    sketch = np.frombuffer(b"".join(frame["sketch"]), np.uint32).reshape(-1, _REGISTERS)
    keys, found = _band_keys(sketch), [np.zeros((2, 0), np.int64)]
    for i, j in zip(starts, np.append(starts[1:], len(frame)), strict=True):
        in_low = block[i:j] == low[i]
        first, second = i + np.flatnonzero(in_low), None if low[i] == high[i] else i + np.flatnonzero(~in_low)
        pairs = np.stack(agreeing_pairs(group, sketch, first, second))
        for some in range(0, pairs.shape[1], _PAIRS_AT_A_TIME):
            a, b = part = pairs[:, some:some + _PAIRS_AT_A_TIME]
            found.append(part[:, keys[a, (keys[a] == keys[b]).argmax(1)] == bucket[i]])
    a, b = np.concatenate(found, 1)
    return a, b


def _paired(frame: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """The members of tiles that are in any pair there."""
    return frame.iloc[np.unique(np.concatenate(_pairs_in(frame, starts)))][_TILE]


def _links(frame: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Links between groups with similar texts, fewer than there are groups."""
    a, b = _pairs_in(frame, starts)
    near = similar_pairs(frame["shingles"].to_numpy(), a, b)
    names, member = np.unique(frame["group"].to_numpy(), return_inverse=True)
    label = merge_labels(np.arange(len(names)), member[a[near]], member[b[near]])
    joined = np.flatnonzero(label != np.arange(len(names)))
    return pd.DataFrame({"a": names[joined], "b": names[label[joined]]})


def _by_tile(tiles: DataFrame, work: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """``work`` on whole tiles, many small ones at a time; it also gets where each begins."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for frame in frames:
            frame = frame if waiting is None else pd.concat([waiting, frame], ignore_index=True)
            key = frame[["bucket", "low", "high"]].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(1)])[:len(frame)])
            if len(starts) > 1:
                yield work(frame.iloc[:starts[-1]], starts[:-1])
                frame = frame.iloc[starts[-1]:]
            waiting = frame
        if waiting is not None and len(waiting):
            yield work(waiting, np.array([0]))

    return tiles.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high").mapInPandas(compare, schema)


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """``doc`` (its columns), ``class_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    A class holds all texts linked by a similarity of at least 0.8, directly or through
    others; its id is the smallest ``doc_id`` in it, and one row with that id is kept. Equal
    texts always share a class, those without a word or null (taken as empty) too.

    Candidates are first compared with a few leaders of their bucket, which joins large
    groups of copies without comparing all their pairs. Whatever then still shares a bucket
    but no group is compared exhaustively, so no link between groups is lost.
    """
    held = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                              F.monotonically_increasing_id().alias("row")), "documents")
    texts = held.select("row", F.coalesce("doc.text", F.lit("")).alias("text"))
    keyed = stored(held.select("row", F.col("doc.doc_id").alias("id"),
                               F.unhex(F.md5(F.coalesce("doc.text", F.lit("")))).alias("key")), "text-keys")
    firsts = stored(keyed.groupBy("key").agg(F.min("row").alias("first")), "distinct-texts")
    sketched = stored(_sketched(texts).join(firsts.select(F.col("first").alias("row")), "row", "left_semi"), "sketches")
    members = sketched.select("row", "bytes", F.explode("bands").alias("bucket"))
    mask = F.element_at(F.array(*[F.lit(m) for m in _MASKS]), (F.pmod("bucket", F.lit(_LEADERS)) + 1).cast("int"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.col("row").bitwiseXOR(mask)).alias("least")).where("n > 1")
    shared = stored(shared.select("bucket", F.col("least").bitwiseXOR(mask).alias("leader")), "shared-buckets")
    members = stored(members.join(shared, "bucket"), "bucket-members")
    links, texts = _verified(members.select(F.col("row").alias("a"), F.col("leader").alias("b")), texts)

    groups = stored(connected_components(links), "copy-groups")
    grouped = stored(members.join(groups.withColumnRenamed("node", "row"), "row", "left").select(
        "bucket", "row", "bytes", F.coalesce("component", "row").alias("group")), "grouped-members")
    # blocks are full at a number of members or of bytes
    parts = grouped.groupBy("bucket", "group").agg(
        F.count("*").alias("n"), F.sum(1 / F.lit(_BLOCK) + F.col("bytes") / _BLOCK_BYTES).alias("blocks"))
    mixed = stored(parts.groupBy("bucket").agg(F.max(F.struct("n", "group", "blocks")).alias("largest"), F.sum("n").alias("all"),
                                               F.sum("blocks").alias("blocks")).where("largest.n < all")
                   .select("bucket", F.col("largest.group").alias("largest"), F.ceil("largest.blocks").alias("large_blocks"),
                           F.greatest(F.lit(1), F.ceil(F.col("blocks") - F.col("largest.blocks"))).alias("other_blocks")), "mixed-buckets")
    inside = F.col("group") == F.col("largest")
    spot = F.xxhash64("row")
    block = F.when(inside, F.pmod(spot, "large_blocks")).otherwise(F.col("large_blocks") + F.pmod(spot, "other_blocks"))
    # members of the largest group meet the others only, never each other
    partner = F.explode(F.sequence(F.when(inside, F.col("large_blocks")).otherwise(F.lit(0).cast("long")),
                                   F.col("large_blocks") + F.col("other_blocks") - 1))
    tiles = (grouped.join(mixed, "bucket").select("bucket", "row", "group", block.alias("block"), partner.alias("partner"))
             .select("bucket", "row", "group", "block", F.least("block", "partner").alias("low"),
                     F.greatest("block", "partner").alias("high")))
    # texts are sent only for members whose sketches resemble another's
    sketched = sketched.select("row", "sketch")
    paired = stored(_by_tile(tiles.join(sketched, "row"), _paired, ", ".join(f"{c} long" for c in _TILE)), "paired-members")
    contents = stored(_shingled(texts.join(paired.select("row").distinct(), "row", "left_semi")).join(sketched, "row"), "shingles")
    more = stored(_by_tile(paired.join(contents, "row"), _links, "a long, b long"), "group-links")

    if not more.isEmpty():
        groups = stored(connected_components(links.union(more)), "copy-groups")
    rows = keyed.join(firsts, "key").select("row", "id", "first")
    rows = stored(rows.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "row", "id", F.coalesce("component", "first").alias("component")), "document-classes")
    named = stored(rows.groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("least")), "class-ids")
    classes = rows.join(named, "component").select(
        "row", F.col("least.id").alias("class_id"), (F.col("row") == F.col("least.row")).alias("kept"))
    beside = BesideRows(classes.select("row", F.col("class_id").cast("string"), "kept"), "classes")

    @F.pandas_udf("class_id string, kept boolean")
    def class_of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lists = beside.reader()
        for rows in parts:
            yield pd.DataFrame([(found["class_id"][0], found["kept"][0]) for found in lists(rows.to_numpy())], columns=["class_id", "kept"])

    kind = held.schema["doc"].dataType["doc_id"].dataType
    return held.select("doc", class_of("row").alias("class")).select("doc", F.col("class.class_id").cast(kind).alias("class_id"), "class.kept")


_MASKS = [int(x) >> 2 for x in _mix(np.arange(1, _LEADERS + 1, dtype=np.uint64))]
