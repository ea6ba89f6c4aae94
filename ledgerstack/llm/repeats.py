"""Removing long strings of bytes or words that occur more than once in a corpus.

A string of 400 bytes is looked up by an anchor inside it: the 64 bytes whose hash is the
smallest in it; one of 51 words, by 8 of them. Equal strings have equal anchors at equal
places, so only strings around a repeated anchor need comparing. Neighbouring strings mostly
share their anchor and form a stretch; a stretch that occurs again as a whole is settled by one
comparison. The others are compared in blocks of neighbouring strings: what all strings of a block
cover, if it occurs again, settles all of them, and what they have in common rules all out if it
does not. Only blocks at the border of a repeat are looked at string by string.

Texts are stored once and never shuffled. What is known about a text is written next to its part of
the table, where the next pass over the texts finds it.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.llm.storage import BesideRows
from ledgerstack.llm.tokens import portions
from ledgerstack.session import Interim, stored


class Passage(NamedTuple):
    """Length of the strings searched for and of their anchors, in bytes or in words."""

    length: int
    anchor: int
    in_words: bool = False


LONG_STRING = Passage(400, 64)
OVER_50_WORDS = Passage(51, 8, in_words=True)
#: Strings compared together before each is looked at.
BLOCK = 16
#: Bytes or words searched at a time, and words hashed at a time, which bounds the memory
#: that a very long text takes.
AT_A_TIME, HASHED_AT_A_TIME = 1 << 19, 1 << 18
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, (2, 256), np.uint64)
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_POSITION = np.uint64(0xFFFFFFFF)


@functools.lru_cache(maxsize=2)
def _powers(size: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64."""
    factor = _FACTORS[which]
    return tuple(np.concatenate([[np.uint64(1)], np.full(size, f, np.uint64)]).cumprod(dtype=np.uint64)
                 for f in (factor, pow(factor, -1, 2**64)))


class RollingHash:
    """Hashes of any substrings of one text, equal for equal substrings wherever they are.

    ``data`` holds bytes, or two hashes of each word.
    """

    def __init__(self, data: np.ndarray, which: int = 0):
        size = 1 << max(20, len(data).bit_length())  # one size for nearly all, so that few are remembered
        powers, self._inverse = _powers(size, which)
        values = _BYTE_VALUES[which][data] if data.ndim == 1 else data[:, which]
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers[:len(data)], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self._sums[end] - self._sums[start]) * self._inverse[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def word_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words in UTF-8 bytes start and end.

    White space parts words. Chinese and Japanese have none, so each of their characters
    counts as a word.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    alone = (data >= 0xE3) & (data <= 0xE9)  # the first of three bytes, U+3000 to U+9FFF
    start = alone.copy()
    start[:1] = True
    start[1:] |= space[:-1]
    start[3:] |= alone[:-3]
    start &= ~space
    last = ~space
    last[:-1] &= space[1:] | start[1:]
    return np.flatnonzero(start), np.flatnonzero(last) + 1


def units(texts: list[bytes], in_words: bool) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, or two hashes of each word, and how many each text has."""
    if not in_words:
        return np.frombuffer(b"".join(texts), np.uint8), np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8)
    start, end = word_places(data)
    hashes = np.empty((len(start), 2), np.uint64)
    for a in range(0, len(start), HASHED_AT_A_TIME):
        some = slice(a, a + HASHED_AT_A_TIME)
        part = data[start[a]:end[some][-1]]
        for which in (0, 1):
            hashes[some, which] = RollingHash(part, which).of(start[some] - start[a], end[some] - start[a])
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return hashes, np.diff(np.searchsorted(start, text_ends), prepend=0)


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    blocks = np.pad(x, (0, -len(x) % width), constant_values=np.iinfo(x.dtype).max).reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    before = np.minimum.accumulate(blocks, 1).reshape(-1)
    return np.minimum(after[:len(x) - width + 1], before[width - 1:len(x)])


def stretches(data: np.ndarray, inside: np.ndarray, passage: Passage) -> tuple[np.ndarray, ...]:
    """Stretches of strings with a common anchor: first start, number of starts, anchor's distance, and hashes.

    Only strings from places where ``inside`` holds count. The hashes are those of the anchor and of all
    that the stretch covers, which also tells the anchor's place in it.
    """
    rolling = RollingHash(data)
    places = np.arange(len(data) - passage.anchor + 1)
    anchors = rolling.of(places, places + passage.anchor)
    # equal hashes: the first place is the anchor
    least = sliding_least((anchors & ~_POSITION) | places.astype(np.uint64), passage.length - passage.anchor + 1)
    anchor = (least & _POSITION).astype(np.int64)
    new = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(np.concatenate([[True], new]))
    size = np.diff(np.append(first, len(anchor)))
    first, size = first[inside[first]], size[inside[first]]
    before = anchor[first] - first
    place = before.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    return first, size, before, anchors[anchor[first]], rolling.of(first, first + size - 1 + passage.length) ^ place


def _all_stretches(docs: DataFrame, passage: Passage) -> DataFrame:
    length = passage.length

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for begin, texts in portions(batch.column(1)):
                data, size = units([t.encode() for t in texts], passage.in_words)
                ends = np.cumsum(size)
                inside = np.repeat(ends, size) - np.arange(len(data)) >= length
                for base in range(0, len(data) - length + 1, AT_A_TIME):
                    # a stretch belongs to the part that it starts in and is seen whole there: cut in two,
                    # its halves would pass for repeats of each other
                    low = max(0, base - 1)
                    part = data[low:base + AT_A_TIME + 2 * length - passage.anchor - 1]
                    found = stretches(part, inside[low:low + len(part) - length + 1], passage)
                    here = (found[0] + low >= base) & (found[0] + low < base + AT_A_TIME)
                    first, n, before, *hashes = (f[here] for f in found)
                    first = first + low
                    text = np.searchsorted(ends, first, "right")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[begin + text]), pa.array(first - (ends - size)[text]), pa.array(n, pa.int32()),
                         pa.array(before, pa.int32()), *(pa.array(h.view(np.int64)) for h in hashes)],
                        names=["row", "start", "size", "before", "anchor", "whole"])

    return docs.select("row", "text").mapInArrow(
        find, "row long, start long, size int, before int, anchor long, whole long")


def _blocks(data: np.ndarray, rolling: RollingHash, base: int, wanted: dict[str, np.ndarray], passage: Passage) -> dict[str, np.ndarray]:
    """The blocks of the ``wanted`` stretches, with hashes of what their strings have in common and cover."""
    start, anchor = (wanted[c] - base for c in ("start", "anchor_at"))
    last = start + wanted["size"] - 1
    nearest, count = (anchor - last) // BLOCK, (anchor - start) // BLOCK - (anchor - last) // BLOCK + 1
    of = np.repeat(np.arange(len(start)), count)
    distance = nearest[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    top = anchor[of] - BLOCK * distance
    low = top - BLOCK + 1
    first, end = np.maximum(low, start[of]), top + passage.length
    # what would reach beyond the text is equal to nothing
    known = (low >= 0) & (end <= len(data))
    # two anchors of one text may have a block in common, which is no repeat
    place = distance * 0x3C79AC492BA7B653
    cover = wanted["kind"][of] * 1_000_003 + first
    cover[known] = rolling.of(low[known], end[known]).view(np.int64) ^ place[known]
    return {"kind": wanted["kind"][of], "lone": wanted["lone"][of], "first": first + base,
            "size": (np.minimum(top, last[of]) - first + 1).astype(np.int32),
            "core": rolling.of(top, low + passage.length).view(np.int64) ^ place, "cover": cover}


def _strings(data: np.ndarray, rolling: RollingHash, base: int, wanted: dict[str, np.ndarray], passage: Passage) -> dict[str, np.ndarray]:
    """Two hashes of each string that starts in the ``wanted`` blocks."""
    size = wanted["size"]
    start = np.repeat(wanted["start"] - base - np.cumsum(size) + size, size) + np.arange(size.sum())
    hashes = [r.of(start, start + passage.length).view(np.int64) for r in (rolling, RollingHash(data, 1))]
    return {"kind": np.repeat(wanted["kind"], size), "open": np.repeat(wanted["open"], size),
            "first": start + base, "s1": hashes[0], "s2": hashes[1]}


def _look_again(interim: Interim, docs: DataFrame, wanted: DataFrame, passage: Passage, look: Callable, schema: str) -> DataFrame:
    """``look`` at the ``wanted`` places of each text, given by ``row``, ``start``, ``size`` and more."""
    beside = BesideRows(wanted, "wanted-places", interim.folder("wanted-places"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = beside.reader()
        for batch in batches:
            found = []
            for text, places in zip(batch.column(1), lists(batch.column(0).to_numpy()), strict=True):
                if places is None:
                    continue
                data, _ = units([text.as_py().encode()], passage.in_words)
                stage = places["start"] // AT_A_TIME
                for i in np.unique(stage):
                    some = {c: v[stage == i] for c, v in places.items()} if stage.any() else places
                    base = max(0, int(some["start"].min()) - BLOCK)
                    part = data[base:int((some["start"] + some["size"]).max()) + passage.length + BLOCK]
                    found.append(look(part, RollingHash(part), base, some, passage))
            if found:
                yield pa.RecordBatch.from_pydict({c: np.concatenate([f[c] for f in found]) for c in found[0]})

    return docs.select("row", "text").mapInArrow(find, schema)


def repeated_starts(docs: DataFrame, passage: Passage = LONG_STRING) -> DataFrame:
    """Where repeated strings start, in bytes or words: ``size`` places from ``start`` on in the text ``row``.

    ``docs`` is a stored table with a ``row`` by ``monotonically_increasing_id`` and a ``text`` that isn't null.
    """
    with Interim(docs.sparkSession) as interim:
        found = interim.stored(_all_stretches(docs, passage), "stretches")
        kinds = interim.stored(found.groupBy("anchor", "whole").agg(
            F.count("*").alias("n"), F.min(F.struct("row", "start", "size", "before")).alias("at")), "distinct-stretches")
        anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("all")).where("all > 1").select("anchor", "kinds")
        common = interim.stored(kinds.join(anchors, "anchor").select(
            "anchor", "whole", "n", "kinds", "at.*", F.monotonically_increasing_id().alias("kind")), "common-stretches")
        whole = found.join(common.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select("row", "start", "size")

        # around an anchor with several kinds of stretches, any two of them may share some strings
        blocks = interim.stored(_look_again(interim, docs, common.where("kinds > 1").select(
            "row", "start", "size", "kind", (F.col("start") + F.col("before")).alias("anchor_at"), (F.col("n") == 1).alias("lone")),
            passage, _blocks, "kind long, lone boolean, first long, size int, core long, cover long"), "blocks")
        covers = interim.stored(blocks.groupBy("core", "cover").agg(F.count("*").alias("n"), F.min(F.struct("kind", "first", "size", "lone")).alias("at")), "covers")
        again = blocks.where("lone").join(covers.where("n > 1").select("core", "cover"), ["core", "cover"]).select("kind", "first", "size")
        unsettled = (F.col("n") == 1) & F.col("at.lone")
        cores = covers.groupBy("core").agg(F.count("*").alias("covers"), F.max(unsettled).alias("open")).where("covers > 1 AND open").select("core")
        border = covers.join(cores, "core").select("at.kind", F.col("at.first").alias("start"), "at.size", unsettled.alias("open"))
        strings = interim.stored(_look_again(interim, docs, border.join(common.select("kind", "row"), "kind"), passage, _strings,
                                             "kind long, open boolean, first long, s1 long, s2 long"), "border-strings")
        twice = strings.groupBy("s1", "s2").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        single = strings.where("open").join(twice, ["s1", "s2"]).select("kind", "first", F.lit(1).alias("size"))
        partly = again.union(single).join(common.select("kind", "row"), "kind").select("row", "first", "size")
        return stored(whole.union(partly), "repeated-starts")


def _covered(found: dict[str, np.ndarray], length: int, size: int) -> np.ndarray:
    """Which of a text's ``size`` bytes or words lie in the repeated strings of ``found``."""
    edge = np.zeros(size + 1, np.int64)
    start = found["start"]
    np.add.at(edge, start, 1)
    np.add.at(edge, start + found["size"] - 1 + length, -1)
    return np.cumsum(edge[:-1]) > 0


def _kept(text: bytes, found: dict[str, np.ndarray] | None, passages: tuple[Passage, ...]) -> tuple[bytes, int]:
    """What is left of a text, and the number of gaps."""
    if found is None:
        return text, 0
    data = np.frombuffer(text, np.uint8)
    gone = np.zeros(len(data), bool)
    for i, passage in enumerate(passages):
        here = {c: v[found["passage"] == i] for c, v in found.items()}
        if len(here["start"]) and passage.in_words:
            words, _ = word_places(data)
            gone[words[0]:] |= np.repeat(_covered(here, passage.length, len(words)), np.diff(words, append=len(data)))
        elif len(here["start"]):
            gone |= _covered(here, passage.length, len(data))
    return data[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def remove_repeats(docs: DataFrame, *passages: Passage, as_text: bool = False) -> DataFrame:
    """What is left of every row of ``docs``: ``doc`` (its columns), ``n_bytes``, ``n_spans``, ``kept``.

    ``kept`` is the UTF-8 text without every byte that lies in a string of 400 bytes starting
    anywhere else too, in the same text or another; ``n_spans`` counts the gaps. ``passages``
    names other lengths, and what any of them finds is cut. Words are compared without the
    white space between them and go with that after them. With ``as_text``, ``kept`` is text again, without
    characters that were cut in two. A null text counts as empty. Repeated rows are texts of their own, so long ones lose everything.
    """
    held = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                              F.monotonically_increasing_id().alias("row")), "documents")
    text = F.coalesce("doc.text", F.lit(""))
    passages = passages or (LONG_STRING,)
    found = [repeated_starts(held.select("row", text.alias("text")), p).withColumn("passage", F.lit(i))
             for i, p in enumerate(passages)]
    beside = BesideRows(functools.reduce(DataFrame.union, found), "cuts")

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_spans long")
    def cut(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        lists = beside.reader()
        for texts, rows in parts:
            out = [_kept(t.encode(), found, passages) for t, found in zip(texts, lists(rows.to_numpy()), strict=True)]
            yield pd.DataFrame([(k.decode("utf-8", "ignore"), n) for k, n in out] if as_text else out, columns=["kept", "n_spans"])

    return (held.select("doc", cut(text, "row").alias("cut"))
            .select("doc", F.octet_length(F.coalesce("doc.text", F.lit(""))).cast("long").alias("n_bytes"),
                    "cut.n_spans", "cut.kept"))
