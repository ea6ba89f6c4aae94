"""Finding documents that hold passages of evaluation benchmarks word for word.

Each task sorts the suffixes of its documents' words and looks up every suffix of every
benchmark text among them by binary search. That yields all places where a document and a
benchmark agree for long enough, and how long they agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.llm.storage import open_folder
from ledgerstack.llm.words import byte_rule, number_words, text_portions
from ledgerstack.session import stored

#: Equal words in a row that count as a copied passage.
WINDOW = 10
#: Benchmark texts looked up at a time, and document words sorted at a time.
ITEMS_AT_A_TIME, SORTED_AT_A_TIME = 20_000, 1 << 20
_LETTERS_AND_DIGITS = byte_rule(bytes(c for c in range(128) if not chr(c).isalnum()), lower=True)


class SuffixArray(NamedTuple):
    """Where the suffixes of ``words`` start, sorted by their first words; ``words`` ends with 0."""

    words: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, depth: int) -> SuffixArray:
        """Sort by ``depth`` words or more, doubling the number of words compared each time."""
        order = np.argsort(words, kind="stable")
        slots, sorted_by = np.arange(len(words)), 1
        keys, rank = words[order], np.empty(len(words) + 1, np.int64)
        rank[-1] = -1
        while True:
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
            slots = slots[~(new & np.append(new[1:], True))]
            if sorted_by >= depth or not len(slots):
                return cls(words, order)
            tied = order[slots]
            keys = rank[tied] * (len(words) + 1) + rank[np.minimum(tied + sorted_by, len(words))] + 1
            by_key = np.argsort(keys, kind="stable")
            order[slots], keys = tied[by_key], keys[by_key]
            sorted_by *= 2

    def _bound(self, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray) -> np.ndarray:
        """First slot from ``low`` to ``high`` whose suffix has at least ``word`` after ``depth`` words."""
        low, high = low.copy(), high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            less = self.words[self.order[middle] + depth] < word[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        return low

    def matches(self, queries: np.ndarray, starts: np.ndarray, sizes: np.ndarray, least: np.ndarray) -> Iterator[tuple]:
        """Longest matches of at least ``least`` words with the suffixes of ``queries`` from ``starts``.

        Yields the number of equal words, the index of each start and the place matched. Each place
        that agrees with a start for long enough comes once, with all the words on which they agree.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.words))
        active, depth = np.arange(len(starts)), 0
        while len(active):
            more = sizes[active] > depth
            word = np.where(more, queries[np.minimum(starts[active] + depth, len(queries) - 1)], -1)
            first = self._bound(low, high, depth, word)
            last = self._bound(first, high, depth, word + 1)
            first, last = np.where(more, first, low), np.where(more, last, low)
            ended = np.flatnonzero((least[active] <= depth) & (last - first < high - low))
            for a, b in ((low[ended], first[ended]), (last[ended], high[ended])):
                count = b - a
                slot = np.repeat(a - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield depth, np.repeat(active[ended], count), self.order[slot]
            left = first < last
            low, high, active, depth = first[left], last[left], active[left], depth + 1


def _items(files: list[str]) -> Iterator[pa.RecordBatch]:
    for file in files:
        system, path = open_folder(file)
        with system.open_input_file(path) as source:
            yield from pq.ParquetFile(source).iter_batches(ITEMS_AT_A_TIME, columns=["item_id", "text"])


def _search(texts: pa.Array, files: list[str]) -> pa.Array:
    """What the documents ``texts`` share with the benchmark texts in ``files``."""
    found = number_words(texts, _LETTERS_AND_DIGITS)
    first = np.append(0, np.cumsum(found.counts + 1))  # a 0 ends each document
    words = np.insert(found.codes.astype(np.int64) + 1, np.cumsum(found.counts), 0)
    edge = np.zeros(len(words) + 1, np.int64)
    ids, pairs, longest = [], [np.empty((2, 0), np.int64)], np.zeros((len(texts), 3), np.int64)
    for batch in _items(files):
        items = number_words(batch.column("text"), _LETTERS_AND_DIGITS)
        known = pc.fill_null(pc.index_in(items.distinct, value_set=found.distinct), -2).to_numpy().astype(np.int64)
        queries, deepest = known[items.codes] + 1, int(items.counts.max(initial=0))
        item = np.repeat(np.arange(len(items.counts)), items.counts)
        left = np.cumsum(items.counts)[item] - np.arange(len(queries))
        least = np.minimum(WINDOW, items.counts)[item]
        start = np.flatnonzero((left >= least) & (queries > 0))
        item = item[start] + sum(map(len, ids))
        ids.append(batch.column("item_id"))
        for base in range(0, len(words) if len(start) else 0, SORTED_AT_A_TIME):
            # matches that start in this part end in it, too
            part = np.append(words[base:base + SORTED_AT_A_TIME + deepest], 0)
            for length, query, place in SuffixArray.of(part, deepest).matches(queries, start, left[start], least[start]):
                place = place + base
                np.add.at(edge, place, 1)
                np.add.at(edge, place + length, -1)
                document = np.searchsorted(first, place, "right") - 1
                pairs.append(np.unique(np.stack([document, item[query]]), axis=1))
                better = longest[document, 0] < length
                longest[document[better], 0] = length
                longest[document[better], 1:] = np.stack([place - first[document], item[query]], 1)[better]
    hit = np.append(0, np.cumsum(np.cumsum(edge[:-1]) > 0))[first]
    document, item = np.unique(np.concatenate(pairs, 1), axis=1)
    ids = pa.concat_arrays(ids) if ids else pa.array([], pa.int64())
    none = longest[:, 0] == 0
    return pa.StructArray.from_arrays(
        [pa.array(found.counts), pa.array(np.diff(hit)),
         pa.ListArray.from_arrays(pa.array(np.searchsorted(document, np.arange(len(texts) + 1)), pa.int32()), ids.take(pa.array(item))),
         pa.array(longest[:, 0]), pa.array(longest[:, 1], mask=none), ids.take(pa.array(longest[:, 2], mask=none))],
        ["n_words", "n_hit", "items", "longest", "longest_start", "longest_item"])


def benchmark_passages(benchmark: DataFrame):
    """A function of a text column telling which passages of the ``benchmark`` texts it holds.

    Words are runs of letters and digits; the letters A to Z may differ in case, and any character
    beyond ASCII belongs to a word. A passage is ``WINDOW`` words in a row of one benchmark text, or
    all the words of a shorter one. The result has ``n_words``; ``n_hit``, the words inside such
    passages; ``items``, the ``item_id`` of each benchmark text that shares one; and the length in
    words, the place and the item of the ``longest`` match (0 and nulls without any). A null has no words,
    a benchmark text without words matches nothing, and one without ``item_id`` is listed as a null.

    The benchmark texts are written once to the shared folder, where tasks read them in blocks, so
    neither their number nor that of the documents is limited by memory.
    """
    items = stored(benchmark.select("item_id", "text").distinct(), "benchmark-texts")
    item_id, files = items.schema["item_id"].dataType.simpleString(), items.inputFiles()

    @F.arrow_udf(f"n_words long, n_hit long, items array<{item_id}>, longest long, longest_start long, longest_item {item_id}")
    def find(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_search(part, files) for part in text_portions(texts)])

    return find


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of any ``benchmark`` text."""
    return docs.where(benchmark_passages(benchmark)("text")["n_hit"] == 0)
