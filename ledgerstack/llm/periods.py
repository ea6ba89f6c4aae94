"""Periodic runs: stretches of a text whose words repeat at a fixed distance.

Short periods are found by comparing each word with those a few places on. For longer ones,
each scale picks places by the hashes of the words that follow them, so equal passages have
their places in common; two such places with equal words after them propose their distance
as a period. Stretches that already have a much shorter period hold no such places. Where
two of them touch, their phases tell the longer periods.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerstack.llm.repeats import sliding_least
from ledgerstack.llm.words import byte_rule, number_words, text_portions

#: Periods up to three times this many words, less one, are found by direct comparison.
FIRST_SCALE = 4
#: The shortest run reported, in words.
LEAST_LENGTH = 12
WHITE_SPACE = b" \t\n\v\f\r"
_NO_PLACE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _doubled(names: np.ndarray, length: int) -> np.ndarray:
    """Names of all passages of twice the ``length`` that ``names`` stand for."""
    return _scrambled(names[:-length] * np.uint64(0x9E3779B97F4A7C15) + _scrambled(names[length:]))


class _Runs:
    """Runs found so far in ``words``, in ascending order of period."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.start, self.end, self.period = (np.empty(0, np.int64) for _ in range(3))

    def add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        """Keep what is long enough, unless a shorter period explains the same stretch."""
        size = len(self.words) + 1
        new = (end - start >= 2 * period) & ~np.isin(start * size + end, self.start * size + self.end)
        self.start, self.end, self.period = (
            np.concatenate([a, b[new]]) for a, b in zip(
                (self.start, self.end, self.period), (start, end, period), strict=True))

    def add_short(self, period: int) -> None:
        same = np.flatnonzero(self.words[period:] == self.words[:-period])
        if len(same):
            breaks = np.flatnonzero(np.diff(same) != 1)
            first, last = same[np.append(0, breaks + 1)], same[np.append(breaks, len(same) - 1)]
            self.add(first, last + 1 + period, np.full(len(first), period))

    def _reach(self, place: int, period: int, step: int) -> int:
        """How far from ``place`` words equal those ``period`` further on, going right or left."""
        words, size, done = self.words, 32, 0
        while True:
            size *= 2
            if step > 0:
                here = words[place + done:place + done + size]
                same = here[:max(0, len(words) - place - done - period)] == words[place + done + period:place + done + period + size]
            else:
                low = max(0, place - done - size)
                same = (words[low:place - done] == words[low + period:place - done + period])[::-1]
            if not same.all():
                return done + int(np.argmin(same))
            done += len(same)
            if len(same) < size:
                return done

    def extend(self, places: np.ndarray, periods: np.ndarray) -> None:
        """Runs around places whose words are equal to those a period further on."""
        found, last = [], (0, 0)
        for period, place in sorted(set(zip(periods.tolist(), places.tolist(), strict=True))):
            if period == last[0] and place < last[1]:
                continue
            right = place + self._reach(place, period, 1)
            found.append((place - self._reach(place, period, -1), right + period, period))
            last = period, right
        if found:
            self.add(*np.array(found, np.int64).T)

    def add_between_touching(self, shortest: int, highest_inner: int) -> None:
        """Periods from ``shortest`` up to twice that of two touching runs with one much shorter period."""
        use = np.flatnonzero((self.period <= highest_inner) & (self.end - self.start >= shortest))
        use = use[np.lexsort((self.start[use], self.period[use]))]
        for a, b in zip(use[:-1], use[1:], strict=True):
            inner = self.period[a]
            if inner != self.period[b] or self.start[b] > self.end[a]:
                continue
            start, stop, again, end = self.start[a], self.end[a], self.start[b], self.end[b]
            inside = self.words[again - inner:again].tobytes()
            around = self.words[again - inner + shortest:min(again + shortest + inner - 1, end)].tobytes()
            at = around.find(inside)
            while at % self.words.itemsize and at >= 0:
                at = around.find(inside, at + 1)
            if at < 0:
                continue
            most = min(2 * shortest - 1, stop - start, end - again)
            periods = np.arange(shortest + at // self.words.itemsize, most + 1, inner)
            whole = (again - periods > start) & (stop + periods < end)
            self.add(again - periods[whole], stop + periods[whole], periods[whole])
            self.extend(np.full((~whole).sum(), again - inner), periods[~whole])


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least two periods, in no order.

    ``words`` are 64-bit numbers; ``longest`` bounds the length of a run.
    """
    runs = _Runs(words)
    for period in range(1, min(3 * FIRST_SCALE, longest // 2 + 1)):
        runs.add_short(period)
    names, scale = _scrambled(words.astype(np.uint64)), 1
    while 6 * scale <= longest:
        longer = _doubled(names, scale)
        if scale >= FIRST_SCALE:
            inner = (3 * runs.period <= scale) & (runs.end - runs.start >= scale)
            covered = np.zeros(len(names) + 1, np.int64)
            np.add.at(covered, runs.start[inner], 1)
            np.add.at(covered, runs.end[inner] - scale + 1, -1)
            named = np.where(np.cumsum(covered[:-1]) > 0, _NO_PLACE, names)
            least = sliding_least(named, scale + 1)
            place = np.flatnonzero((least != _NO_PLACE) & ((least == named[:len(least)]) | (least == named[scale:])))
            place = place[pd.Series(longer[place]).duplicated(keep=False).to_numpy()]
            after, near, step = longer[place], np.arange(len(place)), 1
            found = []
            while len(near := near[near < len(place) - step]):
                distance = place[near + step] - place[near]
                near, distance = near[distance < 6 * scale], distance[distance < 6 * scale]
                fits = (distance >= 3 * scale) & (after[near] == after[near + step])
                found.append((place[near[fits]], distance[fits]))
                step += 1
            if found:
                runs.extend(*map(np.concatenate, zip(*found, strict=True)))
            runs.add_between_touching(3 * scale, scale // 3)
        names, scale = longer, 2 * scale
    return runs.start, runs.end, runs.period


def _runs_of_texts(texts: pa.Array) -> pa.Array:
    words = number_words(texts, byte_rule(WHITE_SPACE))
    ends = np.cumsum(words.counts + 1)
    # a number of its own after each text keeps runs inside one text
    apart = np.arange(len(ends)) + len(words.distinct)
    row = np.insert(words.codes.astype(np.int64), np.cumsum(words.counts), apart)
    start, end, period = find_runs(row, int(words.counts.max(initial=0)))
    use = end - start >= np.maximum(LEAST_LENGTH, 2 * period)
    start, end, period = start[use], end[use], period[use]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    edge = np.zeros(len(row) + 1, np.int64)
    np.add.at(edge, start + period, 1)
    np.add.at(edge, end, -1)
    kept = np.cumsum(edge) <= 0
    text = np.searchsorted(ends, start, "right")
    first = np.append(0, ends)
    has_runs = np.zeros(len(ends), bool)
    has_runs[text] = True
    collapsed = []
    for i, t in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        split = (t or b"").split()
        if has_runs[i]:
            split = [split[j] for j in np.flatnonzero(kept[first[i]:ends[i] - 1])]
        collapsed.append(b" ".join(split))
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(ends) + 1)), pa.int32()),
        pa.StructArray.from_arrays([start - first[text], end - start, period], ["start", "length", "period"]))
    return pa.StructArray.from_arrays([listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def periodic_runs():
    """A function of a text column giving its periodic runs and the text without their repetitions.

    ``runs`` lists each run of at least ``LEAST_LENGTH`` words and two periods by its first word,
    its length and its smallest period, all in words, ordered by start and period. A run is as long
    as its period lets it be; runs may overlap. ``collapsed`` joins by one space the words that no run
    contains after its first period. A null or empty text has no runs and collapses to an empty text.
    """
    @F.arrow_udf("runs array<struct<start long, length long, period long>>, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_runs_of_texts(part) for part in text_portions(texts)])

    return find
