"""The words of many texts as numbers, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text numbered at a time, which bounds a task's memory but for single longer texts.
BYTES_AT_A_TIME = 4 << 20


class Words(NamedTuple):
    """Words of several texts: a number each, how many each text has, and what the numbers stand for."""

    codes: np.ndarray
    counts: np.ndarray
    distinct: pa.Array


#: Stands for separators; UTF-8 has no such byte.
_APART = 255


def byte_rule(separators: bytes, lower: bool = False) -> np.ndarray:
    """What becomes of each byte: one mark for all separators, and small letters for A to Z if ``lower``."""
    rule = np.arange(256, dtype=np.uint8)
    if lower:
        rule[65:91] += 32
    rule[list(separators)] = _APART
    return rule


def number_words(texts: pa.Array, rule: np.ndarray) -> Words:
    """The words between separators; equal words of one call share a number, and a null has none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = rule[np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    word = np.append(data != _APART, False)
    begins = np.concatenate([[True], ~word[:-1]])
    begins[bounds] = True  # words end with their text
    start = np.flatnonzero(word & begins)
    end = np.flatnonzero(word[:-1] & (~word | begins)[1:]) + 1
    packed, places = data[word[:-1]], np.concatenate([[0], np.cumsum(end - start)])
    encoded = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(places), pa.py_buffer(packed)]) \
        .dictionary_encode()
    return Words(encoded.indices.to_numpy(), np.diff(np.searchsorted(start, bounds)), encoded.dictionary)


def bounds(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows that take about ``most`` together, as first and last + 1; a larger one is alone."""
    total, first = np.cumsum(sizes), 0
    while first < len(total):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + most, "right")))
        yield first, last
        first = last


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Bytes of each text; a null has none."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_portions(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about ``BYTES_AT_A_TIME`` together; a longer one makes its own portion."""
    for first, last in bounds(text_sizes(texts), BYTES_AT_A_TIME):
        yield texts.slice(first, last - first)
