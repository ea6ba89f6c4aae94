"""Encoding texts in sentence pieces by the most probable segmentation, and decoding them.

Spaces become the marker U+2581 and a text starts with one. A double-array trie over the
pieces' UTF-8 bytes finds every piece at every place of many words at once; the Viterbi
search then runs through the words in step. Characters without a piece fall back to bytes.
No other normalisation takes place.
"""

from __future__ import annotations

import functools
import os
import pickle
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.llm.tokens import WordMemory, portions

MARK = "▁"
_SPACED = re.compile(r" +[^ ]*")
#: Stands between words; never occurs in UTF-8.
_BREAK = 0xFF


class PieceVocabulary(NamedTuple):
    """Pieces by id, with the log score of those that text can match and None for the others."""
    pieces: list[str]
    scores: list[float | None]
    byte_ids: list[int]


def load_vocabulary(model_file: str | None = None) -> PieceVocabulary:
    """The pieces of a model file, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    A file of merge ranks has no probabilities. Its pieces are ordered by frequency, so each
    gets the logarithm of its share under Zipf's law. Scores of unigram models stay.
    """
    from sentencepiece import sentencepiece_model_pb2 as format_of
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = format_of.ModelProto.FromString(f.read())
    normal = [i for i, p in enumerate(model.pieces) if p.type == p.NORMAL]
    scores: list[float | None] = [None] * len(model.pieces)
    if model.trainer_spec.model_type == model.trainer_spec.BPE:
        order = sorted(normal, key=lambda i: -model.pieces[i].score)
        total = sum(1 / rank for rank in range(1, len(order) + 1))
        for rank, i in enumerate(order, 1):
            scores[i] = float(-np.log(rank * total))
    else:
        for i in normal:
            scores[i] = model.pieces[i].score
    of_byte = {p.piece: i for i, p in enumerate(model.pieces) if p.type == p.BYTE}
    return PieceVocabulary([p.piece for p in model.pieces], scores, [of_byte[f"<0x{b:02X}>"] for b in range(256)])


class DoubleArrayTrie:
    """Child ``c`` of node ``n`` is ``base[n] + c`` if ``check`` there says ``n``."""

    def __init__(self, keys: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        value = [-1]
        for key, v in keys.items():
            node = 0
            for c in key:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    value.append(-1)
                node = children[node][c]
            value[node] = v
        size = 4 * len(children) + 1024
        base, check, self.value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        taken, gap, roomy, waiting = bytearray(size), 256, 1, [(0, 0)]
        taken[0] = 1
        for node, at in waiting:  # grows while it runs: breadth first
            self.value[at] = value[node]
            codes = sorted(children[node])
            if not codes:
                continue
            # single children fill gaps, several need room; both searches only move on
            start = gap - codes[0] if len(codes) == 1 else roomy
            while any(taken[start + c] for c in codes):
                start += 1
            if len(codes) == 1:
                gap = start + codes[0]
            else:
                roomy = start
            base[at] = start
            for c in codes:
                taken[start + c] = 1
                check[start + c] = at
                waiting.append((children[node][c], start + c))
        self.base, self.check = base, check

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, value) of every key at every place of ``data``."""
        at, node, depth = np.arange(len(data)), np.zeros(len(data), np.int32), 0
        found = []
        while len(at):
            child = self.base[node] + data[at + depth]
            on = self.check[child] == node
            at, node, depth = at[on], child[on], depth + 1
            hit = self.value[node] >= 0
            found.append((at[hit], at[hit] + depth, self.value[node[hit]]))
            inside = at + depth < len(data)
            at, node = at[inside], node[inside]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class PieceEncoder:
    def __init__(self, vocabulary: PieceVocabulary):
        scores = [s for s in vocabulary.scores if s is not None]
        self._trie = DoubleArrayTrie({p.encode(): i for i, (p, s) in enumerate(
            zip(vocabulary.pieces, vocabulary.scores, strict=True)) if s is not None})
        self._scores = np.array([*(s or 0 for s in vocabulary.scores), min(scores) - 10], np.float32)
        self._byte_ids = np.array(vocabulary.byte_ids, np.uint32)
        self._text_of = [b"" if s is None else p.replace(MARK, " ").encode()
                         for p, s in zip(vocabulary.pieces, vocabulary.scores, strict=True)]
        for byte, i in enumerate(vocabulary.byte_ids):
            self._text_of[i] = bytes([byte])
        # a piece with a marker after other characters would cross words
        self._by_word = not any(MARK in p.lstrip(MARK) for p in vocabulary.pieces)
        self._words = WordMemory(self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word after a marker, flat, and their number for each word."""
        if not words:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        marked = [f"{MARK}{w}".replace(" ", MARK).encode() for w in words]
        data = np.frombuffer(bytes([_BREAK]).join(marked) + bytes([_BREAK]), np.uint8)
        ends_of_words = np.flatnonzero(data == _BREAK)
        first = np.concatenate([[0], ends_of_words[:-1] + 1])
        start, end, piece = self._trie.matches(data)
        lead = np.flatnonzero(((data & 0xC0) != 0x80) & (data != _BREAK))
        width = 1 + (data[lead] >= 0xC0).astype(np.int64) + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        single = np.zeros(len(data), np.int64)
        single[lead] = width
        alone = np.zeros(len(data), bool)
        alone[start[end - start == single[start]]] = True
        unknown = ~alone[lead]
        start, end = np.concatenate([start, lead[unknown]]), np.concatenate([end, (lead + width)[unknown]])
        piece = np.concatenate([piece, np.full(unknown.sum(), -1, piece.dtype)])
        offset = start - first[np.searchsorted(ends_of_words, start)]
        order = np.argsort(offset, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        best = np.full(len(data), -np.inf, np.float32)
        best[first] = 0
        last = np.zeros(len(data), np.int64)
        for edges in np.split(np.arange(len(start)), np.flatnonzero(np.diff(offset[order])) + 1):
            score = best[start[edges]] + self._scores[piece[edges]]
            better = score > best[end[edges]]
            best[end[edges][better]] = score[better]
            last[end[edges][better]] = edges[better]
        chosen, at = [], ends_of_words
        while len(at):
            chosen.append(last[at])
            at = start[last[at]]
            at = at[(at > 0) & (data[at - 1] != _BREAK)]
        chosen = np.concatenate(chosen)
        chosen = chosen[np.argsort(start[chosen])]
        start, end, piece = start[chosen], end[chosen], piece[chosen]
        size = np.where(piece < 0, end - start, 1)
        where = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
        ids = np.where(np.repeat(piece, size) < 0, self._byte_ids[np.minimum(data[where], 0xFE)], np.repeat(piece, size))
        word = np.searchsorted(ends_of_words, start)
        return ids.astype(np.uint32), np.bincount(word, size, len(words)).astype(np.int64)

    def _split(self, text: str) -> list[str]:
        if not text:
            return []
        if not self._by_word:
            return [text]
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [w[1:] for w in _SPACED.findall(f" {text}")]
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text; an empty text has none."""
        split = [self._split(t) for t in texts]
        flat, ends = self._words.encode([w for ws in split for w in ws])
        edges = ends[np.concatenate([[0], np.cumsum([len(ws) for ws in split])])]
        return [flat[a:b] for a, b in zip(edges, edges[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        text = b"".join(map(self._text_of.__getitem__, ids.tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _encoder(key: bytes) -> PieceEncoder:
    return PieceEncoder(pickle.loads(key))


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, its ``ids`` (little-endian unsigned 32-bit) and the text ``decoded`` from them.

    A null text counts as empty and gives no ids. Repeated rows stay.
    """
    key = pickle.dumps(load_vocabulary(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key)
        for batch in batches:
            for first, texts in portions(batch.column(1)):
                ids = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                     pa.array(map(encoder.decode, ids), pa.string())], names=["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.col("doc_id"), F.col("text")).mapInArrow(encode, f"doc_id {kind}, ids binary, decoded string")
