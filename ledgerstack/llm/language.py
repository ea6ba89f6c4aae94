"""The languages of a text as a mixture, estimated from letter n-grams.

Each word gets a likelihood under every language from its letter trigrams. Expectation-
maximisation then finds the proportions of the languages that explain a text's words best,
and a penalty on every further language decides which of them the text really holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstack.llm.tokens import portions

#: Trigrams are counted by hash in so many cells a language.
CELLS = 1 << 16
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
_ROUNDS, _REFINING_ROUNDS = 12, 5
#: Smallest gain in log likelihood that isn't taken for a rounding error.
_LEAST_GAIN = 1e-4


class LanguageModel(NamedTuple):
    languages: list[str]
    #: Log probability of each trigram cell (rows) in each language (columns).
    log_probability: np.ndarray


def _words(text: str) -> list[str]:
    """The words in small letters; characters such as the fraction for a half are no letters."""
    return [w for w in _WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def _trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all trigrams centred on a letter, word by word, and each word's first."""
    code = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    cell = (code[:-2] * np.uint32(0x9E3779B1)) ^ (code[1:-1] * np.uint32(0x85EBCA77)) ^ (code[2:] * np.uint32(0xC2B2AE3D))
    cell = ((cell ^ (cell >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16))[code[1:-1] != 32]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return cell, np.cumsum(lengths) - lengths


def learn_languages(docs: DataFrame, sample_per_language: int = 2000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the rows that have both.

    At most about ``sample_per_language`` whole texts of each language are read, chosen by a
    hash of the text, so that the model's cost is bounded. Without labelled rows the model
    knows no language, and every text is then of unknown language.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((CELLS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                cells, _ = _trigrams(_words(text))
                found[lang] = found.get(lang, 0) + np.bincount(cells, minlength=CELLS)
        for lang, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "cell": at.astype(np.int32), "n": counts[at]})

    counted = chosen.mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    rows, languages = counted.toPandas(), sorted(sizes)
    counts = np.full((CELLS, len(languages)), 0.1)
    np.add.at(counts, (rows["cell"], rows["lang"].map(languages.index).astype(int)), rows["n"])
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def _mix(likelihood: np.ndarray, doc: np.ndarray, first: np.ndarray, n: np.ndarray,
         share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions after ``rounds`` of expectation-maximisation, and each text's log likelihood."""
    for _ in range(rounds):
        part = likelihood * share[doc]
        share = np.add.reduceat(part / part.sum(1, keepdims=True), first, 0) / n[:, None]
    return share, np.add.reduceat(np.log((likelihood * share[doc]).sum(1), dtype=np.float64), first)


def _highest(likelihood: np.ndarray, doc: np.ndarray, first: np.ndarray, n: np.ndarray, share: np.ndarray) -> np.ndarray:
    """A log likelihood that no proportions exceed in each text.

    The logarithm is concave, so going from ``share`` to any others gains at most the number
    of words times the logarithm of the steepest language's mean likelihood ratio.
    """
    mixed = (likelihood * share[doc]).sum(1, keepdims=True)
    ratio = np.add.reduceat(likelihood / mixed, first, 0, dtype=np.float64) / n[:, None]
    return np.add.reduceat(np.log(mixed[:, 0], dtype=np.float64), first) + n * np.log(ratio.max(1))


def language_mixtures(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Proportions of the model's languages (columns) in each text (rows).

    Each language more has to raise the log likelihood by more than half the logarithm of
    the number of words. Languages are added, the likeliest first, until no larger set can
    score better. Texts without a letter get zeros.
    """
    out = np.zeros((len(texts), len(model.languages)), np.float32)
    found = [_words(t) for t in texts]
    n = np.fromiter(map(len, found), np.int64, len(found))
    filled = np.flatnonzero(n)
    if not len(filled) or not model.languages:
        return out
    words = [w for ws in found for w in ws]
    index = {w: i for i, w in enumerate(dict.fromkeys(words))}
    cells, first = _trigrams(list(index))
    log = np.add.reduceat(model.log_probability[cells], first, 0)
    log = np.maximum(np.exp(log - log.max(1, keepdims=True)), 1e-12)
    likelihood = log[np.fromiter(map(index.__getitem__, words), np.int64, len(words))]
    n = n[filled]
    doc, first = np.repeat(np.arange(len(n)), n), np.cumsum(n) - n
    even = np.full((len(n), len(model.languages)), 1 / len(model.languages), np.float32)
    share, _ = _mix(likelihood, doc, first, n, even, _ROUNDS)
    rank = np.argsort(np.argsort(-share, 1, kind="stable"), 1)
    highest = _highest(likelihood, doc, first, n, share)
    best, best_score, left = share.copy(), np.full(len(n), -np.inf), np.arange(len(n))
    for size in range(1, len(model.languages) + 1):
        hopeful = highest[left] - (size - 1) * np.log(n[left]) / 2 > best_score[left] + _LEAST_GAIN
        if not hopeful.all():
            likelihood, left = likelihood[hopeful[doc]], left[hopeful]
            doc, first = np.repeat(np.arange(len(left)), n[left]), np.cumsum(n[left]) - n[left]
        if not len(left):
            break
        start = np.where(rank[left] < size, np.maximum(share[left], 1e-6), 0)
        start /= start.sum(1, keepdims=True)
        kept, score = _mix(likelihood, doc, first, n[left], start.astype(np.float32), _REFINING_ROUNDS if size > 1 else 0)
        score -= (size - 1) * np.log(n[left]) / 2
        better = score > best_score[left] + _LEAST_GAIN
        best[left[better]], best_score[left[better]] = kept[better], score[better]
    out[filled] = best
    return out


def language_of(model: LanguageModel) -> Callable[[Column], Column]:
    """A function of a text column giving a struct of ``lang``, ``score`` and ``mixture``.

    ``lang`` is the language with the largest part of the text and ``score`` that part, from 0
    to 1; ``mixture`` maps every language found to its part. Of two equal parts, that of the language
    first in the alphabet counts. A null text or one without a
    letter gets ``und``, 0 and an empty map.
    """
    @F.pandas_udf("lang string, score double, mixture map<string,double>")
    def detect(texts: pd.Series) -> pd.DataFrame:
        shares = [language_mixtures(part, model) for _, part in portions(texts.tolist())]
        rows = []
        for share in np.concatenate(shares) if shares else ():
            held = {model.languages[i]: min(1.0, float(share[i])) for i in np.flatnonzero(share > 0)}
            lang = max(held, key=held.get) if held else UNKNOWN
            rows.append((lang, held.get(lang, 0.0), held))
        return pd.DataFrame(rows, columns=["lang", "score", "mixture"])

    return detect
