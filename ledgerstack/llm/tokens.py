"""Token ids of whole texts, with the ids of frequent words remembered between texts."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerstack.llm.words import byte_rule, number_words

#: Words remembered per Python worker before those seen once are forgotten, and the
#: longest word worth remembering. Neither changes any id.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 40
#: Characters of text encoded at a time inside a task.
CHARS_AT_A_TIME = 1_000_000
_SPACE = byte_rule(b" ")
_OTHER_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]


def tokenizer_json(path: str | None, name: str) -> str:
    """The tokenizer file as text, read by the caller so that tasks need no path.

    ``path`` defaults to the file ``name`` in the folder ``TOKENIZER_DIR``.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


class WordMemory:
    """Ids of words by an encoder that is asked once for each word it still remembers.

    ``encode_words`` returns the ids of a list of words, flat, and each word's number of ids.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._encode_words = encode_words
        self._forget()

    def _forget_rare(self) -> None:
        """Keep the words that came up again, unless they are too many themselves."""
        often = self._uses > 0
        if often.sum() > REMEMBERED_WORDS // 2:
            return self._forget()
        self._known = {w: i for i, w in enumerate(itertools.compress(self._known, often))}
        self._ids = self._ids[np.repeat(often, self._lengths)]
        self._lengths, self._uses = self._lengths[often], np.zeros(len(self._known), np.int32)
        self._starts = np.cumsum(self._lengths) - self._lengths

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int64)
        self._uses = np.empty(0, np.int32)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids, flat, and where each word's end: one more entry, from 0. Cheapest without repeats."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget_rare()
        at = np.fromiter(map(self._known.get, words, itertools.repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0)
        self._uses[at[at >= 0]] += 1
        new = {w: i for i, w in enumerate(dict.fromkeys(words[i] for i in missing))}
        ids, lengths = self._encode_words(list(new))
        at[missing] = len(self._lengths) + np.fromiter((new[words[i]] for i in missing), np.int64, len(missing))
        starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        sizes = np.concatenate([self._lengths, lengths])[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        found = np.concatenate([self._ids, ids])[np.repeat(starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        self._remember(list(new), ids, lengths)
        return found, ends

    def _remember(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        short = np.fromiter(map(len, words), np.int64, len(words)) <= REMEMBERED_LENGTH
        kept = (w for w, keep in zip(words, short, strict=True) if keep)
        self._known.update(zip(kept, itertools.count(len(self._lengths))))
        ids, lengths = ids[np.repeat(short, lengths)], lengths[short]
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, ids])
        self._uses = np.concatenate([self._uses, np.zeros(len(lengths), np.int32)])


class WordEncoder:
    """Encodes texts as ``tokenizers`` does, word by word.

    Tokenizers that never join characters across the space before a word give a text the
    ids of its first word followed by those of each " word". Texts with runs of white space
    or any other than spaces and line breaks, where the split depends on the neighbours, are
    encoded as a whole, and so are those that spell out the special token used as a mark here.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        special = self._tokenizer.get_added_tokens_decoder()
        self._mark_id = max(special)
        self._mark = special[self._mark_id].content
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._words = WordMemory(self._encode_words)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words together, kept apart by a special token, which no merge crosses."""
        self._tokenizer.encode_special_tokens = False
        groups = [words[i:i + 500] for i in range(0, len(words), 500)]
        found = self._encode(["".join((w if w[:1] == "\n" else f" {w}") + self._mark for w in g) for g in groups])
        self._tokenizer.encode_special_tokens = True
        flat = np.concatenate([np.array(ids, np.uint32) for ids in found] or [np.empty(0, np.uint32)])
        marks = np.flatnonzero(flat == self._mark_id)
        return np.delete(flat, marks), np.diff(marks, prepend=-1) - 1

    def _fits(self, text: str) -> bool:
        """Whether single spaces and line breaks are the text's only white space."""
        return text.strip(" \n") == text and not any(run in text for run in ("  ", "\n\n", " \n", "\n ")) \
            and not any(c in text for c in _OTHER_SPACE) and self._mark not in text

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        fits = [self._fits(t) for t in texts]
        # a line break stays with the word after it
        words = number_words(pa.array([t.replace("\n", " \n") if f else "" for t, f in zip(texts, fits, strict=True)], pa.large_string()), _SPACE)
        ids, ends = self._words.encode(words.distinct.cast(pa.large_string()).to_pylist())
        heads = iter(self._encode([t.replace("\n", " ").split(" ", 1)[0] if f else t for t, f in zip(texts, fits, strict=True)]))
        first = np.cumsum(words.counts) - words.counts
        sizes = np.diff(ends)[words.codes]
        sizes[first[words.counts > 0]] = 0  # a text's first word has no space before it
        until = np.concatenate([[0], np.cumsum(sizes)])
        flat = ids[np.repeat(ends[words.codes] - until[:-1], sizes) + np.arange(until[-1])]
        return [np.concatenate([np.array(next(heads), np.uint32), flat[until[a]:until[a + n]]])
                for a, n in zip(first.tolist(), words.counts.tolist(), strict=True)]


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer."""
    return WordEncoder(definition)


def portions(texts: list[str | None] | pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about a million characters together, with the first one's index.

    From an Arrow column, only one portion at a time becomes Python strings.
    """
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_pylist() if isinstance(texts, pa.Array) else [len(t or "") for t in texts]
    first, chars = 0, 0
    for i, length in enumerate(lengths):
        chars += length
        if chars >= CHARS_AT_A_TIME or i == len(lengths) - 1:
            part = texts[first:i + 1]
            yield first, [t or "" for t in (part.to_pylist() if isinstance(part, pa.Array) else part)]
            first, chars = i + 1, 0
