"""Secrets in texts: fixed forms, and values after credential words that are hard to guess."""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order that spans of equal start are listed in.
KINDS = ("assign", "access", "hex", "password")
#: Values that take at least 10 to this power guesses count as secrets.
LEAST_GUESSES = 9.0
#: What an ordinary-looking word must reach where a sentence may go on: "the secret is patience".
LEAST_GUESSES_IN_PROSE = 20.0
#: Words learnt from a corpus, and the longest one worth knowing.
LEARNT_WORDS, LONGEST_WORD = 50_000, 20

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT_HINTS = ("pass", "pwd", "secret", "token", "api", "key", "credential", "login")
# The credential word may end a longer name: db_pwd, clientSecret, dbpassword. Short words that
# also end usual ones, as in compass, need a mark or a capital before them.
_CONTEXT = re.compile(
    r"""(?:(?i:pass(?:word|wd|code|phrase)|pwd|secret|token|(?:api|access|private|secret)[_ -]?key|credentials?)"""
    r"""|(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:pass|login))"""
    r"""["']?\s*([:=]>?|\bis\b)\s*(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"'<>]{6,}))""", re.A)
# what follows an unquoted value in an address, a connection string or a list of arguments
_NEXT_NAME = re.compile(r"[&;,][A-Za-z_][\w.-]*=", re.A)

_PLAIN_WORD = re.compile(r"[^\W\d_]?[^\W\d_A-Z]+(?:['’-][^\W\d_]+)*|[A-Z]+")

# common parts of passwords, the most frequent first
COMMON_WORDS = (
    "password", "qwerty", "admin", "welcome", "letmein", "login", "monkey", "dragon", "master", "hello", "secret",
    "love", "sunshine", "princess", "football", "baseball", "shadow", "superman", "batman", "trustno", "michael",
    "jordan", "charlie", "summer", "winter", "spring", "autumn", "pass", "test", "user", "root", "guest", "default",
    "change", "changeme", "access", "freedom", "whatever", "ninja", "flower", "hunter", "killer", "pepper", "ginger",
    "cookie", "cheese", "computer", "internet", "server", "database", "company", "office", "january", "february",
    "march", "april", "june", "july", "august", "september", "october", "november", "december", "monday", "friday",
    "sunday", "required", "example", "sample", "unknown", "none", "null", "true", "false", "your", "here", "the",
    "and", "for", "this", "that", "with", "new", "old", "key", "token", "value", "string", "code", "name", "empty",
)
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv5tgb")
_LOOKALIKES = str.maketrans("4@301!$57", "aaeoiisst")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0?[1-9]|1[0-2])(?:[-/._]?(?:0?[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0?[1-9]|[12]\d|3[01])[-/._]?(?:0?[1-9]|1[0-2])[-/._]?(?:19|20)?\d\d")


def _character_cost(c: str) -> float:
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def guess_cost(value: str, words: dict[str, int]) -> float:
    """Power of ten of the guesses that the cheapest way of spelling ``value`` takes.

    Dynamic programming over its prefixes: each next span is a known word (its rank, with
    upper case or look-alike characters doubling it), a date, a repeat of the span before, a
    walk along a row of keys, or one character tried by brute force. Every span that isn't
    brute force adds a factor of 2 for the choice. ``words`` maps words to their ranks.
    """
    plain, size = value.lower(), len(value)
    alike = plain.translate(_LOOKALIKES)
    best = [0.0] + [math.inf] * size
    choice = math.log10(2)
    for start in range(size):
        cost = best[start]

        def reach(end: int, more: float, cost: float = cost) -> None:
            best[end] = min(best[end], cost + more)

        reach(start + 1, _character_cost(value[start]))
        for end in range(start + 3, min(size, start + LONGEST_WORD) + 1):
            rank = words.get(plain[start:end]) or words.get(alike[start:end])
            if rank:
                changed = value[start:end] not in words
                reach(end, math.log10(rank + 1) + choice * (1 + changed))
        for date in (_DATE.match(value, start),) if value[start].isdigit() else ():
            if date:
                reach(date.end(), math.log10(100 * 365 if date.end() - start > 4 else 100) + choice)
        for row in _KEY_ROWS:
            for walk in (row, row[::-1]):
                at = walk.find(plain[start])
                end = start
                while at >= 0 and end < size and at + end - start < len(walk) and plain[end] == walk[at + end - start]:
                    end += 1
                if end - start >= 3:
                    reach(end, math.log10(len(_KEY_ROWS) * 2 * len(row)) + math.log10(end - start) + choice)
        for unit in range(1, min(start, size - start, 32) + 1):
            end = start
            while value[end:end + unit] == value[start - unit:start]:
                end += unit
                reach(end, math.log10((end - start) // unit + 1) + choice)
    return best[size]


def find_secrets(text: str, words: dict[str, int], least_guesses: float = LEAST_GUESSES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, in code points, by start and kind.

    The fixed forms are assignments to a credential word, access key ids and long hex runs. A
    ``password`` is a value after a name that ends in a credential word, if it takes at least
    10 to the power ``least_guesses`` guesses and none of the fixed forms covers all of it. After a
    colon or "is", an unquoted word of letters alone is taken for part of a sentence unless it is very hard to guess.
    """
    spans = [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    lower = text.lower()
    if any(hint in lower for hint in _CONTEXT_HINTS):
        spans += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
        taken = [(a, b) for _, a, b in spans]
        for m in _CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            prose = m.lastindex == 4 and m[1] != "=" and _PLAIN_WORD.fullmatch(text, start, start + len(m[4].rstrip(".,;:)]}!?")))
            if m.lastindex == 4:
                further = _NEXT_NAME.search(text, start, end)
                end = further.start() if further else end
            end = start + len(text[start:end].rstrip(".,;:)]}"))
            if end - start >= 6 and not any(a <= start and end <= b for a, b in taken) \
                    and guess_cost(text[start:end], words) >= (LEAST_GUESSES_IN_PROSE if prose else least_guesses):
                spans.append(("password", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def learn_words(docs: DataFrame, most: int = LEARNT_WORDS) -> tuple[str, ...]:
    """Words a guesser tries: common parts of passwords, then the ``most`` frequent words of all texts."""
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{3,{LONGEST_WORD}}}"), F.lit(0)))
    counts = docs.select(word.alias("word")).groupBy("word").count().orderBy(F.desc("count"), "word").limit(most)
    return tuple(dict.fromkeys([*COMMON_WORDS, *[r.word for r in counts.collect()]]))


def secrets_in(words: tuple[str, ...] = COMMON_WORDS, least_guesses: float = LEAST_GUESSES):
    """A function of a text column giving its secrets: an array of ``kind``, ``start``, ``end``.

    ``words`` are the words a guesser tries, the most frequent first. A null text has none.
    """
    ranks = {w: i for i, w in enumerate(words, 1)}

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True))
                           for s in find_secrets(t or "", ranks, least_guesses)] for t in texts], dtype=object)

    return scan


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with ``[kind]`` in the place of each secret; overlapping ones become one."""
    done, parts = 0, []
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def without_secrets(words: tuple[str, ...] = COMMON_WORDS, least_guesses: float = LEAST_GUESSES):
    """A function of a text column with every secret replaced by its kind. A null text stays null."""
    ranks = {w: i for i, w in enumerate(words, 1)}

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return pd.Series([t and redact(t, find_secrets(t, ranks, least_guesses)) for t in texts], dtype=object)

    return replace
