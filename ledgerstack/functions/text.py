"""Text rules shared by landing, quality checks and reports.

Two string regimes exist in the warehouse. Stored values, de-duplication and
quality checks compare text exactly (binary, case and spaces significant).
Reports compare coded values loosely: case is ignored and trailing spaces are
dropped, the way the warehouse's report queries were written against a
case-insensitive database. ``fold`` is that loose form and is kept here, in one
place, so both regimes stay separate.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Loose comparison form: lower case with trailing spaces removed (NULL stays NULL)."""
    return F.lower(F.rtrim(col(c)))


def is_deposit(type_col: Column | str) -> Column:
    """True for a 'deposit' type in any case or with trailing spaces; NULL for a NULL type."""
    return fold(type_col) == F.lit("deposit")


def signed_amount(amount: Column | str, type_col: Column | str) -> Column:
    """Amount as a signed bigint movement: deposits credit, every other non-NULL type debits.

    A NULL amount or a NULL type moves nothing (0).
    """
    a = col(amount).cast("bigint")
    t = col(type_col)
    return (
        F.when(a.isNull() | t.isNull(), F.lit(0).cast("bigint"))
        .when(is_deposit(t), a)
        .otherwise(-a)
    )


def credit(amount: Column | str, type_col: Column | str) -> Column:
    """Amount if the type is a deposit, else 0."""
    return F.when(is_deposit(type_col) & col(amount).isNotNull(),
                  col(amount).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def debit(amount: Column | str, type_col: Column | str) -> Column:
    """Amount if the type is any non-NULL type other than deposit, else 0."""
    t = col(type_col)
    return F.when(t.isNotNull() & ~is_deposit(t) & col(amount).isNotNull(),
                  col(amount).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def trimmed_length(c: Column | str) -> Column:
    """Length in characters, trailing spaces not counted (the VARCHAR(n) rule)."""
    return F.length(F.rtrim(col(c)))


def not_upper(c: Column | str) -> Column:
    """Non-NULL value that differs from its full Unicode upper-case form, compared exactly."""
    x = col(c)
    return x.isNotNull() & (x != F.upper(x))


# Name patterns: % is any run of characters, _ is one character, [a-c] and [^a-c] are
# character classes, and everything else, backslash included, matches itself. Patterns
# are cut to this many characters, like the warehouse's report parameter.
LIKE_PATTERN_MAX = 50

_LIKE_REGEX_SQL = r"""
concat('(?isu)', array_join(transform(
  regexp_extract_all(substring(<pattern>, 1, <most>), r'\[[^\]]*\]|[\s\S]', 0),
  token -> CASE
    WHEN token = '%' THEN '.*'
    WHEN token = '_' THEN '.'
    WHEN length(token) = 1 THEN regexp_replace(token, r'([\\.$|?*+(){}\[\]^])', r'\\$1')
    ELSE regexp_replace(regexp_replace(
      concat(regexp_extract(token, r'^\[\^?', 0), array_join(transform(
        filter(regexp_extract_all(regexp_extract(token, r'^\[\^?([\s\S]*)\]', 1), r'[\s\S]-[\s\S]|[\s\S]', 0),
               item -> left(item, 1) <= right(item, 1)),
        item -> regexp_replace(item, r'(?<!^[\s\S])([\\^\-\[\]&])', r'\\$1')), ''), ']'),
      r'^\[\]\z', r'[^\\s\\S]'), r'^\[\^\]\z', '.')
  END), ''))
"""


def like_regex_sql(pattern: str) -> str:
    """SQL text giving the regex of ``like_to_regex`` for a pattern known only to the query.

    ``pattern`` is a SQL expression, such as a column or parameter name. A NULL pattern
    gives NULL; a class that can match nothing stays in the regex as one.
    """
    return _LIKE_REGEX_SQL.replace("<pattern>", pattern).replace("<most>", str(LIKE_PATTERN_MAX))


_CLASS_SPECIAL = set("\\^-[]&")


def _class_char(ch: str) -> str:
    return "\\" + ch if ch in _CLASS_SPECIAL else ch


def like_to_regex(pattern: str) -> str | None:
    """Regex (ignoring case, dot matching line breaks) that finds a name pattern in a text.

    A bracket class may hold any character, ``[`` included (``[[]`` matches a bracket); a reversed range such
    as ``b-a`` matches no character, so it is dropped; a class left with nothing
    to match makes the whole pattern unmatchable (None), and a negated one left
    empty matches any character. The pattern is cut to 50 characters first.
    """
    p = pattern[:LIKE_PATTERN_MAX]
    out, i = [], 0
    while i < len(p):
        ch = p[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[" and "]" in p[i + 1:]:
            j = p.index("]", i + 1)
            body = p[i + 1:j]
            negated = body.startswith("^")
            body = body[1:] if negated else body
            items, k = [], 0
            while k < len(body):
                if k + 2 < len(body) and body[k + 1] == "-":
                    if body[k] <= body[k + 2]:
                        items.append(_class_char(body[k]) + "-" + _class_char(body[k + 2]))
                    k += 3
                else:
                    items.append(_class_char(body[k]))
                    k += 1
            if items:
                out.append("[" + ("^" if negated else "") + "".join(items) + "]")
            elif negated:
                out.append(".")
            else:
                return None
            i = j + 1
            continue
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?isu)" + "".join(out)


def matches_like(text: Column | str, pattern: str | None) -> Column:
    """True when ``text`` contains ``pattern`` under the warehouse LIKE rules, ignoring case.

    NULL matches nothing. For patterns held in a column, see ``like_regex_sql``.
    """
    regex = like_to_regex(pattern) if pattern is not None else None
    return F.regexp(col(text), F.lit(regex).cast("string"))
