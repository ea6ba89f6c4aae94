"""Text rules, pattern matching and time rounding against plain-Python versions."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerstack.functions.text import fold, like_regex_sql, matches_like, trimmed_length
from ledgerstack.functions.timeutil import parse_wallclock, round_to_second


def like_brute_force(text, pattern):
    """Warehouse LIKE 'contains' semantics by backtracking over the pattern, ignoring case."""
    if text is None or pattern is None:
        return None
    pattern = pattern[:50]
    t, p = text.lower(), pattern.lower()

    def token(i):
        if p[i] == "[":
            j = p.find("]", i + 1)
            if j > i:
                body = p[i + 1:j]
                neg = body.startswith("^")
                if neg:
                    body = body[1:]
                chars = set()
                k = 0
                while k < len(body):
                    if k + 2 < len(body) and body[k + 1] == "-":
                        chars.update(chr(c) for c in range(ord(body[k]), ord(body[k + 2]) + 1))
                        k += 3
                    else:
                        chars.add(body[k])
                        k += 1
                return (lambda c: (c not in chars) if neg else (c in chars)), j + 1
        ch = p[i]
        if ch == "_":
            return (lambda c: True), i + 1
        return (lambda c: c == ch), i + 1

    def match(i, j):
        if i == len(p):
            return True
        if p[i] == "%":
            return any(match(i + 1, k) for k in range(j, len(t) + 1))
        if j >= len(t):
            return False
        pred, nxt = token(i)
        return pred(t[j]) and match(nxt, j + 1)

    return any(match(0, s) for s in range(len(t) + 1))


CASES = [
    ("ANA ROE", "ana"), ("BO DIAZ", "d_az"), ("BO DIAZ", "[a-c]o"), ("DANA WU", "[^a]a"),
    ("A.B", "."), ("AXB", "."), ("A\\B", "\\"), ("50% OFF", "50%"), ("x", ""), ("x(y)", "(y"),
    ("A+B", "+"), ("ab[c", "[c"), ("Ünïcode", "ÜN"), ("line\nbreak", "e%b"), ("ab", "[b-a]"),
    ("ab", "a[^b-a]"), ("xb", "[xb-a]b"),
]


@pytest.mark.parametrize("text,pattern", CASES)
def test_like_matches_brute_force(spark, text, pattern):
    got = spark.range(1).select(matches_like(F.lit(text), pattern).alias("m")).first().m
    assert bool(got) == like_brute_force(text, pattern)


@settings(max_examples=80, deadline=None)
@given(st.text(alphabet="abAB%_[]^-c\\.", max_size=6), st.text(alphabet="abcABC.-\\[]", max_size=8))
def test_like_property(spark, pattern, text):
    try:
        expected = like_brute_force(text, pattern)
    except RecursionError:
        return
    got = spark.range(1).select(matches_like(F.lit(text), pattern).alias("m")).first().m
    assert bool(got) == expected


def test_null_pattern_matches_nothing(spark):
    row = spark.range(1).select(matches_like(F.lit("x"), None).alias("m"),
                                F.expr(like_regex_sql("CAST(NULL AS STRING)")).alias("regex")).first()
    assert row.m is None and row.regex is None


def test_fold_and_length(spark):
    r = spark.range(1).select(fold(F.lit("Deposit  ")).alias("f"),
                              trimmed_length(F.lit("ab  ")).alias("n")).first()
    assert (r.f, r.n) == ("deposit", 2)


def test_round_to_second_half_up_crosses_midnight(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 12, 31, 23, 59, 59, 500000),), (dt.datetime(2024, 1, 1, 10, 0, 0, 499999),),
         (None,)], "t timestamp_ntz")
    out = [r[0] for r in df.select(round_to_second(F.col("t"))).collect()]
    assert out == [dt.datetime(2025, 1, 1), dt.datetime(2024, 1, 1, 10, 0, 0), None]


def test_day_first_parse(spark):
    df = spark.createDataFrame([("02-03-2024 10:00:00",), ("31-02-2024 00:00:00",), (None,)], "s string")
    value, ok = parse_wallclock(F.col("s"), "dd-MM-yyyy HH:mm:ss")
    out = [tuple(r) for r in df.select(value, ok).collect()]
    assert out == [(dt.datetime(2024, 3, 2, 10, 0), True), (None, False), (None, True)]


TEXTS = ["a[b", "ab", "A.B", "x^y", "50% off", "back\\slash", "[x]", "cat", "a_b", "AXXB]", "a&b", "a-c", "]", ""]


def _found_by_sql(spark, patterns):
    """Per pattern, whether it is found in each of TEXTS, with the pattern read from a column."""
    df = spark.createDataFrame([(i, p, j, t) for i, p in enumerate(patterns) for j, t in enumerate(TEXTS)],
                               "i int, p string, j int, t string")
    rows = df.select("i", "j", F.expr(f"regexp(t, {like_regex_sql('p')})").alias("m")).orderBy("i", "j").collect()
    return [[r.m for r in rows[k:k + len(TEXTS)]] for k in range(0, len(rows), len(TEXTS))]


def test_sql_form_of_patterns_follows_the_same_rules(spark):
    patterns = ["[[]", "[", "a[b", "^", "x^", "[^a]b", "50[%]", "\\", "c_t", "[a-c]a", "%[.]%", "", "%", "[_]",
                "a%b]", "[a&&b]", "[b-a]", "[^b-a]", "[xb-a]", "[]", "[^]", "[]x]", "[a-]", "[--a]", "[\\]", "[^^]"]
    assert _found_by_sql(spark, patterns) == [[like_brute_force(t, p) for t in TEXTS] for p in patterns]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="abxAB%_[]^-&\\", max_size=8), min_size=60, max_size=60))
def test_sql_form_of_patterns_property(spark, patterns):
    assert _found_by_sql(spark, patterns) == [[like_brute_force(t, p) for t in TEXTS] for p in patterns]
