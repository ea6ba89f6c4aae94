"""Text quality: fixed rules, then outliers among the texts of one language and source.

The outlier rule looks at four statistics of a text together. For each language and source
a minimum-covariance-determinant estimate describes what is usual there: the mean and
covariance of the three quarters of the texts that lie closest together. It is drawn towards
the estimate of the whole language, the less the more texts the source has. Texts too far
from it in Mahalanobis distance are rejected. Everything runs as DataFrame expressions; the
estimates need only sums for each group and distance band, never a group's rows together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstack.session import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Share of each group that its estimate rests on.
CORE_SHARE = 0.75
#: Share of normally distributed texts that would be rejected.
REJECTED_SHARE = 1e-7
#: The language's estimate counts as much as so many texts of the source: a mean needs few
#: texts of its own, a covariance many.
MEAN_TEXTS, COVARIANCE_TEXTS = 10, 200
MOST_ROUNDS = 25
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words")
#: Smallest standard deviation assumed, as most texts have no symbol or repeat at all.
LEAST_DEVIATION = {"word_length": 0.05, "symbols": 0.25, "repeated_lines": 0.25, "repeated_words": 0.25}
_BANDS = 8  # distance bands to a doubling


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds the statistics of the whole ``text`` to ``docs``; a null text has no words.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words
    in windows of three words that occur more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    docs = docs.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITE_SPACE)))
    docs = docs.withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\v\f\r")) != ""))
    n = F.size("_words")
    windows = F.when(n < 3, F.array().cast("array<struct<h:bigint,i:int>>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))),
        lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"),
                           i.alias("i"))))
    docs = docs.withColumn("_windows", F.sort_array(windows))

    def repeated(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("_windows", i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
            F.get("_windows", i + 1)["h"] == x["h"], F.lit(False))

    docs = docs.withColumn("_starts", F.sort_array(F.transform(F.filter("_windows", repeated), lambda x: x["i"])))
    covered = F.transform("_starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - s, F.lit(3))))
    return docs.select(
        "*", n.cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"),
    ).drop("_words", "_lines", "_windows", "_starts")


def _features() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"word_length": F.log((F.col("word_chars") + 1) / words), "symbols": F.log1p(10 * F.col("n_symbols") / words),
            "repeated_lines": F.log1p(100 * F.col("n_dup_lines") / words),
            "repeated_words": F.log1p(5 * F.col("n_repeat_words") / words)}


def _chi_square(x: float, degrees: int) -> float:
    """Distribution function of chi-square for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))


def _chi_square_above(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - _chi_square(middle, degrees) > share else (low, middle)
    return low


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _estimate(mean: list[Column], covariance: dict[tuple[int, int], Column]) -> dict[str, Column]:
    """Columns m0.. (mean) and l00, l10, l11.. (Cholesky factor of the covariance)."""
    out, factor = {f"m{i}": m for i, m in enumerate(mean)}, {}
    for i, j in sorted(_pairs()):
        rest = covariance[i, j]
        if i == j:
            rest = rest + LEAST_DEVIATION[FEATURES[i]] ** 2
        for k in range(j):
            rest = rest - factor[i, k] * factor[j, k]
        factor[i, j] = F.sqrt(rest) if i == j else rest / factor[j, j]
        out[f"l{i}{j}"] = factor[i, j]
    return out


def _squared_distance() -> Column:
    z: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * z[j]
        z.append(rest / F.col(f"l{i}{i}"))
    return sum((x * x for x in z[1:]), z[0] * z[0])


def usual_statistics(vectors: DataFrame) -> DataFrame:
    """The estimate of each ``group``: mean, Cholesky factor, and whether it has settled.

    Starts from medians and quartiles. Each round ranks the texts by distance in fine bands
    and estimates again from the nearest bands that hold ``CORE_SHARE`` of the group. A group
    is settled once its determinant gets no smaller; the rest go on, for ``MOST_ROUNDS`` at most.
    """
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, name in enumerate(FEATURES)]
    start = vectors.groupBy("group").agg(*quartiles)
    spread = [(F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349 for i in range(len(FEATURES))]
    first = _estimate([F.col(f"q{i}")[1] for i in range(len(FEATURES))],
                      {(i, j): spread[i] ** 2 if i == j else F.lit(0.0) for i, j in _pairs()})
    settled = F.lit(False).alias("settled")
    size = F.lit(math.inf).alias("size")
    estimate = stored(start.select("group", *[c.alias(k) for k, c in first.items()], size, settled), "usual-texts")
    sums = {f"s{i}": F.sum(name) for i, name in enumerate(FEATURES)}
    sums |= {f"p{i}{j}": F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in _pairs()}
    nearer = Window.partitionBy("group").orderBy("band")
    for _ in range(MOST_ROUNDS):
        band = F.floor(_BANDS * F.log2(_squared_distance() + 1e-3)).alias("band")
        summed = vectors.join(estimate.where(~F.col("settled")), "group").groupBy("group", band).agg(
            F.count("*").alias("n"), *[c.alias(k) for k, c in sums.items()])
        upto = summed.select("group", "band", F.sum("n").over(Window.partitionBy("group")).alias("all"),
                             F.sum("n").over(nearer).alias("n"), *[F.sum(k).over(nearer).alias(k) for k in sums])
        core = upto.where(F.col("n") >= CORE_SHARE * F.col("all")).groupBy("group").agg(
            F.min_by(F.struct("n", *sums), "band").alias("core")).select("group", "core.*")
        mean = [F.col(f"s{i}") / F.col("n") for i in range(len(FEATURES))]
        columns = _estimate(mean, {(i, j): F.greatest(F.col(f"p{i}{j}") / F.col("n") - mean[i] * mean[j], F.lit(0.0))
                                   if i == j else F.col(f"p{i}{j}") / F.col("n") - mean[i] * mean[j]
                                   for i, j in _pairs()})
        new = core.select("group", *[c.alias(k) for k, c in columns.items()])
        new = new.withColumn("size", sum((F.log(f"l{i}{i}") for i in range(1, len(FEATURES))), F.log("l00")))
        before = estimate.select("group", F.col("size").alias("before"))
        estimate = stored(new.join(before, "group").withColumn("settled", F.col("size") > F.col("before") - 1e-3)
                          .drop("before").unionByName(estimate.where("settled")), "usual-texts")
        if estimate.where(~F.col("settled")).isEmpty():
            break
    return estimate


def _moments(estimate: Column) -> dict[str, Column]:
    """Columns m0.. (mean) and c00, c10, c11.. (covariance) that ``_estimate`` was given."""
    out = {f"m{i}": estimate[f"m{i}"] for i in range(len(FEATURES))}
    for i, j in _pairs():
        product = sum((estimate[f"l{i}{k}"] * estimate[f"l{j}{k}"] for k in range(1, j + 1)), estimate[f"l{i}0"] * estimate[f"l{j}0"])
        out[f"c{i}{j}"] = product - LEAST_DEVIATION[FEATURES[i]] ** 2 if i == j else product
    return out


def source_statistics(measured: DataFrame) -> DataFrame:
    """The estimate for every ``lang`` and ``source``, from their texts and the language's.

    Texts that failed the fixed rules don't count; a source with no others gets its
    language's estimate.
    """
    source, language = F.to_json(F.array("lang", "source")), F.to_json(F.array("lang"))
    vectors = measured.where("not base_failed").select(F.explode(F.array(source, language)).alias("group"), *FEATURES)
    estimate = usual_statistics(stored(vectors, "text-vectors"))
    estimate = estimate.select("group", F.struct(*[c for c in estimate.columns if c != "group"]).alias("found"))
    sizes = measured.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("texts"))
    both = (sizes.withColumn("_source", source).withColumn("_language", language)
            .join(estimate.select(F.col("group").alias("_language"), F.col("found").alias("whole")), "_language")
            .join(estimate.select(F.col("group").alias("_source"), F.col("found").alias("own")), "_source", "left"))
    whole, own = _moments(F.col("whole")), _moments(F.coalesce("own", "whole"))
    drawn = []
    for name in whole:
        weight = F.col("texts") / (F.col("texts") + (MEAN_TEXTS if name[0] == "m" else COVARIANCE_TEXTS))
        drawn.append((weight * own[name] + (1 - weight) * whole[name]).alias(name))
    moments = stored(both.select("lang", "source", *drawn), "source-moments")
    final = _estimate([F.col(f"m{i}") for i in range(len(FEATURES))], {(i, j): F.col(f"c{i}{j}") for i, j in _pairs()})
    return moments.select("lang", "source", *[c.alias(k) for k, c in final.items()])


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    ``base_failed`` texts have under 50 words, or more than half of their words in repeated
    windows. ``kept`` is false for these and for outliers of their language and source among
    the others. A null language or source counts as an empty one; repeated rows stay.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    named = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"),
                        F.coalesce("source", F.lit("")).alias("source"))
    measured = text_statistics(named).drop("text").withColumn("base_failed", failed)
    measured = stored(measured.select("*", *[c.alias(k) for k, c in _features().items()]), "text-statistics")
    # the core of a normal distribution varies less than the whole, by this factor
    degrees = len(FEATURES)
    core_edge = _chi_square_above(1 - CORE_SHARE, degrees)
    wider = CORE_SHARE / _chi_square(core_edge, degrees + 2)
    distance = _squared_distance() / wider
    return (measured.join(source_statistics(measured), ["lang", "source"], "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.coalesce(distance, F.lit(0.0)) <= _chi_square_above(REJECTED_SHARE, degrees)))
                    .alias("kept"), F.sqrt(distance).alias("distance")))
