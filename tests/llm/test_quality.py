"""Outliers among the texts of a language and source."""

import random

from ledgerstack.llm import quality


def test_small_sources_are_judged_by_their_own_style(spark):
    rnd = random.Random(7)

    def text(least, most):  # made-up words
        return " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(least, most))) for _ in range(80))

    rows = [(i, text(3, 6), "en", "news") for i in range(400)]
    rows += [(i, text(12, 16), "en", "law") for i in range(400, 440)]
    rows += [(440, text(60, 70), "en", "law"), (441, text(60, 70), "en", "single")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rejected = {r.doc_id for r in quality.judge_quality(docs).where("not kept").collect()}
    assert rejected == {440, 441}
