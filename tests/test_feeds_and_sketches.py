"""Feed reconciliation against brute force, and sketches within their error bounds."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerstack.operators import feeds
from ledgerstack.plans import jobs

COLS = ["transaction_id", "account_id", "transaction_date", "amount", "transaction_type", "branch_id"]
SCHEMA = ("transaction_id bigint, account_id bigint, transaction_date timestamp_ntz, amount int, "
          "transaction_type string, branch_id bigint")
D = dt.datetime(2024, 3, 1, 9, 0, 0)


def brute_conflicts(feed_rows):
    versions, holders = {}, {}
    for feed, rows in feed_rows.items():
        for r in rows:
            versions.setdefault(r[0], set()).add(r)
            holders.setdefault(r[0], set()).add(feed)
    out = set()
    for tid, vs in versions.items():
        if len(vs) < 2:
            continue
        differing = sorted(c for i, c in enumerate(COLS) if i and len({v[i] for v in vs}) > 1)
        out.add((tid, len(vs), tuple(sorted(holders[tid])), tuple(differing)))
    return out


def test_feed_conflicts_and_overlap(spark):
    rows = {
        "excel": [(1, 10, D, 5, "Deposit", 1), (2, 11, D, 7, "Payment", 1), (2, 11, D, 7, "Payment", 1)],
        "csv": [(1, 10, D, 5, "Deposit", 1), (2, 11, D, 8, "Payment", 1), (3, None, D, 1, None, 2)],
        "db": [(3, 12, D, 1, None, 2), (4, 13, None, 2, "deposit ", 3), (4, 13, None, 2, "deposit ", 3)],
    }
    tagged = feeds.tag_feeds({k: spark.createDataFrame(v, SCHEMA) for k, v in rows.items()})
    got = {(r.transaction_id, r.versions, tuple(r.feeds), tuple(r.differing_columns))
           for r in feeds.feed_conflicts(tagged).collect()}
    assert got == brute_conflicts(rows)
    overlap = {(r.in_excel, r.in_csv, r.in_db): (r.ids, r.landed_rows, r.distinct_rows)
               for r in feeds.feed_overlap(tagged).collect()}
    assert overlap == {(True, True, False): (2, 5, 3), (False, True, True): (1, 2, 2),
                       (False, False, True): (1, 2, 1)}


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_distinct_profile_within_five_percent(spark, small):
    est = {(r.table_name, r.column_name): r.distinct_estimate
           for r in jobs.approx_distinct_profile(spark, small).collect()}
    srcs = jobs.source_tables(spark, small)
    for name, df in srcs.items():
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
        for c, n in exact.items():
            e = est[(name, c)]
            assert (n == 0 and e == 0) or abs(e - n) <= 0.05 * n, (name, c, n, e)
