"""Customer segments and anomaly scores on made-up accounts with known behaviour."""

import datetime as dt

from ledgerstack.operators.scoring import customer_features, score_transactions, segment_customers

FACT = ("TransactionID bigint, AccountID bigint, BranchID bigint, TransactionDate timestamp_ntz, "
        "Amount int, TransactionType string")
ACC = ("AccountID bigint, CustomerID bigint, AccountType string, Balance int, "
       "DateOpened timestamp_ntz, Status string")
T0 = dt.datetime(2024, 1, 1)


def test_outlier_is_flagged_and_regular_rows_are_not(spark):
    rows = [(i, 1, 1, T0 + dt.timedelta(days=i), 100 + (i % 5), "Payment") for i in range(40)]
    rows.append((99, 1, 1, T0, 1_000_000, "Payment"))          # one huge payment
    rows += [(200 + i, 2, 1, T0, 50, "Deposit") for i in range(3)]  # too little history
    rows.append((300, None, 1, T0, 10, "Deposit"))
    fact = spark.createDataFrame(rows, FACT)
    acc = spark.createDataFrame([(1, 1, "saving", 1000, T0, "Active"), (2, 2, "saving", 0, T0, "Active")], ACC)
    out = {r.TransactionID: r for r in score_transactions(fact, acc).collect()}
    assert len(out) == len(rows)
    assert out[99].IsAnomaly and out[99].AnomalyScore > 10
    assert not any(out[i].IsAnomaly for i in range(40))
    # accounts with little or no history are held against all amounts, which lie around 100
    assert out[200].AnomalyScore > 0 and out[300].AnomalyScore > out[200].AnomalyScore
    assert out[200].BalanceShare is None


def test_segments_separate_distinct_behaviours(spark):
    customers = spark.createDataFrame([(c,) for c in range(1, 41)], "CustomerID bigint")
    acc_rows, fact_rows, tid = [], [], 0
    for c in range(1, 41):
        busy = c <= 20
        acc_rows.append((c, c, "saving", 5_000_000 if busy else 100, T0, "Active" if busy else "closed"))
        for k in range(30 if busy else 1):
            tid += 1
            fact_rows.append((tid, c, 1, T0 + dt.timedelta(days=k), 90_000 if busy else 10, "Deposit"))
    feats = customer_features(customers, spark.createDataFrame(acc_rows, ACC),
                              spark.createDataFrame(fact_rows, FACT))
    seg = {r.CustomerID: r.Segment for r in segment_customers(feats, k=2).collect()}
    assert len(seg) == 40
    assert len({seg[c] for c in range(1, 21)}) == 1 and len({seg[c] for c in range(21, 41)}) == 1
    assert seg[1] != seg[21]


def test_outlier_among_equal_amounts_is_flagged(spark):
    rows = [(i, 1, 1, T0 + dt.timedelta(days=i), 100, "Payment") for i in range(50)]
    rows.append((50, 1, 1, T0, 100_000_000, "Payment"))
    acc = spark.createDataFrame([(1, 1, "saving", 1000, T0, "Active")], ACC)
    out = score_transactions(spark.createDataFrame(rows, FACT), acc).collect()
    assert {r.TransactionID for r in out if r.IsAnomaly} == {50}


def test_dated_rows_at_block_borders_are_not_backdated(spark):
    from ledgerstack.operators.scoring import backdated_transactions

    rows = [(99_900 + i, 7, 1, T0 + dt.timedelta(days=i), 10, "Payment") for i in range(220)]
    got = backdated_transactions(spark.createDataFrame(rows, FACT)).collect()
    # only the first rows of the table, which have no earlier neighbours, can look early
    assert all(r.TransactionID < 99_910 for r in got)


def test_backdated_rows_are_found(spark):
    from ledgerstack.operators.scoring import backdated_transactions

    rows = []
    for i in range(300):
        when = T0 + dt.timedelta(hours=3 * i)
        if i in (50, 120, 121, 299):
            when -= dt.timedelta(days=30)  # booked late, dated a month back
        rows.append((1000 + i, 7, 1, when, 10, "Payment"))
    rows.append((5000, 7, 1, None, 10, "Payment"))
    got = {r.TransactionID: r.DaysBack for r in
           backdated_transactions(spark.createDataFrame(rows, FACT), id_block=100).collect()}
    assert set(got) == {1050, 1120, 1121, 1299}
    assert all(29 <= d <= 31 for d in got.values())
