"""Quality findings obey their laws; streaming jobs resume without counting twice."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ledgerstack.sources.warehouse import Warehouse
from ledgerstack.streaming import transactions as streaming


def _write(spark, folder, name, rows):
    """One Parquet file per arriving extract, as the source system drops them."""
    cols = ["transaction_id", "account_id", "transaction_date", "amount", "transaction_type",
            "branch_id"]
    types = [pa.int64(), pa.int64(), pa.timestamp("us"), pa.int32(), pa.string(), pa.int64()]
    table = pa.table({c: pa.array([r[i] for r in rows], type=t)
                      for i, (c, t) in enumerate(zip(cols, types))})
    pq.write_table(table, f"{folder}/{name}")


def test_streams_resume_without_double_counting(spark, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = dt.datetime(2024, 3, 1, 23, 59, 59, 600000)
    first = [(1, 10, t, 5, "Deposit", 1), (1, 10, t, 5, "Deposit", 1), (2, 10, None, 7, "Payment", 1)]
    second = [(1, 10, t, 5, "Deposit", 1), (3, 11, t, None, "deposit ", 2), (4, None, t, 1, None, 2)]

    def run_all():
        raw = lambda: streaming.read_transaction_stream(spark, str(src), "*.parquet")
        streaming.ingest(raw(), str(tmp_path / "silver"), str(tmp_path / "ck_ingest"))
        streaming.daily_totals(raw(), wh, "stream", "daily", str(tmp_path / "ck_daily"))
        streaming.account_balances(raw(), wh, "stream", "acct", str(tmp_path / "ck_acct"))
        streaming.quality_counters(raw(), wh, "stream", "qc", str(tmp_path / "ck_qc"))

    _write(spark, str(src), "a.parquet", first)
    run_all()
    run_all()  # a restart with nothing new changes nothing
    _write(spark, str(src), "b.parquet", second)
    run_all()
    ingested = sorted((tuple(r) for r in spark.read.parquet(str(tmp_path / "silver")).collect()), key=lambda r: r[0])
    assert len(ingested) == 4 and ingested[0][2] == dt.datetime(2024, 3, 2, 0, 0, 0)
    daily = [tuple(r) for r in wh.read("stream", "daily").collect()]
    assert daily == [(dt.date(2024, 3, 2), 3, 6)]
    acct = sorted((tuple(r) for r in wh.read("stream", "acct").collect()), key=repr)
    assert acct == [(10, 2, 5, 7, -2), (11, 1, 0, 0, 0)]
    qc = {(r.metric, r.column_name): r.n for r in wh.read("stream", "qc").collect()}
    assert qc[("rows", None)] == 6 and qc[("nulls", "account_id")] == 1 and qc[("nulls", "amount")] == 1


def test_define_tables_creates_empty_typed_tables(spark, tmp_path):
    from ledgerstack.plans.refresh import define_tables
    from ledgerstack.schemas import ALL_TABLES

    wh = Warehouse(spark, str(tmp_path / "wh"))
    created = define_tables(wh)
    assert len(created) == len(ALL_TABLES)
    fact = wh.read("gold", "FactTransaction")
    assert fact.count() == 0 and fact.schema == ALL_TABLES["FactTransaction"].schema
    assert define_tables(wh) == []


def test_stream_fact_merge_resumes_and_rejects_conflicts(spark, tmp_path):

    src = tmp_path / "incoming"
    src.mkdir()
    t = dt.datetime(2024, 3, 1, 10, 0, 0)
    acc = spark.createDataFrame([(10,), (11,)], "AccountID bigint")
    br = spark.createDataFrame([(1,)], "BranchID bigint")
    fact = str(tmp_path / "fact")

    def run():
        raw = streaming.read_transaction_stream(spark, str(src), "*.parquet")
        streaming.fact_merge(raw, fact, acc, br, str(tmp_path / "ck"))

    _write(spark, str(src), "a.parquet", [(1, 10, t, 5, "Deposit", 1), (1, 10, t, 5, "Deposit", 1),
                                          (2, None, t, 7, "Payment", None)])
    run()
    _write(spark, str(src), "b.parquet", [(1, 10, t, 5, "Deposit", 1), (3, 11, t, 1, None, 1)])
    run()
    run()
    rows = sorted(tuple(r) for r in streaming.read_fact(spark, fact).collect())
    assert [r[0] for r in rows] == [1, 2, 3]
    _write(spark, str(src), "c.parquet", [(3, 11, t, 2, None, 1)])  # same id, other amount
    with pytest.raises(Exception):
        run()
    assert sorted(tuple(r) for r in streaming.read_fact(spark, fact).collect()) == rows


def test_cleanup_removes_old_versions_of_this_run_only(spark, tmp_path):
    def numbers(n):
        return spark.range(n).toDF("a")

    root = str(tmp_path / "wh")
    Warehouse(spark, root).publish("silver", "T", numbers(9))  # written by another run
    wh = Warehouse(spark, root)
    for n in (1, 2, 3):
        wh.publish("silver", "T", numbers(n))
    wh.publish("silver", "U", numbers(5))
    wh.stage("silver", "T", numbers(7))  # never committed
    assert [s.rows for s in wh.versions("silver", "T")] == [3, 2, 1, 9]
    old = wh.versions("silver", "T")[2].path
    assert wh.remove_superseded(2) == 1 and wh.remove_superseded(2) == 0
    other = Warehouse(spark, root)
    assert [other.open(s).count() for s in other.versions("silver", "T")] == [3, 2, 9]
    assert not (tmp_path / old).exists() and other.read("silver", "T").count() == 3
    assert wh.remove_superseded(1) == 1 and other.read("silver", "U").count() == 5
    with pytest.raises(ValueError):
        wh.remove_superseded(0)


def test_last_commit_is_current_whatever_was_staged_first(spark, tmp_path):
    one, two = (Warehouse(spark, str(tmp_path / "wh")) for _ in range(2))
    first = one.stage("silver", "T", spark.createDataFrame([(1,)], "a int"))
    two.publish("silver", "T", spark.createDataFrame([(2,)], "a int"))
    one.commit(first)
    reader = Warehouse(spark, str(tmp_path / "wh"))
    assert [r.a for r in reader.read("silver", "T").collect()] == [1]
    assert reader.versions("silver", "T")[0].version == first.version
