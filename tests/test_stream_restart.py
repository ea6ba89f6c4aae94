"""A stream goes on in a later Spark application, each a process of its own here."""

import datetime as dt
import json
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

RUN = """
import json, sys
from ledgerstack.plans import jobs
from ledgerstack.session import build_session
folder = sys.argv[1]
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": f"{folder}/shared"})
spark.sparkContext.setLogLevel("OFF")
days = jobs.stream_daily_totals(spark, f"{folder}/in", root=f"{folder}/streams").collect()
rows = jobs.stream_ingest_transactions(spark, f"{folder}/in", root=f"{folder}/streams").collect()
print(json.dumps([sorted([str(d.Date), d.TotalTransactions, d.TotalAmount] for d in days), sorted(r.TransactionID for r in rows)]))
"""


def _add(folder: Path, name: str, rows: list[tuple[int, int, int]]) -> None:
    """Write made-up transactions, each an id, a day of January and an amount."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({
        "transaction_id": pa.array([r[0] for r in rows], pa.int64()),
        "account_id": pa.array([1] * len(rows), pa.int64()),
        "transaction_date": pa.array([dt.datetime(2024, 1, r[1]) for r in rows], pa.timestamp("us")),
        "amount": pa.array([r[2] for r in rows], pa.int32()),
        "transaction_type": ["Deposit"] * len(rows),
        "branch_id": pa.array([1] * len(rows), pa.int64())}), folder / name)


def _run(folder: Path) -> list:
    done = subprocess.run([sys.executable, "-c", RUN, str(folder)], capture_output=True, text=True, timeout=240,
                          cwd=Path(__file__).parents[1], check=False)
    assert done.returncode == 0, done.stderr[-3000:]
    return json.loads(done.stdout.splitlines()[-1])


def test_streams_go_on_in_another_application(tmp_path):
    source = tmp_path / "in" / "src_txn.parquet"
    _add(source, "a.parquet", [(1, 1, 10), (2, 2, 20)])
    assert _run(tmp_path) == [[["2024-01-01", 1, 10], ["2024-01-02", 1, 20]], [1, 2]]
    _add(source, "b.parquet", [(2, 2, 20), (3, 2, 5)])  # one transaction comes again
    assert _run(tmp_path) == [[["2024-01-01", 1, 10], ["2024-01-02", 2, 25]], [1, 2, 3]]
