"""Command line: run the daily refresh or a report against a warehouse.

    python -m ledgerstack refresh SOURCE_DIR WAREHOUSE
    python -m ledgerstack daily-report WAREHOUSE START END
    python -m ledgerstack balance-report WAREHOUSE NAME_PATTERN

Run it with ``spark-submit`` on a cluster (the session comes from the
submitting environment) or plainly with ``python`` for a local session.
"""

from __future__ import annotations

import argparse
import sys

from ledgerstack.plans import refresh, reports
from ledgerstack.schemas import GOLD
from ledgerstack.session import build_session
from ledgerstack.sources.catalog import SourceFolder
from ledgerstack.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerstack")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="sources → bronze → silver → gold, with findings")
    r.add_argument("source_dir")
    r.add_argument("warehouse")
    d = sub.add_parser("daily-report", help="transactions per day over a date range")
    d.add_argument("warehouse")
    d.add_argument("start")
    d.add_argument("end")
    b = sub.add_parser("balance-report", help="balances of active accounts by customer name pattern")
    b.add_argument("warehouse")
    b.add_argument("name")
    args = parser.parse_args(argv)

    spark = build_session()
    wh = Warehouse(spark, args.warehouse)
    if args.command == "refresh":
        for result in refresh.daily_refresh(SourceFolder(spark, args.source_dir), wh):
            print(f"{result.layer}\t{result.table_name}\t{result.rows}")
    elif args.command == "daily-report":
        reports.daily_transaction_report(wh.read(GOLD, "FactTransaction"), args.start,
                                         args.end).show(truncate=False)
    else:
        reports.customer_balance_report(wh.read(GOLD, "DimAccount"), wh.read(GOLD, "DimCustomer"),
                                        wh.read(GOLD, "FactTransaction"), args.name).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
