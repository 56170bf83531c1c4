"""Command line: run the daily load, or a schedule of daily loads, against a warehouse folder.

    python -m inboxlens daily    --root IN --warehouse OUT [--as-of 2025-12-31] [--mode parity]
    python -m inboxlens drop     --folder DROP --warehouse OUT [--as-of 2025-12-31]
    python -m inboxlens schedule --root IN --warehouse OUT --start 2025-10-01 --end 2025-12-31

``drop`` loads the report files lying in a folder; the other commands read the
input tables. The warehouse folder keeps the run-partitioned outputs and the run log, so
running the same command again skips the days already logged.
"""

from __future__ import annotations

import argparse
import datetime as dt

from inboxlens.plans.daily import RUN_HOUR, daily_run, run_id_of, run_schedule
from inboxlens.plans.drop_folder import load_day
from inboxlens.session import build_session
from inboxlens.sources.tables import load_tables
from inboxlens.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="inboxlens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily", "schedule"):
        p = sub.add_parser(name)
        p.add_argument("--root", required=True, help="folder with the input tables")
        p.add_argument("--warehouse", required=True, help="folder for the output tables")
        p.add_argument("--mode", default="parity", choices=("parity", "corrected"))
        p.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    sub.choices["daily"].add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    sub.choices["schedule"].add_argument("--start", type=dt.date.fromisoformat, required=True)
    sub.choices["schedule"].add_argument("--end", type=dt.date.fromisoformat, required=True)
    drop = sub.add_parser("drop")
    drop.add_argument("--folder", required=True, help="folder with the report files")
    drop.add_argument("--warehouse", required=True, help="folder for the output tables")
    drop.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    drop.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "drop":
        outcome = load_day(spark, args.folder, Warehouse(spark, args.warehouse), args.as_of)
        print(outcome or f"{args.as_of} is loaded already")
        return
    tables = load_tables(spark, args.root)
    wh = Warehouse(spark, args.warehouse)
    if args.command == "daily":
        run_id = run_id_of(args.as_of)
        logged = wh.run_log().where(f"run_id = {run_id}").collect()
        if logged:
            print(f"run {run_id} is already logged: {logged[0].asDict()}")
            return
        outcome = daily_run(tables, wh, args.as_of, dt.datetime.combine(args.as_of, dt.time(RUN_HOUR)),
                            run_id, args.mode)
        print(outcome)
    else:
        state = run_schedule(tables, wh, args.start, args.end, args.mode)
        print(f"visitors after {args.end}: {state.count()}")


if __name__ == "__main__":
    main()
