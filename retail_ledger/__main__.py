"""Command line: run one job over a data folder and write its result as Parquet."""

from __future__ import annotations

import argparse
import dataclasses
from datetime import date, datetime

from retail_ledger.config import DEFAULT, Config
from retail_ledger.plans.jobs import JOBS
from retail_ledger.session import build_session


def parse_args(argv: list[str] | None, now: datetime) -> tuple[argparse.Namespace, Config]:
    """The arguments and the run settings they make; business date and run time default to now."""
    parser = argparse.ArgumentParser(prog="python -m retail_ledger", description=__doc__)
    parser.add_argument("--list", action="version", version="\n".join(sorted(JOBS)), help="print the jobs' names")
    parser.add_argument("job", choices=sorted(JOBS), metavar="job")
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("result", help="new folder for the job's result")
    parser.add_argument("--run-time", type=datetime.fromisoformat, default=now.replace(microsecond=0),
                        help="time stamped on written rows, as 2026-01-01T06:00:00 (default: now)")
    parser.add_argument("--as-of", type=date.fromisoformat, help="business date (default: the day of the run time)")
    parser.add_argument("--output", help="folder that keeps the next tables and the outbox from run to run")
    args = parser.parse_args(argv)
    return args, dataclasses.replace(
        DEFAULT, run_ts=args.run_time, as_of=args.as_of or args.run_time.date(), output=args.output
    )


def main() -> None:
    args, cfg = parse_args(None, datetime.now())
    JOBS[args.job](build_session(), args.data, cfg).write.mode("errorifexists").parquet(args.result)


if __name__ == "__main__":
    main()
