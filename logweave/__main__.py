"""Command line: ``python -m logweave JOB --out DIR [--tables DIR] [--proxy-logs PATH ...] [--master URL]``."""

from __future__ import annotations

import argparse

from logweave.plans.runs import run
from logweave.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logweave", description="Run a log analytics job.")
    parser.add_argument("job", help="job name, e.g. bytes_by_url")
    parser.add_argument("--tables", help="folder with <table>.parquet datasets")
    parser.add_argument("--out", required=True, help="folder for the job's outputs")
    for kind in ("proxy", "web", "flow"):
        parser.add_argument(f"--{kind}-logs", help=f"file, folder or glob of {kind} log files, read instead of their table")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    logs = {"proxy": args.proxy_logs, "web": args.web_logs, "flow": args.flow_logs}
    run(spark, args.job, args.tables, args.out, {kind: path for kind, path in logs.items() if path})


if __name__ == "__main__":
    main()
