"""Run one job: ``python -m playmetrics JOB TABLES_DIR [--out PATH] [--param NAME=VALUE ...]``.

Without ``--out`` the first rows are printed; with it the result is written as
parquet to that new location (an existing one is an error, not replaced).  Numbers are given as
``--param size_ms=5000`` or ``--param eps=0.001``.
"""

from __future__ import annotations

import argparse
import json

from playmetrics.catalog import JOBS
from playmetrics.session import get_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="playmetrics")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("tables_dir")
    ap.add_argument("--out")
    ap.add_argument("--param", action="append", default=[])
    ap.add_argument("--master")
    args = ap.parse_args(argv)
    params = {}
    for p in args.param:
        name, _, value = p.partition("=")
        try:
            params[name] = json.loads(value)
        except ValueError:
            params[name] = value
    spark = get_session(f"playmetrics-{args.job}", master=args.master)
    df = JOBS[args.job](spark, args.tables_dir, **params)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(20, truncate=80)


if __name__ == "__main__":
    main()
