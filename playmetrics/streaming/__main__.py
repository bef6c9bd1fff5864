"""Run streaming jobs until stopped::

    python -m playmetrics.streaming JOB [JOB ...] --topics DIR --out DIR [--tap]

The program ends cleanly on Ctrl-C or a termination signal: each query finishes its batch
first.  Started again with the same checkpoints, it goes on where it stopped.
"""

from __future__ import annotations

import argparse
import signal
import threading

from playmetrics.session import get_session
from playmetrics.streaming.runner import PROGRAMS, Topics, print_tap, run_until_stopped, start_programs


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="playmetrics.streaming")
    ap.add_argument("jobs", nargs="+", choices=sorted(PROGRAMS), metavar="JOB", help=", ".join(sorted(PROGRAMS)))
    source = ap.add_mutually_exclusive_group(required=True)
    source.add_argument("--topics", help="folder with one folder of record files per topic")
    source.add_argument("--kafka", help="bootstrap servers; needs Spark's Kafka connector")
    ap.add_argument("--out", required=True, help="folder for the results, one folder per job")
    ap.add_argument("--snapshot", help="customers as JSON lines, for country_counts_snapshot")
    ap.add_argument("--every", default="10 seconds", help="time between triggers")
    ap.add_argument("--once", action="store_true", help="read what is there, then end")
    ap.add_argument("--tap", action="store_true", help="print some results of every batch")
    ap.add_argument("--checkpoints", help="folder for the progress of the jobs; default: spark.checkpoint.dir")
    ap.add_argument("--master")
    args = ap.parse_args(argv)

    stop = threading.Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop.set())
    spark = get_session("playmetrics-streaming", args.master)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    queries = start_programs(args.jobs, Topics(spark, args.topics, args.kafka, args.snapshot), args.out, args.checkpoints,
                             trigger=trigger, tap=print_tap if args.tap else None)
    run_until_stopped(queries, stop)


if __name__ == "__main__":
    main()
