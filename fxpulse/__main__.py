"""Command line: run a named report, the scheduled freshness check, or the
tick stream.

    python -m fxpulse report latest_rates /data/tables [--out /data/out/latest_rates]
    python -m fxpulse check-freshness /data/tables
    python -m fxpulse stream /data/topic /data/ticks /data/quarantine /data/checkpoints [--continuous]
"""

from __future__ import annotations

import argparse
import sys

from fxpulse.plans import reports
from fxpulse.session import build_session


def _report_names() -> list[str]:
    import inspect

    return sorted(
        name
        for name, fn in vars(reports).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == reports.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fxpulse")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one named report")
    rep.add_argument("name", choices=_report_names())
    rep.add_argument("tables")
    rep.add_argument("--out", help="write the result as Parquet here instead of printing it")
    rep.add_argument("--rows", type=int, default=20)
    fresh = sub.add_parser("check-freshness", help="staleness checks; exit status 1 when one fails")
    fresh.add_argument("tables")
    stream = sub.add_parser("stream", help="consume the tick topic folder into the tick table")
    stream.add_argument("topic")
    stream.add_argument("output")
    stream.add_argument("quarantine")
    stream.add_argument("checkpoints")
    stream.add_argument("--continuous", action="store_true", help="keep running instead of one bounded replay")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "report":
        df = getattr(reports, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
        return 0
    if args.command == "check-freshness":
        rows = reports.freshness_monitor(spark, args.tables).collect()
        for row in rows:
            print(f"{row.check_name}\t{row.observed}\t{'pass' if row.passed else 'fail'}")
        return 0 if all(r.passed for r in rows) else 1
    from fxpulse.streaming.tick_stream import read_tick_stream, start_tick_pipeline

    messages = read_tick_stream(spark, args.topic)
    queries = start_tick_pipeline(
        messages, args.output, args.quarantine, args.checkpoints, available_now=not args.continuous
    )
    for query in queries:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
