"""Command line: run a job or write a report.

    python -m courtside ingest STORE OUTPUT [--append]
    python -m courtside statistics STORE OUTPUT [--rules compat|standard]
    python -m courtside stream STORE OUTPUT (--records FOLDER | --servers HOSTS --topic NAME) [--once]
    python -m courtside refresh STORE OUTPUT
    python -m courtside recover STORE OUTPUT
    python -m courtside report NAME STORE OUTPUT
    python -m courtside list

``stream`` starts or resumes the continuous ingest, checked against the teams, players and games
of STORE. ``refresh`` brings the tables and player statistics of such an OUTPUT up to date;
``recover`` takes in rejects whose only fault is spelling. ``report`` writes the named report of STORE as Parquet under OUTPUT/NAME.parquet.
"""

from __future__ import annotations

import argparse
import sys

from courtside.plans import feed_reports, ingest, player_reports, publishing, quality_reports, store_jobs, team_reports

REPORT_MODULES = (player_reports, team_reports, quality_reports, feed_reports, store_jobs, publishing, ingest)
SKIP = {"read_dimensions", "validate_records", "accepted_events", "export_tables", "ingest_job", "ingest_store", "recovered_events",
        "write_event_tables", "read_ingested", "new_records", "write_run", "commit_runs", "is_committed", "start_statistics"}


def reports() -> dict:
    """Every public ``(spark, store)`` function of the plan modules, by name."""
    found = {}
    for module in REPORT_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or name in SKIP or name.endswith("_job") or not callable(fn):
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and fn.__module__ == module.__name__ and code.co_varnames[:2] == ("spark", "store"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courtside")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("store")
    p.add_argument("output")
    p.add_argument("--append", action="store_true")
    p = sub.add_parser("statistics")
    p.add_argument("store")
    p.add_argument("output")
    p.add_argument("--rules", default="compat", choices=["compat", "standard"])
    p = sub.add_parser("stream")
    p.add_argument("store")
    p.add_argument("output")
    p.add_argument("--records")
    p.add_argument("--servers")
    p.add_argument("--topic")
    p.add_argument("--once", action="store_true")
    for name in ("refresh", "recover"):
        p = sub.add_parser(name)
        p.add_argument("store")
        p.add_argument("output")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("store")
    p.add_argument("output")
    sub.add_parser("list")
    args = parser.parse_args(argv)
    if args.command == "stream" and not (args.records or (args.servers and args.topic)):
        parser.error("stream needs --records, or --servers and --topic")
    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0
    from courtside.session import build_session
    from courtside.sources.tables import write_table
    from courtside.sources.versions import current_version
    from courtside.sources.wire import kafka_stream
    from courtside.streaming.ingest import record_files_stream, run_ingest

    spark = build_session("courtside")
    if args.command == "ingest":
        ingest.ingest_store(spark, args.store, args.output, mode="append" if args.append else "overwrite")
    elif args.command == "statistics":
        player_reports.player_statistics_job(spark, current_version(spark, args.store), args.output, rules=args.rules)
    elif args.command == "stream":
        records = record_files_stream(spark, args.records) if args.records else kafka_stream(spark, args.servers, args.topic)
        for query in run_ingest(records, ingest.read_dimensions(spark, args.store), args.output, available_now=args.once):
            query.awaitTermination()
    elif args.command == "refresh":
        player_reports.streamed_statistics_job(spark, ingest.read_dimensions(spark, args.store), args.output)
    elif args.command == "recover":
        ingest.recover_rejects_job(spark, ingest.read_dimensions(spark, args.store), args.output)
    else:
        table = reports()[args.name](spark, current_version(spark, args.store))
        write_table(table, args.output, args.name)
    return 0


if __name__ == "__main__":
    sys.exit(main())
