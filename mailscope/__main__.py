"""Command line: ``python -m mailscope <command> ...`` (or through ``spark-submit``).

Commands:

- ``full-analysis``: clean and classify every extract in a landing folder,
  write the enriched Parquet table, and print the three reports.
- ``refresh``: fold newly landed extracts into a summary store.
- ``stream``: keep the summaries current with Structured Streaming.
- ``export``: write a store's committed summaries as CSV folders.
- ``adopt``: start a summary store from exported CSV summaries and a JSON ledger.
- ``report``: run one report over a folder of Parquet tables and print it.
- ``dashboard``: run one report as a roll-up of an exact store's measure state.
"""

from __future__ import annotations

import argparse
import sys

from mailscope.incremental.refresh import refresh_landing
from mailscope.incremental.store import EXACT, PAIRWISE, STREAM, SummaryStore
from mailscope.plans import checks, dashboard, ingest, reports, state_reports, trends
from mailscope.plans.export import EXPORTS, export_summaries
from mailscope.plans.full_analysis import full_analysis_from_extracts
from mailscope.session import build_session
from mailscope.sources.files import scan_ledger
from mailscope.sources.summaries import scan_summary
from mailscope.sources.zips import scan_zip_classes
from mailscope.streaming.refresh_stream import start_enriched_stream, start_summary_stream

# Reports runnable by name over a folder of Parquet tables.
REPORTS = {
    name[: -len("_from_tables")]: fn
    for module in (reports, dashboard, checks, ingest, trends)
    for name, fn in vars(module).items()
    if name.endswith("_from_tables") and callable(fn)
}


# Reports runnable as roll-ups of the measure state.
STATE_REPORTS = {
    name: fn
    for name, fn in vars(state_reports).items()
    if callable(fn) and not name.startswith("_") and name in REPORTS
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="mailscope", description=__doc__.splitlines()[0])
    p.add_argument("--master", help="Spark master (default: as launched)")
    sub = p.add_subparsers(dest="command", required=True)

    fa = sub.add_parser("full-analysis", help="clean, classify and store every extract, then report")
    fa.add_argument("--landing", required=True, help="folder of extract*.gz files")
    fa.add_argument("--zips", required=True, help="ZIP list CSV (ZIP_CODE, FORHP_Rural_approximation)")
    fa.add_argument("--out", required=True, help="output folder of the enriched Parquet table")
    fa.add_argument("--spread", type=int, help="deal lines over this many tasks after the scan (large files)")

    rf = sub.add_parser("refresh", help="fold new extracts into a summary store")
    rf.add_argument("--landing", required=True)
    rf.add_argument("--zips", required=True)
    rf.add_argument("--state", required=True, help="summary store folder")
    rf.add_argument("--mode", choices=[EXACT, PAIRWISE], help="merge mode of a new store (default exact)")
    rf.add_argument("--spread", type=int, help="deal lines over this many tasks after the read (large files)")

    st = sub.add_parser("stream", help="keep summaries current with Structured Streaming")
    st.add_argument("--landing", required=True)
    st.add_argument("--zips", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--out", required=True)
    st.add_argument("--enriched", action="store_true", help="append enriched lines instead of summaries")
    st.add_argument("--continuous", action="store_true", help="keep polling instead of stopping when caught up")
    st.add_argument("--interval", default="1 minute")
    st.add_argument("--spread", type=int, help="deal lines over this many tasks after the read (large files)")

    ex = sub.add_parser("export", help="write a store's committed summaries as CSV folders")
    ex.add_argument("--state", required=True)
    ex.add_argument("--out", required=True)

    ad = sub.add_parser("adopt", help="start a store from CSV summary folders and a JSON ledger")
    ad.add_argument("--results", required=True, help="folder holding rural_urban_summary/, district_summary/, "
                                                     "mailtype_summary/")
    ad.add_argument("--ledger", required=True, help="JSON array of processed file names")
    ad.add_argument("--state", required=True, help="new summary store folder")

    db = sub.add_parser("dashboard", help="run one report from an exact store's measure state")
    db.add_argument("name", choices=sorted(STATE_REPORTS))
    db.add_argument("--state", required=True, help="summary store folder kept in exact mode")
    db.add_argument("--rows", type=int, default=50)

    rp = sub.add_parser("report", help="run one report over a folder of Parquet tables")
    rp.add_argument("name", choices=sorted(REPORTS))
    rp.add_argument("--tables", required=True)
    rp.add_argument("--rows", type=int, default=50)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "full-analysis":
        result = full_analysis_from_extracts(spark, args.landing, args.zips, args.out, args.spread)
        for title, df in (("Rural vs urban", result.class_report), ("By mail product", result.product_report),
                          ("Worst rural districts", result.worst_rural_districts)):
            print(f"=== {title} ===")
            df.show(20, truncate=False)
    elif args.command == "refresh":
        store = SummaryStore(spark, args.state)
        outcome = refresh_landing(spark, store, args.landing, scan_zip_classes(spark, args.zips), args.mode,
                                  args.spread)
        print(outcome)
    elif args.command == "stream":
        zips = scan_zip_classes(spark, args.zips)
        start = start_enriched_stream if args.enriched else start_summary_stream
        query = start(spark, args.landing, zips, args.checkpoint, args.out,
                      once=not args.continuous, interval=args.interval, spread=args.spread)
        query.awaitTermination()
    elif args.command == "export":
        store = SummaryStore(spark, args.state)
        summaries = {
            "rural_urban_summary": store.class_summary(),
            "district_summary": store.district_summary(),
            "mailtype_summary": store.product_summary(),
        }
        if store.mode() != PAIRWISE:
            # Exact state carries both classes, so the direction chart's summaries come with it.
            state = store.read("state", store.committed_version())
            summaries["origin_summary"] = state_reports.origin_summary(state)
            summaries["dest_summary"] = state_reports.dest_summary(state)
        export_summaries(summaries, args.out)
    elif args.command == "adopt":
        store = SummaryStore(spark, args.state)
        base = args.results.rstrip("/")
        summaries = {name: scan_summary(spark, f"{base}/{name}", schema) for name, schema in EXPORTS.items()}
        version = store.adopt(summaries["rural_urban_summary"], summaries["district_summary"],
                              summaries["mailtype_summary"], scan_ledger(spark, args.ledger, "json"))
        print(f"adopted as version {version}")
    elif args.command == "dashboard":
        store = SummaryStore(spark, args.state)
        if store.mode() not in (EXACT, STREAM):
            raise SystemExit(f"{args.state} keeps {store.mode()} summaries; dashboards need an exact store")
        state = store.read("state", store.committed_version())
        STATE_REPORTS[args.name](state).show(args.rows, truncate=False)
    elif args.command == "report":
        REPORTS[args.name](spark, args.tables).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
