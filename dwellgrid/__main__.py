"""Command line: hot spot reports and log ingest.

    python -m dwellgrid report --logs FOLDER --output PATH [parameters]
    python -m dwellgrid report --positions FOLDER --output PATH [parameters]
    python -m dwellgrid ingest --logs FOLDER --output PATH
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from .plans.hotspots import AS_WRITTEN, PUBLISHED, HotspotParams, analyze, analyze_as_written, ranked
from .plans.ingest import ingest_logs, log_hotspot_report, log_hotspot_report_as_written
from .plans.report import write_hotspots


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m dwellgrid", description="Space-time hot spot analysis on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="rank space-time hot spots and write a report")
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--logs", help="folder of text position logs (one sub-folder per day)")
    source.add_argument("--positions", help="folder holding a positions Parquet table")
    report.add_argument("--output", required=True, help="folder for the report")
    report.add_argument("--cell-size", type=float, default=0.01, help="cell edge in degrees")
    report.add_argument("--step-days", type=float, default=1.0, help="time slice length in days")
    report.add_argument("--radius", type=int, default=1, help="neighbourhood radius in cells")
    report.add_argument("--top-k", type=int, default=500, help="number of cells to report")
    report.add_argument("--decay", type=float, default=2.0, help="weight decay base beyond distance 1")
    report.add_argument("--method", choices=[PUBLISHED, AS_WRITTEN], default=PUBLISHED)
    report.add_argument("--format", choices=["parquet", "csv", "text"], default="parquet")
    ingest = sub.add_parser("ingest", help="parse a log folder into a points table")
    ingest.add_argument("--logs", required=True)
    ingest.add_argument("--output", required=True, help="folder for the new points and quarantine tables")
    for command in (report, ingest):
        command.add_argument("--replace", action="store_true", help="put the output in place of that of an earlier run")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    params = None
    if args.command == "report":
        params = HotspotParams(args.cell_size, args.step_days, args.radius, args.top_k, args.decay).validate()

    from .session import build_session
    from .sources.positions import positions_to_points
    from .sources.tables import read_positions

    spark = build_session(master=args.master)
    if args.command == "ingest":
        _, counts = ingest_logs(
            spark, args.logs, os.path.join(args.output, "points"), os.path.join(args.output, "quarantine"), args.replace
        )
        print(json.dumps(counts.__dict__))
        return 0
    if args.logs and args.format == "parquet":
        job = log_hotspot_report if args.method == PUBLISHED else log_hotspot_report_as_written
        job(spark, args.logs, args.output, params, args.replace)
        return 0
    if args.logs:
        from .operators.ingest import parse_points
        from .sources.logs import scan_logs

        points = parse_points(scan_logs(spark, args.logs), on_malformed="drop")
    else:
        points = positions_to_points(read_positions(spark, args.positions))
    analysis = (analyze if args.method == PUBLISHED else analyze_as_written)(points, params)
    rows = ranked(analysis) if args.method == PUBLISHED else analysis.top().select("rank", "cell_id", "z")
    write_hotspots(rows, args.output, params, args.format, args.replace)
    return 0


if __name__ == "__main__":
    sys.exit(main())
