"""Whole jobs over a position log folder: ingest, and log to hot spot report."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import MALFORMED, VALID, line_status, parsed_columns
from ..operators.ingest import POINT_COLUMNS, parse_points, with_tokens
from ..sources.logs import scan_logs
from .hotspots import (
    RANKED_AS_WRITTEN_COLUMNS,
    HotspotParams,
    analyze,
    analyze_as_written,
    ranked,
)
from .outputs import check_apart, output_folder
from .report import AS_WRITTEN_REPORT_SCHEMA, REPORT_SCHEMA, write_hotspots

POINTS_SCHEMA = "object_id string, ts_ms bigint, lon double, lat double"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestCounts:
    """Line counts of one ingest run."""

    lines_read: int
    lines_kept: int
    lines_quarantined: int
    lines_skipped: int


def ingest_logs(
    spark: SparkSession, folder: str, points_path: str, quarantine_path: str, replace: bool = False
) -> tuple[DataFrame, IngestCounts]:
    """Read a log folder, write its points as Parquet and set malformed lines aside.

    Valid lines go to ``points_path``; malformed lines, with their text and
    source file, go to ``quarantine_path``; header and wrong-arity lines are
    only counted. Both must be new folders, unless ``replace`` puts the new
    tables in place of those of an earlier run; a run that stops midway changes
    neither. The lines are read once for each, and counted as they pass the
    first time.
    """
    for output in (points_path, quarantine_path):
        check_apart(spark, folder, output)
    lines = with_tokens(scan_logs(spark, folder, with_source=True))
    parsed = parsed_columns(F.col("tok"))
    classified = lines.select(
        "line",
        "source_file",
        line_status(F.col("line"), F.col("tok")).alias("status"),
        *[parsed[c].alias(c) for c in POINT_COLUMNS],
    )
    seen = Observation()
    number = lambda status: F.count(F.when(F.col("status") == status, 1)).alias(status)
    counted = classified.observe(seen, F.count(F.lit(1)).alias("lines"), number(VALID), number(MALFORMED))
    with output_folder(spark, points_path, replace) as points, output_folder(spark, quarantine_path, replace) as quarantine:
        counted.where(F.col("status") == VALID).select(*POINT_COLUMNS).write.parquet(points)
        classified.where(F.col("status") == MALFORMED).select("source_file", "line").write.parquet(quarantine)
    found = seen.get
    counts = IngestCounts(
        lines_read=found["lines"],
        lines_kept=found[VALID],
        lines_quarantined=found[MALFORMED],
        lines_skipped=found["lines"] - found[VALID] - found[MALFORMED],
    )
    log.info(
        "ingested %s: %d lines read, %d kept, %d quarantined, %d skipped",
        folder,
        counts.lines_read,
        counts.lines_kept,
        counts.lines_quarantined,
        counts.lines_skipped,
    )
    return spark.read.schema(POINTS_SCHEMA).parquet(points_path), counts


def log_hotspot_report(
    spark: SparkSession, folder: str, output: str, params: HotspotParams = HotspotParams(), replace: bool = False
) -> DataFrame:
    """The command-line job: log folder to a Gi* top-k report.

    Parameters are checked before any input is read. Malformed lines are
    dropped. The report (rank, cell, coordinates, z, slice bounds and the
    run's parameters) fills the folder ``output``, with ``replace`` in place of
    an earlier report, and is returned read back. A folder without valid lines
    gives an empty report.
    """
    params.validate()
    check_apart(spark, folder, output)
    points = parse_points(scan_logs(spark, folder), on_malformed="drop")
    analysis = analyze(points, params)
    write_hotspots(ranked(analysis), output, params, replace=replace)
    return spark.read.schema(REPORT_SCHEMA).parquet(output)


def log_hotspot_report_as_written(
    spark: SparkSession, folder: str, output: str, params: HotspotParams = HotspotParams(), replace: bool = False
) -> DataFrame:
    """The command-line job as the original source computes it, with malformed
    lines dropped: legacy grid, unclamped ids, own-location lags, merged
    time slices. Report columns: rank, location id as cell_id, z and the
    run's parameters."""
    params.validate()
    check_apart(spark, folder, output)
    points = parse_points(scan_logs(spark, folder), on_malformed="drop")
    analysis = analyze_as_written(points, params)
    write_hotspots(analysis.top().select(*RANKED_AS_WRITTEN_COLUMNS), output, params, replace=replace)
    return spark.read.schema(AS_WRITTEN_REPORT_SCHEMA).parquet(output)
