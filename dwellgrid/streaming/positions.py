"""Keeping cell values and the top hot spots current while position reports stream in.

The grid is fitted to every report seen so far, so it grows as reports
arrive, and a late report never gets dropped. The state kept between
micro-batches is the visit spans of each object keyed by *unclamped*
indexes relative to the grid origin (lon_min, lat_min, ts_min):

* a new batch only merges its spans into that state (min/max per key),
  which is kept in blocks of ``SPAN_BLOCK_SLICES`` time slices: a batch
  rewrites only the blocks its reports fall in, usually the newest one or
  two, since reports arrive roughly in time order;
  the segment counts nx, ny, nt are applied when results are published, by
  clamping the indexes and regrouping the spans, which is exactly what
  binning every report on the final grid gives;
* only when a batch moves the origin (a new minimum) is the state rebuilt
  from the stored reports; in practice the extreme minima arrive early.

Each micro-batch writes its reports, its state version and its published
result into new folders, then a progress row that commits them; a batch
replayed after a stop or a lost executor either finds its progress row and
does nothing, or writes a fresh attempt that the old one's missing progress
row leaves unread. Nothing is replaced or deleted. Spark's checkpoint
records which input files each batch read, so restarting resumes where the
stream stopped.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.cells import cell_index, linear_id
from ..operators.dwell import cell_values
from ..operators.grid import EXTENT_COLUMNS, Grid
from ..plans.hotspots import HotspotParams, analyze_cells, ranked
from ..sources.positions import positions_to_points

POSITIONS_SCHEMA = "object_id string, ts timestamp, lon double, lat double, received_at timestamp"
SPAN_KEYS = ("gx", "gy", "gt", "object_id")
# Reports as stored per batch attempt, tagged with the attempt that wrote them.
STORED_POINTS_SCHEMA = "object_id string, ts_ms bigint, lon double, lat double, attempt string"
CELLS = "cells"
HOTSPOTS = "hotspots"


def position_stream(spark: SparkSession, folder: str, pattern: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Position reports of every new Parquet file under ``folder``."""
    reader = spark.readStream.schema(POSITIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(os.path.join(folder, pattern))


def _raw_spans(points: DataFrame, origin: dict, params: HotspotParams) -> DataFrame:
    step_ms = 86_400_000.0 * float(params.step_days)
    binned = points.select(
        cell_index(F.col("lon"), origin["lon_min"], params.cell_size).alias("gx"),
        cell_index(F.col("lat"), origin["lat_min"], params.cell_size).alias("gy"),
        cell_index(F.col("ts_ms"), float(origin["ts_min_ms"]), step_ms).alias("gt"),
        "object_id",
        "ts_ms",
    )
    return binned.groupBy(*SPAN_KEYS).agg(F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))


SPAN_SCHEMA = "gx bigint, gy bigint, gt bigint, object_id string, first_ms bigint, last_ms bigint"


def _with_block(spans: DataFrame) -> DataFrame:
    return spans.withColumn("block", F.expr(f"gt div {SPAN_BLOCK_SLICES}"))


def _of_attempts(points: DataFrame, attempts: DataFrame) -> DataFrame:
    """Stored reports of the given attempts. A shuffle by attempt would bring all
    reports of a batch to one task, so the few ids are sent to every task."""
    return points.join(F.broadcast(attempts), "attempt", "left_semi")


def cells_from_spans(spans: DataFrame, grid: Grid) -> DataFrame:
    """Cell values of the grid from spans keyed by unclamped indexes."""
    x = F.least(F.col("gx"), F.lit(grid.nx - 1))
    y = F.least(F.col("gy"), F.lit(grid.ny - 1))
    t = F.least(F.col("gt"), F.lit(grid.nt - 1))
    visits = spans.select(linear_id(x, y, t, grid.nx, grid.ny).alias("cell_id"), "object_id", "first_ms", "last_ms")
    merged = visits.groupBy("cell_id", "object_id").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    return cell_values(merged.select("cell_id", "object_id", (F.col("last_ms") - F.col("first_ms")).alias("dwell_ms")), grid)


def _merge_extent(prev: dict | None, batch: dict) -> dict:
    if prev is None or prev.get("lon_min") is None:
        return {c: batch[c] for c in EXTENT_COLUMNS}
    if batch["lon_min"] is None:
        return {c: prev[c] for c in EXTENT_COLUMNS}
    out = {}
    for c in EXTENT_COLUMNS:
        out[c] = min(prev[c], batch[c]) if c.endswith("_min") or c.endswith("min_ms") else max(prev[c], batch[c])
    return out


PROGRESS_SCHEMA = (
    "batch_id bigint, attempt string, n_reports bigint, n_late bigint, total_reports bigint, "
    "total_late bigint, max_ts_ms bigint, lon_min double, lon_max double, lat_min double, lat_max double, "
    "ts_min_ms bigint, ts_max_ms bigint, points_path string, "
    "spans array<struct<block:bigint,path:string>>, result_path string"
)
# Time slices per block of span state; a batch rewrites only the blocks its
# reports fall in.
SPAN_BLOCK_SLICES = 32


def _progress_rows(spark: SparkSession, progress_dir: str) -> DataFrame:
    try:
        return spark.read.option("recursiveFileLookup", "true").schema(PROGRESS_SCHEMA).parquet(progress_dir)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], PROGRESS_SCHEMA)


class DwellStream:
    """The per-batch work of a position stream, with its state under ``state_dir``.

    ``publish`` is ``"cells"`` (cell values) or ``"hotspots"`` (the ranked
    top-k list with ``params``). Every attempt at a batch writes new folders;
    its progress row, written last, commits them. A batch replayed after its
    progress row was written is skipped, so nothing is written twice and no
    folder is ever replaced or deleted.
    """

    def __init__(self, state_dir: str, params: HotspotParams = HotspotParams(), publish: str = CELLS):
        if publish not in (CELLS, HOTSPOTS):
            raise ValueError(f"publish must be {CELLS!r} or {HOTSPOTS!r}, got {publish!r}")
        self.params = params.validate()
        self.publish = publish
        self.state_dir = state_dir
        self.progress_dir = os.path.join(state_dir, "progress")

    def _attempt_path(self, kind: str, batch_id: int, attempt: str) -> str:
        return os.path.join(self.state_dir, kind, f"batch-{int(batch_id):012d}", f"attempt-{attempt}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = _progress_rows(spark, self.progress_dir)
        if progress.where(F.col("batch_id") == int(batch_id)).limit(1).count() > 0:
            return
        latest = progress.where(F.col("batch_id") < int(batch_id)).orderBy(F.col("batch_id").desc()).limit(1).collect()
        prev = latest[0].asDict() if latest else None
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        points = positions_to_points(batch).withColumn("attempt", F.lit(attempt)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            points_path = self._attempt_path("points", batch_id, attempt)
            points.write.parquet(points_path)
            high_water = prev["max_ts_ms"] if prev else None
            late = F.col("ts_ms") < F.lit(high_water) if high_water is not None else F.lit(False)
            summary = points.agg(
                F.count(F.lit(1)).alias("n_reports"),
                F.count(F.when(late, F.lit(1))).alias("n_late"),
                F.min("lon").alias("lon_min"),
                F.max("lon").alias("lon_max"),
                F.min("lat").alias("lat_min"),
                F.max("lat").alias("lat_max"),
                F.min("ts_ms").alias("ts_min_ms"),
                F.max("ts_ms").alias("ts_max_ms"),
            ).first().asDict()
            ext = _merge_extent(prev, summary)
            manifest, result_path = None, None
            if ext["lon_min"] is not None:
                origin = ("lon_min", "lat_min", "ts_min_ms")
                rebuild = prev is None or not prev.get("spans") or any(ext[c] != prev[c] for c in origin)
                touched = []
                if rebuild:
                    # The grid origin moved: rebin every committed report.
                    # Reports of attempts that never committed are left out
                    # by a semi-join on the attempt id they carry.
                    stored = (
                        spark.read.option("recursiveFileLookup", "true")
                        .schema(STORED_POINTS_SCHEMA)
                        .parquet(os.path.join(self.state_dir, "points"))
                    )
                    committed = progress.select("attempt").union(spark.createDataFrame([(attempt,)], "attempt string"))
                    spans = _with_block(_raw_spans(_of_attempts(stored, committed), ext, self.params))
                    manifest = {}
                else:
                    # Only the blocks this batch's reports fall in are merged
                    # and rewritten; the others stay where they are.
                    fresh = _with_block(_raw_spans(points, ext, self.params))
                    manifest = {e["block"]: e["path"] for e in prev["spans"]}
                    touched = [r["block"] for r in fresh.select("block").distinct().collect()]
                    old_paths = [manifest[b] for b in touched if b in manifest]
                    merged = fresh
                    if old_paths:
                        old = spark.read.schema(SPAN_SCHEMA).parquet(*old_paths)
                        merged = _with_block(old).unionByName(fresh)
                    spans = merged.groupBy(*SPAN_KEYS, "block").agg(
                        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
                    )
                if rebuild or touched:
                    spans_root = self._attempt_path("spans", batch_id, attempt)
                    spans.write.partitionBy("block").parquet(spans_root)
                    written = spark.read.parquet(spans_root).select("block").distinct().collect()
                    manifest.update({int(r["block"]): os.path.join(spans_root, f"block={int(r['block'])}") for r in written})
                    result_path = self._attempt_path("results", batch_id, attempt)
                    self._publish(spark, list(manifest.values()), result_path, ext)
                else:
                    # No clean report in this batch: state and result stand.
                    result_path = prev["result_path"]
            elif prev is not None:
                manifest = {e["block"]: e["path"] for e in (prev["spans"] or [])}
                result_path = prev["result_path"]
            spans_entries = [(int(b), p) for b, p in sorted(manifest.items())] if manifest is not None else None
            self._commit(spark, batch_id, attempt, summary, ext, prev, points_path, spans_entries, result_path)
        finally:
            points.unpersist()

    def _publish(self, spark: SparkSession, span_paths: list[str], result_path: str, ext: dict) -> None:
        grid = Grid.from_extent(ext, self.params.cell_size, self.params.step_days)
        spans = spark.read.schema(SPAN_SCHEMA).parquet(*span_paths)
        cells = cells_from_spans(spans, grid)
        if self.publish == CELLS:
            cells.write.parquet(result_path)
            return
        cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ranked(analyze_cells(cells, grid, self.params)).write.parquet(result_path)
        finally:
            cells.unpersist()

    def _commit(self, spark, batch_id, attempt, summary, ext, prev, points_path, spans_entries, result_path) -> None:
        prev = prev or {}
        row = (
            int(batch_id),
            attempt,
            int(summary["n_reports"]),
            int(summary["n_late"]),
            int(summary["n_reports"]) + int(prev.get("total_reports") or 0),
            int(summary["n_late"]) + int(prev.get("total_late") or 0),
            ext["ts_max_ms"],
            *[ext[c] for c in EXTENT_COLUMNS],
            points_path,
            spans_entries,
            result_path,
        )
        frame = spark.createDataFrame([row], PROGRESS_SCHEMA)
        frame.coalesce(1).write.parquet(self._attempt_path("progress", batch_id, attempt))


def start_position_stream(
    spark: SparkSession,
    source_folder: str,
    state_dir: str,
    checkpoint_path: str,
    params: HotspotParams = HotspotParams(),
    publish: str = CELLS,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining cell values or the top-k list of a position feed.

    Restarting with the same ``checkpoint_path`` and ``state_dir`` resumes
    where the previous run stopped, without losing or double-counting any
    report.
    """
    handler = DwellStream(state_dir, params, publish)
    stream = position_stream(spark, source_folder, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_progress(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per committed batch: reports, late reports, the extent so far
    and the paths of the batch's state and published result."""
    return _progress_rows(spark, os.path.join(state_dir, "progress"))


def read_published(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest published result (cell values or the top-k list)."""
    latest = (
        read_progress(spark, state_dir)
        .where(F.col("result_path").isNotNull())
        .orderBy(F.col("batch_id").desc())
        .select("result_path")
        .first()
    )
    if latest is None:
        raise ValueError("the stream has not published a result yet")
    return spark.read.parquet(latest["result_path"])
