"""Streaming jobs end equal to their batch counterparts, across stops and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from dwellgrid.operators.dwell import cells_from_points
from dwellgrid.operators.grid import Grid, assign_cells
from dwellgrid.plans.hotspots import HotspotParams, hotspots
from dwellgrid.sources.positions import positions_to_points
from dwellgrid.sources.tables import read_positions
from dwellgrid.streaming import positions as stream
from dwellgrid.streaming.positions import CELLS, HOTSPOTS, read_progress, read_published, start_position_stream

from .helpers import assert_same_rows, spark_rows


POS_SCHEMA = "object_id string, ts timestamp, lon double, lat double, received_at timestamp"


def _ts(seconds):
    return dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def _wave(spark, rows):
    return spark.createDataFrame([(o, _ts(t), lon, lat, _ts(r)) for o, t, lon, lat, r in rows], POS_SCHEMA)


# Made-up reports: wave 2 moves the grid origin (a new minimum), wave 3 holds
# late and repeated reports and a bad row inside the current extent.
WAVES = [
    [("a", 0, 1.0, 1.0, 5), ("a", 3600, 1.2, 1.0, 3700), ("b", 100, 1.5, 1.5, 200), ("b", 7200, 1.5, 1.5, 7300)],
    [("a", 90000, 0.4, 0.9, 90010), ("c", 95000, 2.0, 2.0, 95010), ("c", 99000, 2.0, 2.0, 99010)],
    [
        ("a", 1800, 1.0, 1.0, 100000),
        ("a", 1800, 1.0, 1.0, 100000),
        ("b", 7300, 1.5, 1.5, 100050),
        ("c", 96000, 2.0, 2.0, 100060),
        (None, 96000, 2.0, 2.0, 100070),
        ("d", 97000, float("nan"), 2.0, 100080),
    ],
]


def _run_waves(spark, scratch, publish, params):
    source, state, ckpt = (os.path.join(scratch, p) for p in ("src", "state", "ckpt"))
    for i, rows in enumerate(WAVES):
        _wave(spark, rows).coalesce(1).write.parquet(os.path.join(source, f"wave-{i}"))
        start_position_stream(spark, source, state, ckpt, params, publish, available_now=True).awaitTermination()
    union = _wave(spark, [r for w in WAVES for r in w])
    return state, positions_to_points(union)


def test_stream_cell_values_equal_batch_over_all_reports(spark, scratch):
    params = HotspotParams(cell_size=0.5, step_days=1.0)
    state, points = _run_waves(spark, scratch, CELLS, params)
    grid = Grid.fit(points, params.cell_size, params.step_days)
    expected = cells_from_points(assign_cells(points, grid), grid)
    assert_same_rows(spark_rows(read_published(spark, state)), spark_rows(expected))
    progress = read_progress(spark, state).orderBy("batch_id").collect()
    assert [p.n_reports for p in progress] == [4, 3, 4]
    assert progress[-1].n_late == 4 and progress[-1].total_reports == 11


def test_stream_hotspots_equal_batch_over_all_reports(spark, scratch):
    params = HotspotParams(cell_size=0.5, step_days=1.0, radius=1, k=5)
    state, points = _run_waves(spark, scratch, HOTSPOTS, params)
    expected = hotspots(points, 0.5, 1.0, 1, 5, 2.0)
    assert_same_rows(spark_rows(read_published(spark, state)), spark_rows(expected))


def test_stream_of_position_table_matches_batch(spark, small_dir, scratch):
    positions = read_positions(spark, small_dir)
    source, state, ckpt = (os.path.join(scratch, p) for p in ("src", "state", "ckpt"))
    positions.repartitionByRange(6, "received_at").write.parquet(os.path.join(source, "all"))
    start_position_stream(
        spark, source, state, ckpt, HotspotParams(), CELLS, available_now=True, max_files_per_trigger=2
    ).awaitTermination()
    points = positions_to_points(positions)
    grid = Grid.fit(points)
    expected = cells_from_points(assign_cells(points, grid), grid)
    assert read_progress(spark, state).count() >= 3
    assert_same_rows(spark_rows(read_published(spark, state)), spark_rows(expected))


def test_replayed_and_interrupted_batches_leave_one_copy(spark, scratch):
    from dwellgrid.streaming.positions import DwellStream

    params = HotspotParams(cell_size=0.5, step_days=1.0)
    state = os.path.join(scratch, "state")
    handler = DwellStream(state, params, CELLS)
    first, second = _wave(spark, WAVES[0]), _wave(spark, WAVES[1])
    handler(first, 0)
    handler(first, 0)  # replay of a committed batch: nothing happens
    # An attempt that died after writing its reports but before committing.
    positions_to_points(second).write.parquet(os.path.join(state, "points", "batch-000000000001", "attempt-dead"))
    handler(second, 1)
    progress = read_progress(spark, state).orderBy("batch_id").collect()
    assert [p.batch_id for p in progress] == [0, 1]
    assert progress[-1].total_reports == 7
    points = positions_to_points(_wave(spark, WAVES[0] + WAVES[1]))
    grid = Grid.fit(points, params.cell_size, params.step_days)
    expected = cells_from_points(assign_cells(points, grid), grid)
    assert_same_rows(spark_rows(read_published(spark, state)), spark_rows(expected))


def test_batch_without_clean_reports_keeps_the_published_result(spark, scratch):
    from dwellgrid.streaming.positions import DwellStream

    params = HotspotParams(cell_size=0.5, step_days=1.0)
    state = os.path.join(scratch, "state")
    handler = DwellStream(state, params, CELLS)
    handler(_wave(spark, WAVES[0]), 0)
    before = spark_rows(read_published(spark, state))
    # Made-up reports that are all rejected: no object id, or a NaN coordinate.
    handler(_wave(spark, [(None, 50, 1.0, 1.0, 60), ("z", 60, float("nan"), 1.0, 70)]), 1)
    assert [p.n_reports for p in read_progress(spark, state).orderBy("batch_id").collect()] == [4, 0]
    assert_same_rows(spark_rows(read_published(spark, state)), before)
    handler(_wave(spark, WAVES[2]), 2)
    points = positions_to_points(_wave(spark, WAVES[0] + WAVES[2]))
    grid = Grid.fit(points, params.cell_size, params.step_days)
    assert_same_rows(spark_rows(read_published(spark, state)), spark_rows(cells_from_points(assign_cells(points, grid), grid)))


def test_stored_reports_are_not_dealt_by_attempt(spark):
    stored = spark.createDataFrame([("v", 1, 0.0, 0.0, "kept"), ("w", 1, 0.0, 0.0, "stopped")], stream.STORED_POINTS_SCHEMA)
    kept = stream._of_attempts(stored, spark.createDataFrame([("kept",)], "attempt string"))
    assert [r.object_id for r in kept.collect()] == ["v"]
    assert "hashpartitioning(attempt" not in kept._jdf.queryExecution().toString()
