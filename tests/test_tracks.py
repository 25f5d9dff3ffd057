"""Tracks, encounters and trends against plain Python versions over small made-up points."""

import itertools
import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from dwellgrid import jobs
from dwellgrid.operators.frames import whole_groups
from dwellgrid.operators.grid import MS_PER_DAY, Grid, assign_cells
from dwellgrid.operators.scoring import coldest_cells, location_trends
from dwellgrid.plans.hotspots import HotspotParams, analyze

DAY = MS_PER_DAY
POINTS = "object_id string, ts_ms bigint, lon double, lat double"
GRID = Grid(0.0, 10.0, 0.0, 10.0, 0, 10 * DAY, 1.0, float(DAY), 10, 10, 10)


def metres(a, b):
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a, *b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(h)))


def tracks(points):
    """Distinct points of each vessel in order; ids lose outer spaces and case."""
    by_vessel = defaultdict(set)
    for name, *place in points:
        by_vessel[name.strip(" ").upper()].add(tuple(place))
    return {name: sorted(places) for name, places in by_vessel.items()}


def table(spark, points, schema=POINTS):
    return spark.createDataFrame(points, schema).repartition(5)


def needed(track, tolerance):
    (t, x, y), (u, v, w) = track[0], track[-1]
    errors = [math.hypot(px - x - (v - x) * (pt - t) / (u - t), py - y - (w - y) * (pt - t) / (u - t)) for pt, px, py in track[1:-1]]
    if not errors or max(errors) <= tolerance:
        return {track[0], track[-1]}
    far = 1 + errors.index(max(errors))
    return needed(track[: far + 1], tolerance) | needed(track[far:], tolerance)


def test_many_tracks_are_read_at_once_and_none_is_parted():
    keys = ["a"] * 3 + ["b"] * 9 + ["c"] + ["d"] * 4
    rows = pa.RecordBatch.from_pydict({"vessel": keys, "day": [0] * 5 + [1] * 12})
    for size in range(1, 19):
        tables = list(whole_groups((rows.slice(at, size) for at in range(0, 19, size)), ["vessel", "day"]))
        assert pa.concat_tables(tables).to_pylist() == rows.to_pylist()
        held = [set(map(tuple, (r.values() for r in t.to_pylist()))) for t in tables]
        assert sum(map(len, held)) == len(set.union(*held)) == 5
    assert len(tables) == 2  # one batch: all but the last track, then that one


def test_trends_of_all_slices(spark):
    points = []
    for day in range(9):
        points += [("up", day * DAY, 0.5, 0.5), ("up", day * DAY + 1000 * day, 0.5, 0.5), ("down", day * DAY, 5.5, 0.5), ("down", day * DAY + 9000 - 1000 * day, 5.5, 0.5)]
        points += [("even", day * DAY, 0.5, 5.5), ("even", day * DAY + 500 * (day % 2), 0.5, 5.5)]
    analysis = analyze(table(spark, points), HotspotParams(1.0, 1.0, 1, 10, 2.0), GRID)
    scores = {(r.x, r.y, r.t): r.z for r in analysis.scores.collect()}
    far = {r.t: r.z for r in empty_corner_scores(analysis)}
    places = [(0, 0), (5, 0), (0, 5), (9, 9)]
    rows = location_trends(spark.createDataFrame(places, "x bigint, y bigint"), analysis.lags, analysis.stats, GRID).collect()
    assert len(rows) == len(places)
    for row in rows:
        z = [scores.get((row.x, row.y, t), far[t]) for t in range(GRID.nt)] if (row.x, row.y) == (9, 9) else [scores[row.x, row.y, t] for t in range(GRID.nt)]
        s = sum((b > a) - (b < a) for a, b in itertools.combinations(z, 2))
        ties = sum(g * (g - 1) * (2 * g + 5) for g in (z.count(v) for v in set(z)))
        spread = math.sqrt((10 * 9 * 25 - ties) / 18)
        assert row.s == s and row.trend_z == pytest.approx((s - (s > 0) + (s < 0)) / spread if s else 0.0)
    assert {(r.x, r.y): r.trend for r in rows} == {(0, 0): "rising", (5, 0): "falling", (0, 5): "steady", (9, 9): "steady"}


def empty_corner_scores(analysis):
    """Scores of a corner that no point is near."""
    everywhere = coldest_cells(analysis.lags, analysis.stats, GRID, k=GRID.n_cells)
    return everywhere.where("x = 9 and y = 9").collect()


@pytest.mark.parametrize("job", [jobs.hotspot_trends, jobs.dwell_along_tracks, jobs.simplified_tracks, jobs.impossible_moves, jobs.close_encounters])
def test_jobs_run_on_odd_rows(spark, odd_dir, job):
    rows = job(spark, odd_dir)
    assert rows.count() == rows.distinct().count()
