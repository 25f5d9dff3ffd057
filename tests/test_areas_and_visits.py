"""Hot spot areas, journeys, visits, cold cells and requests, against small cases worked out by hand or by brute force."""

import itertools
import math

import pytest

from dwellgrid import jobs
from dwellgrid.operators.grid import MS_PER_DAY, Grid, assign_cells
from dwellgrid.operators.scoring import coldest_cells
from dwellgrid.plans.hotspots import HotspotParams, analyze, ranked
from dwellgrid.plans.requests import run_requested_hotspots

DAY = MS_PER_DAY
GRID = Grid(0.0, 10.0, 0.0, 10.0, 0, 10 * DAY, 1.0, float(DAY), 10, 10, 10)
POINTS = "object_id string, ts_ms bigint, lon double, lat double"


@pytest.fixture(scope="module")
def binned(spark):
    points = [
        ("a", 10, 1.5, 1.5), ("a", 30, 1.5, 1.5), ("a", 60, 9.5, 9.5), ("a", 130, 5.5, 5.5), ("a", DAY + 130, 2.5, 2.5),
        ("b", 0, 2.5, 2.5), ("b", 300, 5.5, 5.5), ("b", 300, 5.5, 5.5), ("A", 7, 5.5, 5.5),
    ]
    return assign_cells(spark.createDataFrame(points, POINTS), GRID)


def test_visits_add_up_to_contributions(spark, small_dir):
    visits = jobs.object_visits_per_hotspot(spark, small_dir).toPandas()
    assert not visits.duplicated(["rank", "visited_cell_id", "object_id"]).any()
    parts = jobs.hotspot_object_contributions(spark, small_dir).toPandas().set_index(["rank", "object_id"])["contribution"]
    summed = visits[visits["rank"] <= 10].groupby(["rank", "object_id"])["dwell_ms"].sum() / DAY
    assert len(parts) == len(summed) and (parts.sort_index() - summed.sort_index()).abs().max() < 1e-9
    lags = {r["rank"]: r["lag"] for r in analyze(jobs.positions_to_points(spark, small_dir)).top().collect()}
    assert (visits.groupby("rank")["dwell_ms"].sum() / DAY).to_dict() == pytest.approx(lags)


def test_coldest_cells_score_the_whole_grid(spark):
    points = [("a", 0, 0.0, 0.0), ("a", 9000, 0.5, 0.5), ("b", 2 * DAY, 5.0, 4.0), ("b", 3 * DAY, 5.0, 4.0), ("c", 5, 4.5, 0.5), ("c", 70, 4.5, 0.5)]
    analysis = analyze(spark.createDataFrame(points, POINTS), HotspotParams(1.0, 1.0, 1, 10, 2.0))
    grid = analysis.grid
    values = {r.cell_id: r.dwell_ms / DAY for r in analysis.cells.collect()}
    n = grid.n_cells
    mean = sum(values.values()) / n
    deviation = math.sqrt(sum(v * v for v in values.values()) / n - mean * mean)
    expected = []
    for t, y, x in itertools.product(range(grid.nt), range(grid.ny), range(grid.nx)):
        near = [
            i + j * grid.nx + k * grid.nx * grid.ny
            for k, j, i in itertools.product(range(t - 1, t + 2), range(y - 1, y + 2), range(x - 1, x + 2))
            if 0 <= i < grid.nx and 0 <= j < grid.ny and 0 <= k < grid.nt
        ]
        w = len(near)
        lag = sum(values.get(c, 0.0) for c in near)
        z = (lag - mean * w) / (deviation * math.sqrt((n * w - w * w) / (n - 1)))
        expected.append((round(z, 9), x + y * grid.nx + t * grid.nx * grid.ny))
    rows = coldest_cells(analysis.lags, analysis.stats, grid, k=n).orderBy("rank").collect()
    assert [(round(r.z, 9), r.cell_id) for r in rows] == sorted(expected)
    assert [r["rank"] for r in rows] == list(range(1, n + 1))


def test_one_oversized_request_leaves_the_others_alone(spark, small_dir):
    points = jobs.positions_to_points(spark, small_dir)
    requests = spark.createDataFrame(
        [(1, 1e-12, 1.0, 1, 5, 2.0, "published"), (2, 0.05, 1.0, 1, 5, 2.0, "published"), (3, 0.05, 1.0, 2, 7, 2.0, "published")],
        "request_id bigint, cell_size double, step_days double, radius int, top_k int, decay double, method string",
    )
    result = run_requested_hotspots(requests, points)
    rows = result.orderBy("request_id", "rank").collect()
    assert {r.request_id for r in rows} == {2, 3}
    for request_id, params in ((2, HotspotParams(0.05, 1.0, 1, 5, 2.0)), (3, HotspotParams(0.05, 1.0, 2, 7, 2.0))):
        single = ranked(analyze(points, params)).orderBy("rank").collect()
        assert [tuple(r)[1:] for r in rows if r.request_id == request_id] == [tuple(r) for r in single]
