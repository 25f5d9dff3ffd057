"""Plan shape of the analysis, and properties that must hold for any input."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dwellgrid.functions.cells import decay_weight, weight_sums
from dwellgrid.operators.grid import Grid, assign_cells, locate_cells
from dwellgrid.operators.neighbors import neighborhood_sum
from dwellgrid.plans.hotspots import HotspotParams, analyze, ranked
from dwellgrid.sources.positions import positions_to_points
from dwellgrid.sources.tables import read_positions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def analysis(spark, small_dir):
    return analyze(positions_to_points(read_positions(spark, small_dir)), HotspotParams())


def test_published_plan_has_no_python_cartesian_or_range_shuffle(analysis):
    plan = plan_text(ranked(analysis))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "rangepartitioning" not in plan.lower()
    assert "TakeOrderedAndProject" in plan


def test_points_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    points = positions_to_points(read_positions(spark, small_dir))
    plan = points._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan.split("ReadSchema:")[-1]
    assert "IsNotNull(object_id)" in plan


def test_scores_read_the_stored_cells_and_join_nothing(analysis):
    plan = plan_text(analysis.scores)
    assert plan.count("Scan ExistingRDD") == 1 and "FileScan" not in plan and "InMemory" not in plan
    assert "Join" not in plan


def test_row_order_and_repeated_rows_change_nothing(spark, small_dir):
    positions = read_positions(spark, small_dir)
    once = ranked(analyze(positions_to_points(positions), HotspotParams()))
    doubled = positions.unionByName(positions).repartition(7).orderBy(F.rand(3))
    twice = ranked(analyze(positions_to_points(doubled), HotspotParams()))
    assert once.collect() == twice.collect()


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_neighbourhood_sums_shuffle_once(analysis, radius):
    cells = analysis.cells.select("cell_id", "dwell_ms")
    plan = neighborhood_sum(cells, analysis.grid, radius)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


@settings(max_examples=40, deadline=None)
@given(
    nx=st.integers(1, 9),
    ny=st.integers(1, 9),
    nt=st.integers(1, 9),
    data=st.data(),
)
def test_id_round_trip(spark, nx, ny, nt, data):
    x = data.draw(st.integers(0, nx - 1))
    y = data.draw(st.integers(0, ny - 1))
    t = data.draw(st.integers(0, nt - 1))
    grid = Grid(0.0, float(nx), 0.0, float(ny), 0, nt * 86_400_000, 1.0, 86_400_000.0, nx, ny, nt)
    pts = spark.createDataFrame([("o", t * 86_400_000 + 5, x + 0.5, y + 0.5)], "object_id string, ts_ms bigint, lon double, lat double")
    binned = assign_cells(pts, grid).first()
    decoded = locate_cells(spark.createDataFrame([(binned.cell_id,)], "cell_id bigint"), grid).first()
    assert (binned.x, binned.y, binned.t) == (x, y, t)
    assert (decoded.x, decoded.y, decoded.t) == (x, y, t)


def _enumerated(x, y, t, nx, ny, nt, radius, decay):
    w1 = w2 = 0.0
    for dx, dy, dt in itertools.product(range(-radius, radius + 1), repeat=3):
        if 0 <= x + dx < nx and 0 <= y + dy < ny and 0 <= t + dt < nt:
            w = decay_weight(max(abs(dx), abs(dy), abs(dt)), decay)
            w1, w2 = w1 + w, w2 + w * w
    return w1, w2


@settings(max_examples=40, deadline=None)
@given(
    sizes=st.tuples(st.integers(1, 8), st.integers(1, 8), st.integers(1, 8)),
    radius=st.integers(1, 3),
    decay=st.sampled_from([1.0, 2.0, 3.0, 1.5]),
    data=st.data(),
)
def test_closed_form_weight_sums_equal_enumeration(spark, sizes, radius, decay, data):
    nx, ny, nt = sizes
    # Centres may sit past the grid's last slice, as decoded legacy ids can.
    x = data.draw(st.integers(0, nx - 1))
    y = data.draw(st.integers(0, ny - 1))
    t = data.draw(st.integers(0, nt + 2))
    df = spark.createDataFrame([(x, y, t)], "x bigint, y bigint, t bigint")
    a, b = weight_sums(F.col("x"), F.col("y"), F.col("t"), nx, ny, nt, radius, decay)
    row = df.select(a.alias("w1"), b.alias("w2")).first()
    w1, w2 = _enumerated(x, y, t, nx, ny, nt, radius, decay)
    assert row.w1 == pytest.approx(w1, rel=1e-12, abs=1e-12)
    assert row.w2 == pytest.approx(w2, rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("cell_size, radius, decay", [(0.01, 1, 2.0), (0.05, 2, 2.0), (0.1, 3, 3.0)])
def test_separable_box_sums_equal_direct_expansion(spark, odd_dir, cell_size, radius, decay):
    from dwellgrid.operators.dwell import cells_from_points
    from dwellgrid.operators.neighbors import neighborhood_sum

    points = positions_to_points(read_positions(spark, odd_dir))
    grid = Grid.fit(points, cell_size, 1.0)
    cells = cells_from_points(assign_cells(points, grid), grid)
    direct = {r.cell_id: r.lag for r in neighborhood_sum(cells, grid, radius, decay, method="expand").collect()}
    passes = {r.cell_id: r.lag for r in neighborhood_sum(cells, grid, radius, decay, method="separable").collect()}
    assert set(direct) == set(passes)
    for cid, lag in direct.items():
        assert passes[cid] == pytest.approx(lag, rel=1e-12, abs=1e-12)


def test_per_slice_ranking_limits_each_slice_before_its_shuffle(analysis):
    from dwellgrid.operators.scoring import top_cells_per_slice

    plan = plan_text(top_cells_per_slice(analysis.scores, analysis.grid, k=10))
    # The tree prints top-down: final limit, the shuffle by slice, then the
    # partial limit that runs in every map task before that shuffle.
    final = plan.index("row_number(), 10, Final")
    shuffle = plan.index("hashpartitioning(t#")
    partial = plan.index("row_number(), 10, Partial")
    assert final < shuffle < partial


@settings(max_examples=30, deadline=None)
@given(
    lo=st.floats(-180, 180, allow_nan=False),
    span=st.floats(0, 200, allow_nan=False),
    t0=st.integers(-10**12, 2 * 10**12),
    dt=st.integers(0, 10**10),
    cell=st.sampled_from([0.01, 0.02, 0.025, 0.05, 0.0625, 0.1, 1.0]),
    step=st.sampled_from([1 / 24, 0.25, 0.5, 1.0, 2.0, 7.0]),
)
def test_grid_from_extent_equals_fitted_grid(spark, lo, span, t0, dt, cell, step):
    from dwellgrid.operators.grid import Grid, grid_frame

    ext = {"lon_min": lo, "lon_max": lo + span, "lat_min": lo / 2, "lat_max": lo / 2 + span / 3,
           "ts_min_ms": t0, "ts_max_ms": t0 + dt}
    frame = spark.createDataFrame(
        [tuple(ext.values())],
        "lon_min double, lon_max double, lat_min double, lat_max double, ts_min_ms bigint, ts_max_ms bigint",
    )
    assert Grid.from_row(grid_frame(frame, cell, step).first()) == Grid.from_extent(ext, cell, step)


def test_requested_runs_bin_every_grid_in_one_pass_without_joins(spark, small_dir):
    from dwellgrid.plans.requests import run_requested_hotspots
    from dwellgrid.sources.tables import read_run_requests

    result = run_requested_hotspots(read_run_requests(spark, small_dir), positions_to_points(read_positions(spark, small_dir)))
    plan = plan_text(result)
    assert "Join" not in plan and "CartesianProduct" not in plan
    # Every run reads the one stored table of all grids' cells, and nothing is left cached.
    assert "Scan ExistingRDD[grid" in plan and "FileScan" not in plan and "InMemory" not in plan
