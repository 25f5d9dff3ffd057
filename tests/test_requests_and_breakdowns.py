"""Requested runs, per-object breakdowns and a dense brute-force Gi* check."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellgrid import jobs
from dwellgrid.operators.dwell import object_dwell, visit_spans
from dwellgrid.operators.scoring import object_contributions, top_cells_per_slice
from dwellgrid.plans.hotspots import HotspotParams, analyze, analyze_as_written, ranked
from dwellgrid.plans.requests import run_requested_hotspots, runnable_requests, validate_run_requests
from dwellgrid.sources.tables import read_run_requests


def test_requests_validation_flags(spark, small_dir):
    rows = {r.request_id: r for r in validate_run_requests(read_run_requests(spark, small_dir)).collect()}
    assert rows[7044].valid and (rows[7044].cell_size, rows[7044].radius, rows[7044].top_k) == (0.01, 1, 500)
    assert rows[7206].reason == "cell_size" and rows[7252].reason == "step_days"
    assert rows[7280].reason == "radius" and rows[7310].reason == "top_k" and rows[7344].reason == "decay"
    assert rows[7377].same_as == 7077 and rows[7044].same_as == 7006 and rows[7077].same_as is None


def test_each_request_equals_its_single_run(spark, small_dir):
    requests = read_run_requests(spark, small_dir)
    points = jobs.positions_to_points(spark, small_dir)
    result = run_requested_hotspots(requests, points)
    runs = runnable_requests(requests)
    assert {r.request_id for r in result.select("request_id").distinct().collect()} <= {rid for rid, _, _ in runs}
    for request_id, method, params in runs:
        got = result.where(F.col("request_id") == request_id).drop("request_id").orderBy("rank").collect()
        if method == "published":
            single = ranked(analyze(points, params)).orderBy("rank").collect()
            assert [tuple(r) for r in got] == [tuple(r) for r in single]
        else:
            single = analyze_as_written(points, params).top().orderBy("rank").collect()
            assert [(r.rank, r.cell_id, r.z) for r in got] == [(r.rank, r.cell_id, r.z) for r in single]
            assert all(r.x is None and r.start_ms is None for r in got)


def test_contributions_add_up_to_each_lag(spark, small_dir):
    analysis = analyze(jobs.positions_to_points(spark, small_dir), HotspotParams())
    top = analysis.top(10)
    lags = {r.rank: r.lag for r in top.collect()}
    dwell = object_dwell(visit_spans(analysis.binned), analysis.grid)
    parts = object_contributions(top, dwell, analysis.grid).collect()
    assert {p.rank for p in parts} == set(lags)
    for rank, lag in lags.items():
        mine = [p for p in parts if p.rank == rank]
        assert sum(p.contribution for p in mine) == pytest.approx(lag, rel=1e-9)
        if lag:
            assert sum(p.share for p in mine) == pytest.approx(1.0, rel=1e-9)
        assert len({p.object_id for p in mine}) == len(mine)


def test_top_cells_per_slice_limits_each_slice(spark, small_dir):
    analysis = analyze(jobs.positions_to_points(spark, small_dir), HotspotParams())
    per_slice = top_cells_per_slice(analysis.scores, analysis.grid, k=3).collect()
    by_t = {}
    for r in per_slice:
        by_t.setdefault(r.t, []).append(r)
    for t, rows in by_t.items():
        assert [r.slice_rank for r in sorted(rows, key=lambda r: r.slice_rank)] == list(range(1, len(rows) + 1))
        assert len(rows) <= 3
        zs = [r.z for r in sorted(rows, key=lambda r: r.slice_rank)]
        assert zs == sorted(zs, reverse=True)


def _dense_gi_star(points, cell, step_ms, radius, decay):
    """Gi* over a dense NumPy array of every grid cell (small grids only)."""
    lon = np.array([p[2] for p in points])
    lat = np.array([p[3] for p in points])
    ts = np.array([p[1] for p in points], dtype=np.int64)
    nx = max(1, math.ceil((lon.max() - lon.min()) / cell))
    ny = max(1, math.ceil((lat.max() - lat.min()) / cell))
    nt = max(1, math.ceil((float(ts.max()) - float(ts.min())) / step_ms))
    x = np.minimum(np.floor((lon - lon.min()) / cell).astype(int), nx - 1)
    y = np.minimum(np.floor((lat - lat.min()) / cell).astype(int), ny - 1)
    t = np.minimum(np.floor((ts.astype(float) - float(ts.min())) / step_ms).astype(int), nt - 1)
    spans = {}
    for (oid, ms, _, _), cx, cy, ct in zip(points, x, y, t):
        key = (cx, cy, ct, oid)
        lo, hi = spans.get(key, (ms, ms))
        spans[key] = (min(lo, ms), max(hi, ms))
    v = np.zeros((nx, ny, nt))
    for (cx, cy, ct, _), (lo, hi) in spans.items():
        v[cx, cy, ct] += (hi - lo) / step_ms
    n = v.size
    mean = v.sum() / n
    sd = math.sqrt(max(0.0, (v * v).sum() / n - mean * mean))
    occupied = {(a, b, c) for a, b, c, _ in spans}
    out = {}
    for cx, cy, ct in itertools.product(range(nx), range(ny), range(nt)):
        lag = w1 = w2 = 0.0
        near = False
        for dx, dy, dt in itertools.product(range(-radius, radius + 1), repeat=3):
            jx, jy, jt = cx + dx, cy + dy, ct + dt
            if 0 <= jx < nx and 0 <= jy < ny and 0 <= jt < nt:
                w = decay ** -max(max(abs(dx), abs(dy), abs(dt)) - 1, 0)
                lag += w * v[jx, jy, jt]
                w1, w2 = w1 + w, w2 + w * w
                near = near or (jx, jy, jt) in occupied
        spread = n * w2 - w1 * w1
        z = (lag - mean * w1) / (sd * math.sqrt(spread / (n - 1))) if sd > 0 and n > 1 and spread > 0 else None
        if near:
            out[cx + cy * nx + ct * nx * ny] = z
    return out


def test_sparse_scores_equal_dense_brute_force_with_decay_three(spark):
    rng = np.random.default_rng(7)
    # Made-up tracks: ten objects drifting over a small area for three days.
    points = []
    for o in range(10):
        lon, lat = rng.uniform(0, 1.2), rng.uniform(0, 0.9)
        for i in range(40):
            lon += rng.normal(0, 0.03)
            lat += rng.normal(0, 0.03)
            points.append((f"v{o}", int(i * 5400_000 + o * 1000), float(lon), float(lat)))
    df = spark.createDataFrame(points, "object_id string, ts_ms bigint, lon double, lat double")
    params = HotspotParams(cell_size=0.1, step_days=0.25, radius=3, k=50, decay=3.0)
    got = {r.cell_id: r.z for r in analyze(df, params).scores.collect()}
    expected = _dense_gi_star(points, 0.1, 0.25 * 86_400_000, 3, 3.0)
    assert set(got) == set(expected)
    for cid, z in expected.items():
        if z is None:
            assert got[cid] is None
        else:
            assert got[cid] == pytest.approx(z, rel=1e-9, abs=1e-9)
