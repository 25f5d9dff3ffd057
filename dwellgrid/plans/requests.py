"""Analyses requested by users: validate the requests, then run each valid one."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import cell_index, linear_id
from ..operators.grid import Grid, extent, origin_extent_columns
from ..operators.scoring import Moments, grouped_grid_stats
from .hotspots import AS_WRITTEN, PUBLISHED, HotspotParams, analyze_cells, analyze_cells_as_written, ranked
from ..session import checkpoint_root

log = logging.getLogger(__name__)

# Defaults for a request's missing parameters, those of the original job.
DEFAULTS = {"cell_size": 0.01, "step_days": 1.0, "radius": 1, "top_k": 500, "decay": 2.0}
PARAM_COLUMNS = ("cell_size", "step_days", "radius", "top_k", "decay")
REQUEST_RESULT_COLUMNS = ("request_id", "rank", "cell_id", "x", "y", "t", "z", "start_ms", "end_ms")


def _finite(c):
    # NaN compares above every number in Spark, so this is false for NaN too.
    return F.abs(c) < F.lit(float("inf"))


def validate_run_requests(requests: DataFrame) -> DataFrame:
    """Fill defaults, check parameters and flag repeated requests.

    valid: cell_size and step_days finite and > 0, radius >= 1, top_k >= 1,
    decay finite and >= 1. reason: the first failing column, NULL when
    valid. same_as: for a valid request, the smallest id among other valid
    requests with the same effective parameters and method when it is
    smaller than its own.
    """
    eff = requests.select(
        "request_id",
        F.coalesce(F.col("cell_size").cast("double"), F.lit(DEFAULTS["cell_size"])).alias("cell_size"),
        F.coalesce(F.col("step_days").cast("double"), F.lit(DEFAULTS["step_days"])).alias("step_days"),
        F.coalesce(F.col("radius").cast("int"), F.lit(DEFAULTS["radius"])).alias("radius"),
        F.coalesce(F.col("top_k").cast("int"), F.lit(DEFAULTS["top_k"])).alias("top_k"),
        F.coalesce(F.col("decay").cast("double"), F.lit(DEFAULTS["decay"])).alias("decay"),
        "method",
    )
    checks = [
        ("cell_size", _finite(F.col("cell_size")) & (F.col("cell_size") > 0)),
        ("step_days", _finite(F.col("step_days")) & (F.col("step_days") > 0)),
        ("radius", F.col("radius") >= 1),
        ("top_k", F.col("top_k") >= 1),
        ("decay", _finite(F.col("decay")) & (F.col("decay") >= 1)),
    ]
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    checked = eff.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    same = Window.partitionBy(*PARAM_COLUMNS, "method")
    first_valid = F.min(F.when(F.col("valid"), F.col("request_id"))).over(same)
    same_as = F.when(F.col("valid") & (first_valid < F.col("request_id")), first_valid)
    return checked.select(
        "request_id", *PARAM_COLUMNS, "method", "valid", "reason", same_as.cast("bigint").alias("same_as")
    )


def runnable_requests(requests: DataFrame) -> list[tuple[int, str, HotspotParams]]:
    """Valid, non-repeated requests of a request table, on the driver.

    A request table is a small control table (one row per requested run);
    its runnable rows are brought to the driver to plan one analysis each.
    """
    rows = (
        validate_run_requests(requests)
        .where(F.col("valid") & F.col("same_as").isNull() & F.col("method").isin(PUBLISHED, AS_WRITTEN))
        .orderBy("request_id")
        .collect()
    )
    return [
        (int(r["request_id"]), r["method"], HotspotParams(r["cell_size"], r["step_days"], r["radius"], r["top_k"], r["decay"]))
        for r in rows
    ]


def _binned_on_grids(points: DataFrame, grids: list[tuple[bool, Grid]]) -> DataFrame:
    # Every point once per distinct grid: the grids are a literal array (one
    # struct each) exploded next to each point, so the points are read once
    # and no join is planned.
    specs = F.array(
        *[
            F.struct(
                F.lit(number).alias("grid"),
                F.lit(clamp).alias("clamp"),
                F.lit(grid.lon_min).cast("double").alias("g_lon0"),
                F.lit(grid.lat_min).cast("double").alias("g_lat0"),
                F.lit(float(grid.ts_min_ms)).cast("double").alias("g_ts0"),
                F.lit(grid.cell_size).cast("double").alias("g_cell"),
                F.lit(grid.step_ms).cast("double").alias("g_step"),
                F.lit(grid.nx).cast("bigint").alias("g_nx"),
                F.lit(grid.ny).cast("bigint").alias("g_ny"),
                F.lit(grid.nt).cast("bigint").alias("g_nt"),
            )
            for number, (clamp, grid) in enumerate(grids)
        ]
    )
    per_grid = points.select("object_id", "ts_ms", "lon", "lat", F.inline(specs))
    clamp = F.col("clamp")

    def index(value, origin, step, size):
        raw = cell_index(value, F.col(origin), F.col(step))
        return F.when(clamp, F.least(raw, F.col(size) - 1)).otherwise(raw)

    x = index(F.col("lon"), "g_lon0", "g_cell", "g_nx")
    y = index(F.col("lat"), "g_lat0", "g_cell", "g_ny")
    t = index(F.col("ts_ms"), "g_ts0", "g_step", "g_nt")
    cell_id = linear_id(x, y, t, F.col("g_nx"), F.col("g_ny"))
    return per_grid.select("grid", "object_id", "ts_ms", cell_id.alias("cell_id"))


def run_requested_hotspots(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Ranked cells of every valid, non-repeated request, tagged with its id.

    Requests are validated before the points are read. 'published' requests
    give the rows of the Gi* ranking; 'as_written' requests give the legacy
    ranking with x, y, t and the time bounds NULL.

    The points are scanned twice in all, whatever the number of requests:
    once for the two extents every grid is fitted from, once to bin each
    point on every distinct grid. Requests that differ only in radius, top_k
    or decay share a grid, and so its cells. Per-cell dwell of all grids is
    aggregated together and stored; each run then scores its grid's part. A
    request whose grid has too many cells to number gets no rows and a warning
    in the log; the others run.
    """
    spark = points.sparkSession
    runs = runnable_requests(requests)
    nothing = spark.createDataFrame(
        [],
        "request_id bigint, rank int, cell_id bigint, x bigint, y bigint, t bigint, z double, "
        "start_ms bigint, end_ms bigint",
    )
    if not runs:
        return nothing
    ext = extent(points)
    bounds = ext.select("*", *[expr.alias(f"o_{name}") for name, expr in origin_extent_columns()]).first().asDict()
    plain = {k: v for k, v in bounds.items() if not k.startswith("o_")}
    origin = {k[2:]: v for k, v in bounds.items() if k.startswith("o_")}
    grids: list[tuple[bool, Grid]] = []
    planned = []
    for request_id, method, params in runs:
        published = method == PUBLISHED
        try:
            wanted = (published, Grid.from_extent(plain if published else origin, params.cell_size, params.step_days))
        except ValueError as error:
            log.warning("request %d is not run: %s", request_id, error)
            continue
        if wanted not in grids:
            grids.append(wanted)
        planned.append((request_id, method, params, grids.index(wanted)))
    if not planned:
        return nothing
    visits = _binned_on_grids(points, grids).groupBy("grid", "cell_id", "object_id").agg(
        (F.max("ts_ms") - F.min("ts_ms")).alias("dwell_ms")
    )
    checkpoint_root(spark)
    all_cells = visits.groupBy("grid", "cell_id").agg(F.sum("dwell_ms").cast("bigint").alias("dwell_ms")).checkpoint()
    # The moments of every grid in one aggregate over the stored cells.
    moments = {
        r["grid"]: Moments(int(r["n"]), float(r["mean"]), float(r["stddev"]))
        for r in grouped_grid_stats(all_cells, "grid", {n: g for n, (_, g) in enumerate(grids)}).collect()
    }
    parts = []
    for request_id, method, params, number in planned:
        grid = grids[number][1]
        cells = all_cells.where(F.col("grid") == number).select(
            "cell_id", "dwell_ms", (F.col("dwell_ms").cast("double") / F.lit(float(grid.step_ms))).alias("value")
        )
        # A grid without any cell has no row in the aggregate: all-zero moments.
        m = moments.get(number, Moments(int(grid.n_cells), 0.0, 0.0))
        if method == PUBLISHED:
            rows = ranked(analyze_cells(cells, grid, params, moments=m))
        else:
            top = analyze_cells_as_written(cells, grid, params, moments=m).top()
            null = F.lit(None).cast("bigint")
            rows = top.select(
                "rank", "cell_id", null.alias("x"), null.alias("y"), null.alias("t"), "z",
                null.alias("start_ms"), null.alias("end_ms"),
            )
        parts.append(rows.select(F.lit(request_id).cast("bigint").alias("request_id"), *REQUEST_RESULT_COLUMNS[1:]))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
