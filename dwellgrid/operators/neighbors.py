"""Neighbourhood operators: a 3-D band join of occupied cells with the grid.

The band join is run as generate + aggregate: each occupied cell emits one
row per in-grid cell within the radius (at most (2r + 1)^3), and a grouped
sum collects what arrives at each cell. Only occupied cells are expanded,
after their points have been reduced to one row per cell, so the fan-out is
bounded by the radius and never by how many reports a busy cell holds. The
grid itself is never materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cells import decay_weight, linear_id, weight_column
from ..functions.cells import weight_sums as weight_sum_columns
from .grid import Grid, locate_cells


#: Cells along each edge of the blocks in which neighbourhoods are summed.
BLOCK_EDGE = 16
_BLOCK = ("block_x", "block_y", "block_t")


def check_neighborhood_params(radius: int, decay: float) -> None:
    if radius is None or int(radius) != radius or int(radius) < 1:
        raise ValueError(f"radius must be an integer >= 1, got {radius!r}")
    if decay is None or not (float(decay) >= 1.0) or float(decay) == float("inf"):
        raise ValueError(f"decay must be finite and >= 1, got {decay!r}")


def neighbor_offsets(radius: int) -> Column:
    # Every (dx, dy, dt) within Chebyshev distance ``radius``, with that distance.
    r = int(radius)
    rows = [
        F.struct(
            F.lit(dx).cast("bigint").alias("dx"),
            F.lit(dy).cast("bigint").alias("dy"),
            F.lit(dt).cast("bigint").alias("dt"),
            F.lit(max(abs(dx), abs(dy), abs(dt))).cast("bigint").alias("distance"),
        )
        for dt in range(-r, r + 1)
        for dy in range(-r, r + 1)
        for dx in range(-r, r + 1)
    ]
    return F.array(*rows)


def neighbor_pairs(cells: DataFrame, grid: Grid, radius: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pair each cell with every in-grid cell within ``radius``, itself included.

    Returns cell_id, neighbor_id and the Chebyshev distance, plus the columns
    named in ``keep``. Neighbours outside 0 <= x < nx, 0 <= y < ny,
    0 <= t < nt are never emitted.
    """
    check_neighborhood_params(radius, 2.0)
    located = locate_cells(cells.select("cell_id", *keep), grid)
    expanded = located.select("cell_id", "x", "y", "t", *keep, F.inline(neighbor_offsets(radius)))
    nx_, ny_, nt_ = F.col("x") + F.col("dx"), F.col("y") + F.col("dy"), F.col("t") + F.col("dt")
    inside = (
        (nx_ >= 0)
        & (nx_ < F.lit(grid.nx))
        & (ny_ >= 0)
        & (ny_ < F.lit(grid.ny))
        & (nt_ >= 0)
        & (nt_ < F.lit(grid.nt))
    )
    return expanded.where(inside).select(
        "cell_id",
        linear_id(nx_, ny_, nt_, grid.nx, grid.ny).alias("neighbor_id"),
        "distance",
        *keep,
    )


def neighbor_weights(cells: DataFrame, grid: Grid, radius: int = 1, decay: float = 2.0) -> DataFrame:
    """Neighbour pairs of each occupied cell, weighted by distance decay.

    weight = decay^-(max(distance - 1, 0)); contribution = weight * value of
    ``cell_id``, its share of ``neighbor_id``'s neighbourhood sum. The value
    travels with the expansion, so no join is needed.
    """
    check_neighborhood_params(radius, decay)
    pairs = neighbor_pairs(cells, grid, radius, keep=("value",))
    weight = weight_column(F.col("distance"), radius, decay)
    return pairs.withColumn("weight", weight).select(
        "cell_id",
        "neighbor_id",
        "distance",
        "weight",
        (F.col("weight") * F.col("value")).alias("contribution"),
    )


def _ring_sums_to_lag(radius: int, decay: float, step_ms: float) -> Column:
    # Rings 0 and 1 share weight 1; every ring sum is an exact BIGINT, so the
    # lag does not depend on the order rows arrive in.
    total = F.col("s1").cast("double")
    for d in range(2, int(radius) + 1):
        total = total + F.lit(decay_weight(d, decay)) * F.col(f"s{d}").cast("double")
    return total / F.lit(float(step_ms))


def ring_coefficients(radius: int, decay: float) -> list[float]:
    """Coefficients a_d with lag = sum over d = 1..r of a_d * B_d.

    B_d is the box sum of dwell within Chebyshev distance d. A cell at
    distance D >= 1 lies in every box with d >= D, so its weight w(D) must be
    the sum of a_d over d >= D: a_r = w(r) and a_d = w(d) - w(d + 1). The
    centre (D = 0) lies in every box and gets w(1) = 1 = w(0).
    """
    r = int(radius)
    return [
        decay_weight(d, decay) - (decay_weight(d + 1, decay) if d < r else 0.0) for d in range(1, r + 1)
    ]


def _axis_position(grid: Grid, axis: str) -> tuple[Column, int, int]:
    # Coordinate of a cell along an axis, the grid's size there, and the step between ids.
    cid = F.col("cell_id")
    if axis == "x":
        return cid % F.lit(grid.nx), grid.nx, 1
    if axis == "y":
        return F.expr(f"cell_id div {int(grid.nx)}") % F.lit(grid.ny), grid.ny, grid.nx
    return F.expr(f"cell_id div {int(grid.nx) * int(grid.ny)}"), grid.nt, grid.nx * grid.ny


def _blocks(cells: DataFrame, grid: Grid, radius: int) -> DataFrame:
    """Each cell once for every block that holds a cell within ``radius`` of it, with the block's place on each axis."""
    edge = max(BLOCK_EDGE, 2 * radius)
    copies = cells
    for axis in ("x", "y", "t"):
        at, size, _ = _axis_position(grid, axis)
        first = F.greatest(at - radius, F.lit(0))
        last = F.least(at + radius, F.lit(size - 1))
        # With edges of two radii or more, a neighbourhood reaches into two blocks at most.
        ends = F.array(F.floor(first / edge), F.floor(last / edge))
        copies = copies.withColumn(f"block_{axis}", F.explode(F.array_distinct(ends)))
    return copies


def _axis_pass(boxes: DataFrame, grid: Grid, axis: str, radius: int) -> DataFrame:
    # One 1-D box pass inside each block: each row sends its partial sums to the cells
    # of the block within ``radius`` along ``axis``; column b<d> only travels |delta| <= d.
    r = int(radius)
    at, size, stride = _axis_position(grid, axis)
    edge = max(BLOCK_EDGE, 2 * r)
    low = F.col(f"block_{axis}") * edge
    cols = [f"b{d}" for d in range(1, r + 1)]
    inside = F.sequence(F.greatest(at - r, low), F.least(at + r, low + (edge - 1), F.lit(size - 1)))
    moved = boxes.select(*_BLOCK, "cell_id", *cols, at.alias("c"), F.explode(inside).alias("target"))
    delta = F.col("target") - F.col("c")
    sends = [F.when(F.abs(delta) <= d, F.col(f"b{d}")).otherwise(F.lit(0).cast("bigint")).alias(f"b{d}") for d in range(1, r + 1)]
    shifted = moved.select(*_BLOCK, (F.col("cell_id") + delta * F.lit(stride)).alias("cell_id"), *sends)
    return shifted.groupBy(*_BLOCK, "cell_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def box_sums(cells: DataFrame, grid: Grid, radius: int) -> DataFrame:
    """B_d for d = 1..radius: exact BIGINT sums of dwell_ms over the in-grid
    box of Chebyshev radius d around every cell within ``radius`` of an
    occupied cell (columns b1..b<radius>).

    Cells are dealt out by blocks of the grid, those near a block's border to
    both sides, in the only shuffle. The 3-D box is separable, so three 1-D
    passes (x, then y, then t) within the block then replace the
    (2r + 1)^3-row expansion. However dense or busy an area is, a block holds
    at most (edge + 2r)^3 rows.
    """
    r = int(radius)
    # A fixed number of partitions: all the expansion follows the shuffle, whose own size says little about it.
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = _blocks(cells.select("cell_id", "dwell_ms"), grid, r).repartition(tasks, *_BLOCK)
    boxes = copies.select(*_BLOCK, "cell_id", *[F.col("dwell_ms").cast("bigint").alias(f"b{d}") for d in range(1, r + 1)])
    for axis in ("x", "y", "t"):
        boxes = _axis_pass(boxes, grid, axis, r)
    return boxes.drop(*_BLOCK)


def neighborhood_sum(
    cells: DataFrame, grid: Grid, radius: int = 1, decay: float = 2.0, method: str = "auto"
) -> DataFrame:
    """Distance-weighted sum of cell values around each cell (the Gi* lag).

    One row for every cell within ``radius`` of an occupied cell, empty
    cells included; a cell whose nearby cells all have value 0 gets lag 0.
    ``method="separable"`` deals the cells out by blocks of the grid, builds the
    exact box sums inside each block and combines them with
    ``ring_coefficients``. ``method="expand"`` sends each occupied cell's dwell
    to all its in-grid neighbours in one step and sums it per distance ring.
    Both need one shuffle; it carries little more than the occupied cells in the
    first case, and up to (2r + 1)^3 rows for each in the second. ``"auto"``
    expands at radius 1 and uses blocks from radius 2. Both sum integers
    exactly, so the lag does not depend on row order.
    """
    check_neighborhood_params(radius, decay)
    if method == "auto":
        method = "expand" if int(radius) == 1 else "separable"
    if method == "separable":
        boxes = box_sums(cells, grid, radius)
        total = None
        for d, a in enumerate(ring_coefficients(radius, decay), start=1):
            if a == 0.0:
                continue
            term = F.lit(a) * F.col(f"b{d}").cast("double")
            total = term if total is None else total + term
        lag = (total if total is not None else F.lit(0.0)) / F.lit(float(grid.step_ms))
        return boxes.select("cell_id", lag.alias("lag"))
    if method != "expand":
        raise ValueError(f"method must be 'separable' or 'expand', got {method!r}")
    pairs = neighbor_pairs(cells, grid, radius, keep=("dwell_ms",))
    d, dwell = F.col("distance"), F.col("dwell_ms")
    rings = [F.coalesce(F.sum(F.when(d <= 1, dwell)), F.lit(0)).cast("bigint").alias("s1")]
    rings += [
        F.coalesce(F.sum(F.when(d == k, dwell)), F.lit(0)).cast("bigint").alias(f"s{k}")
        for k in range(2, int(radius) + 1)
    ]
    summed = pairs.groupBy(F.col("neighbor_id").alias("cell_id")).agg(*rings)
    return summed.select("cell_id", _ring_sums_to_lag(radius, decay, grid.step_ms).alias("lag"))


def add_weight_sums(df: DataFrame, grid: Grid, radius: int, decay: float) -> DataFrame:
    """Add edge-corrected w1 and w2 to a table with x, y, t columns."""
    w1, w2 = weight_sum_columns(F.col("x"), F.col("y"), F.col("t"), grid.nx, grid.ny, grid.nt, radius, decay)
    return df.withColumns({"w1": w1, "w2": w2})


def weight_sums(df: DataFrame, grid: Grid, radius: int = 1, decay: float = 2.0) -> DataFrame:
    """Add edge-corrected w1 and w2 to any table of cells: its x, y, t columns
    when present, else the coordinates decoded from ``cell_id``."""
    check_neighborhood_params(radius, decay)
    located = df if {"x", "y", "t"} <= set(df.columns) else locate_cells(df, grid)
    return add_weight_sums(located, grid, radius, decay)


def cell_weight_sums(cells: DataFrame, grid: Grid, radius: int = 1, decay: float = 2.0) -> DataFrame:
    """w1 = sum of weights and w2 = sum of squared weights over every in-grid
    cell within ``radius`` of each cell, occupied or not. A closed form per
    row: no join and no enumeration of neighbours."""
    return weight_sums(cells.select("cell_id"), grid, radius, decay).select("cell_id", "w1", "w2")


def location_sum(cells: DataFrame, grid: Grid, radius: int = 1, decay: float = 2.0) -> DataFrame:
    """The legacy neighbourhood sum of the original job.

    Each cell's value is multiplied by its own weight sum c1 (the sum of
    weights of the in-grid cells within ``radius`` of it, its centre counted
    only inside the grid) and summed per location ``x + y * nx`` over all time
    slices. No value reaches another location. Ids are decoded from
    ``cell_id`` alone, so an aliased id may decode to a slice at or past nt;
    cells with c1 = 0 are dropped.
    """
    check_neighborhood_params(radius, decay)
    located = locate_cells(cells.select("cell_id", "dwell_ms"), grid)
    c1, _ = weight_sum_columns(F.col("x"), F.col("y"), F.col("t"), grid.nx, grid.ny, grid.nt, radius, decay)
    weighted = located.withColumn("c1", c1).where(F.col("c1") > 0)
    loc = (F.col("x") + F.col("y") * F.lit(grid.nx)).alias("cell_id")
    # Sum dwell exactly per (location, weight sum) before weighting, so the
    # floating point result does not depend on row order.
    per_weight = weighted.groupBy(loc, "c1").agg(F.sum("dwell_ms").cast("bigint").alias("s"))
    return per_weight.groupBy("cell_id").agg(
        (F.sum(F.col("c1") * F.col("s").cast("double")) / F.lit(float(grid.step_ms))).alias("lag")
    )
