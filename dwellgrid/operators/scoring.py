"""Global moments, Getis-Ord Gi* scores and rankings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import linear_id, weight_column, weight_sums
from ..functions.gistar import gi_star_z
from .frames import materialized
from .grid import Grid, locate_cells, time_bounds
from .neighbors import add_weight_sums, check_neighborhood_params, neighbor_offsets

STATS_COLUMNS = ("n", "mean", "stddev")
SCORE_COLUMNS = ("cell_id", "x", "y", "t", "lag", "w1", "w2", "z")
# Largest neighbourhood table (rows) the object breakdown broadcasts.
BROADCAST_ROW_BOUND = 1_000_000


def moment_columns(dwell_sum, dwell_sq_sum, n, step_ms) -> tuple:
    """n, mean and population deviation of cell values from the exact sums of
    dwell_ms and dwell_ms^2 over the occupied cells (all other cells are 0)."""
    step = step_ms.cast("double")
    sum_v = F.coalesce(dwell_sum.cast("double"), F.lit(0.0)) / step
    sum_v2 = F.coalesce(dwell_sq_sum.cast("double"), F.lit(0.0)) / (step * step)
    nd = n.cast("double")
    mean = sum_v / nd
    stddev = F.sqrt(F.greatest(F.lit(0.0), sum_v2 / nd - mean * mean))
    return n.cast("bigint").alias("n"), mean.alias("mean"), stddev.alias("stddev")


def _exact_sums():
    dec = F.col("dwell_ms").cast("decimal(38,0)")
    return F.sum(dec).alias("s1"), F.sum(dec * dec).alias("s2")


def grid_stats(cells: DataFrame, grid: Grid) -> DataFrame:
    """Mean and population standard deviation of cell values over all n cells.

    Empty cells count as zeros, so this is not ``avg``/``stddev_pop`` over
    the occupied cells. Dwell and squared dwell are summed exactly as
    DECIMAL(38, 0) and divided once, so the moments do not depend on row
    order. One row; a global aggregate, combined map-side.
    """
    sums = cells.agg(*_exact_sums())
    return sums.select(
        *moment_columns(F.col("s1"), F.col("s2"), F.lit(int(grid.n_cells)), F.lit(float(grid.step_ms)))
    )


def grouped_grid_stats(cells: DataFrame, key: str, grids: dict) -> DataFrame:
    """``grid_stats`` of several analyses at once: one row per ``key`` value
    of ``cells``, each on its own grid from ``grids`` (key value -> Grid)."""
    n_of = F.create_map(*[x for k, g in grids.items() for x in (F.lit(k), F.lit(int(g.n_cells)))])
    step_of = F.create_map(*[x for k, g in grids.items() for x in (F.lit(k), F.lit(float(g.step_ms)))])
    sums = cells.groupBy(key).agg(*_exact_sums())
    return sums.select(key, *moment_columns(F.col("s1"), F.col("s2"), n_of[F.col(key)], step_of[F.col(key)]))


@dataclass(frozen=True)
class Moments:
    """The global moments of a grid's cell values, held on the driver."""

    n: int
    mean: float
    stddev: float

    @classmethod
    def of(cls, stats: DataFrame | "Moments") -> "Moments":
        """Collect the single row of ``grid_stats`` (a global aggregate)."""
        if isinstance(stats, Moments):
            return stats
        row = stats.select(*STATS_COLUMNS).first()
        return cls(int(row["n"]), float(row["mean"]), float(row["stddev"]))


def _score(lags: DataFrame, stats: DataFrame | Moments) -> DataFrame:
    # The moments are one row by construction; they enter the plan as
    # literals, so scoring is a projection with no join.
    m = Moments.of(stats)
    z = gi_star_z(
        F.col("lag"),
        F.col("w1"),
        F.col("w2"),
        F.lit(m.n).cast("bigint"),
        F.lit(m.mean).cast("double"),
        F.lit(m.stddev).cast("double"),
    )
    return lags.withColumn("z", z).select(*SCORE_COLUMNS)


def gi_star(lags: DataFrame, stats: DataFrame | Moments, grid: Grid, radius: int = 1, decay: float = 2.0) -> DataFrame:
    """Getis-Ord Gi* z-score of every cell with a neighbourhood sum.

    z = (lag - mean*w1) / (stddev * sqrt((n*w2 - w1^2) / (n - 1))), NULL when
    undefined. Cells without a lag row (far from every occupied cell) are not
    scored; their lag would be 0. ``stats`` is the one-row ``grid_stats``
    table (collected here) or its collected ``Moments``.
    """
    check_neighborhood_params(radius, decay)
    located = materialized(add_weight_sums(locate_cells(lags, grid), grid, radius, decay))
    return _score(located, stats)


def gi_star_as_written(
    loc_lags: DataFrame, stats: DataFrame | Moments, grid: Grid, radius: int = 1, decay: float = 2.0
) -> DataFrame:
    """The original job's score: one z per location id ``x + y*nx``.

    The location is decoded as x = id mod nx, y = id div nx and t = 0, so
    the weight sums of the first time slice are used whatever slices the
    location spans.
    """
    check_neighborhood_params(radius, decay)
    located = loc_lags.withColumns(
        {
            "x": F.col("cell_id") % F.lit(grid.nx),
            "y": F.expr(f"cell_id div {int(grid.nx)}"),
            "t": F.lit(0).cast("bigint"),
        }
    )
    w1, w2 = weight_sums(F.col("x"), F.col("y"), F.col("t"), grid.nx, grid.ny, grid.nt, radius, decay)
    return _score(materialized(located.withColumns({"w1": w1, "w2": w2})), stats)


def _rank_order(score: str = "z"):
    # Undefined (NULL) scores sort after every score, so they can be dropped
    # after the limit: a filter on z placed before it would be pushed down
    # and re-evaluate the whole score expression per row.
    return [F.col(score).desc_nulls_last(), F.col("cell_id").asc()]


def top_cells(scores: DataFrame, k: int = 500, score: str = "z") -> DataFrame:
    """The ``k`` highest non-null scores, ties broken by smaller cell_id.

    No significance threshold. Runs as a per-task top-k and a merge of at
    most k rows per task (no global sort); ``rank`` is numbered over those k
    rows only.
    """
    if k is None or int(k) < 1:
        raise ValueError(f"k must be >= 1, got {k!r}")
    top = scores.orderBy(*_rank_order(score)).limit(int(k)).where(F.col(score).isNotNull())
    rank = F.row_number().over(Window.orderBy(*_rank_order(score))).cast("int")
    return top.select(rank.alias("rank"), *scores.columns)


def with_time_bounds(df: DataFrame, grid: Grid) -> DataFrame:
    start, end = time_bounds(F.col("t"), grid)
    return df.withColumns({"start_ms": start, "end_ms": end})


def significant_cells(scores: DataFrame, grid: Grid, threshold: float = 1.96) -> DataFrame:
    """Every scored cell with z >= ``threshold`` (1.96: 95% one-sided), for a
    hot spot map. No limit on the number of rows."""
    return with_time_bounds(scores.where(F.col("z") >= F.lit(float(threshold))), grid)


def top_cells_per_slice(scores: DataFrame, grid: Grid, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring cells of each time slice with a score.

    A rank filter over a window partitioned by slice: Spark limits each
    slice to k rows per task before the shuffle, so a crowded slice sends
    at most k rows per task, not all its cells.
    """
    if k is None or int(k) < 1:
        raise ValueError(f"k must be >= 1, got {k!r}")
    w = Window.partitionBy("t").orderBy(*_rank_order())
    ranked = scores.withColumn("slice_rank", F.row_number().over(w))
    top = ranked.where((F.col("slice_rank") <= int(k)) & F.col("z").isNotNull())
    return with_time_bounds(top, grid).select(
        "t", F.col("slice_rank").cast("int").alias("slice_rank"), "cell_id", "x", "y", "z", "start_ms", "end_ms"
    )


def _cells_around(ranked: DataFrame, grid: Grid, radius: int, decay: float, k: int) -> DataFrame:
    """The in-grid cells within ``radius`` of the ``k`` best ranked cells, with their weight.

    At most k * (2r + 1)^3 rows, a bound set by the parameters; the table is
    broadcast while that is below ``BROADCAST_ROW_BOUND``.
    """
    check_neighborhood_params(radius, decay)
    if k is None or int(k) < 1:
        raise ValueError(f"k must be >= 1, got {k!r}")
    top = ranked.where(F.col("rank") <= int(k))
    around = top.select(
        "rank", F.col("cell_id").alias("centre_id"), "x", "y", "t", "lag", F.inline(neighbor_offsets(radius))
    )
    jx, jy, jt = F.col("x") + F.col("dx"), F.col("y") + F.col("dy"), F.col("t") + F.col("dt")
    inside = (jx >= 0) & (jx < grid.nx) & (jy >= 0) & (jy < grid.ny) & (jt >= 0) & (jt < grid.nt)
    hood = around.where(inside).select(
        "rank",
        "centre_id",
        "lag",
        linear_id(jx, jy, jt, grid.nx, grid.ny).alias("cell_id"),
        weight_column(F.col("distance"), radius, decay).alias("weight"),
    )
    return F.broadcast(hood) if int(k) * (2 * int(radius) + 1) ** 3 <= BROADCAST_ROW_BOUND else hood


def points_around(binned: DataFrame, ranked: DataFrame, grid: Grid, radius: int = 1, k: int = 10) -> DataFrame:
    """The binned points in and around the ``k`` best ranked cells; all others go before anything is aggregated."""
    return binned.join(_cells_around(ranked, grid, radius, 1.0, k), "cell_id", "left_semi")


def object_contributions(
    ranked: DataFrame, dwell: DataFrame, grid: Grid, radius: int = 1, decay: float = 2.0, k: int = 10
) -> DataFrame:
    """Break the ``k`` best ranked cells down into the objects whose dwell
    makes up their lag.

    ``ranked`` holds rank, cell_id, x, y, t and lag (as ``top_cells`` returns),
    ``dwell`` the per-(cell, object) dwell of at least the cells around them.
    contribution = sum of weight * dwell_ms / step_ms over the object's cells
    in the neighbourhood; share = contribution / lag, NULL for lag 0.
    """
    hood = _cells_around(ranked, grid, radius, decay, k)
    joined = dwell.select("cell_id", "object_id", "dwell_ms").join(hood, "cell_id")
    per_object = joined.groupBy("rank", "centre_id", "lag", "object_id").agg(
        (F.sum(F.col("weight") * F.col("dwell_ms").cast("double")) / F.lit(float(grid.step_ms))).alias(
            "contribution"
        )
    )
    share = F.when(F.col("lag") != 0, F.col("contribution") / F.col("lag"))
    return per_object.select(
        F.col("rank").cast("int").alias("rank"),
        F.col("centre_id").alias("cell_id"),
        "object_id",
        "contribution",
        share.alias("share"),
    )


def object_visits(ranked: DataFrame, visits: DataFrame, grid: Grid, radius: int = 1, k: int = 500) -> DataFrame:
    """Every visit (as ``visit_spans`` returns them) in and around each of the ``k`` best ranked cells.

    A visit near several of them appears under each; lone reports have dwell 0.
    """
    return visits.join(_cells_around(ranked, grid, radius, 1.0, k), "cell_id").select(
        F.col("rank").cast("int").alias("rank"),
        F.col("centre_id").alias("cell_id"),
        F.col("cell_id").alias("visited_cell_id"),
        "object_id",
        "first_ms",
        "last_ms",
        (F.col("last_ms") - F.col("first_ms")).alias("dwell_ms"),
    )


def coldest_cells(
    lags: DataFrame, stats: DataFrame | Moments, grid: Grid, radius: int = 1, decay: float = 2.0, k: int = 500
) -> DataFrame:
    """The ``k`` lowest non-null scores of the whole grid, ties broken by smaller cell_id.

    Cells far from every occupied one have lag 0 and can be the coldest, so
    each cell of the grid is scored. Choose cells large enough for that.
    """
    cells = lags.sparkSession.range(int(grid.n_cells)).select(F.col("id").alias("cell_id"))
    everywhere = cells.join(lags, "cell_id", "left").select("cell_id", F.coalesce("lag", F.lit(0.0)).alias("lag"))
    order = [F.col("z").asc_nulls_last(), F.col("cell_id").asc()]
    lowest = gi_star(everywhere, stats, grid, radius, decay).orderBy(*order).limit(int(k)).where(F.col("z").isNotNull())
    return lowest.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *SCORE_COLUMNS)


def significance_runs(scores: DataFrame, grid: Grid, threshold: float = 1.96) -> DataFrame:
    """How persistently each location is a hot spot over time.

    For every location (x, y) with at least one slice whose z reaches
    ``threshold``: the number of such slices and the longest run of
    consecutive ones (earliest run on ties), with its first and last slice
    and their time bounds. Consecutive slices share t - row_number within a
    location (gaps and islands); a location's rows are at most nt, so the
    window per location stays small whatever the data size.
    """
    hot = scores.where(F.col("z") >= F.lit(float(threshold))).select(
        (F.col("x") + F.col("y") * F.lit(grid.nx)).alias("cell_id"), "x", "y", "t"
    )
    by_time = Window.partitionBy("cell_id").orderBy("t")
    islands = hot.withColumn("island", F.col("t") - F.row_number().over(by_time))
    runs = islands.groupBy("cell_id", "x", "y", "island").agg(
        F.count(F.lit(1)).alias("run_length"), F.min("t").alias("run_first_t"), F.max("t").alias("run_last_t")
    )
    per_loc = Window.partitionBy("cell_id")
    best = Window.partitionBy("cell_id").orderBy(F.col("run_length").desc(), F.col("run_first_t").asc())
    ranked = runs.withColumns(
        {"n_slices": F.sum("run_length").over(per_loc), "pick": F.row_number().over(best)}
    ).where(F.col("pick") == 1)
    start, _ = time_bounds(F.col("run_first_t"), grid)
    _, end = time_bounds(F.col("run_last_t"), grid)
    return ranked.select(
        "cell_id",
        "x",
        "y",
        F.col("n_slices").cast("bigint").alias("n_slices"),
        F.col("run_length").cast("bigint").alias("longest_run"),
        "run_first_t",
        "run_last_t",
        start.alias("run_start_ms"),
        end.alias("run_end_ms"),
    )


def location_trends(places: DataFrame, lags: DataFrame, stats: DataFrame | Moments, grid: Grid, radius: int = 1, decay: float = 2.0) -> DataFrame:
    """Whether each location of ``places`` (x, y) grows hotter or cooler: x, y, s, trend_z, trend.

    Mann-Kendall test over the scores of all the location's time slices; slices
    without a lag score with lag 0. ``s`` counts pairs of slices with the later one
    hotter, less those with it cooler; equal scores count as neither. ``trend`` is
    'rising' or 'falling' where trend_z reaches 1.96 either way, else 'steady'.
    """
    slices = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(int(grid.nt) - 1).cast("bigint")))
    cells = places.select("x", "y", slices.alias("t")).select(linear_id(F.col("x"), F.col("y"), F.col("t"), grid.nx, grid.ny).alias("cell_id"))
    everywhere = cells.join(lags, "cell_id", "left").select("cell_id", F.coalesce("lag", F.lit(0.0)).alias("lag"))
    scores = gi_star(everywhere, stats, grid, radius, decay).where(F.col("z").isNotNull())
    by_time = F.array_sort(F.collect_list(F.struct("t", "z")))
    series = scores.groupBy("x", "y").agg(by_time["z"].alias("z"))
    later = "aggregate(slice(z, i + 1, size(z)), 0L, (n, other) -> n + cast(sign(other - z[i - 1]) as long))"
    ties = "aggregate(array_distinct(z), 0D, (n, one) -> n + transform(array(double(size(filter(z, other -> other = one)))), g -> g * (g - 1) * (2 * g + 5))[0])"
    counted = series.select(
        "x", "y", F.expr("double(size(z))").alias("m"), F.expr(f"aggregate(sequence(1, size(z)), 0L, (n, i) -> n + {later})").alias("s"), F.expr(ties).alias("ties")
    )
    spread = F.sqrt((F.col("m") * (F.col("m") - 1) * (2 * F.col("m") + 5) - F.col("ties")) / 18)
    trend_z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / spread)
    trend = F.when(F.col("trend_z") >= 1.96, "rising").when(F.col("trend_z") <= -1.96, "falling").otherwise("steady")
    return counted.select("x", "y", "s", trend_z.alias("trend_z")).withColumn("trend", trend)
