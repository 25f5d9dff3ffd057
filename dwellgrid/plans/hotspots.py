"""Whole hot spot analyses: points in, ranked space-time cells out.

Plan shape of the published analysis. Job 1 scans the points for the grid
extent; its single row comes to the driver and every later step takes the
grid as literals. Job 2 bins the points, shuffles partially aggregated
(cell, object) spans, shuffles per-cell dwell and checkpoints that per-cell
table (one row per occupied cell, far smaller than the points) in the shared
folder; the global moments are its one-row aggregate, brought to the
driver as literals too. Job 3 reads the stored cells, sums each cell's
neighbourhood (one more shuffle), scores and keeps the top k per task before
a merge of at most k rows per task: no global sort and no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dwell import cells_from_points
from ..operators.grid import Grid, assign_cells, check_grid_params
from ..operators.neighbors import check_neighborhood_params, location_sum, neighborhood_sum
from ..operators.scoring import Moments, gi_star, gi_star_as_written, grid_stats, top_cells, with_time_bounds
from ..session import checkpoint_root

PUBLISHED = "published"
AS_WRITTEN = "as_written"

RANKED_COLUMNS = ("rank", "cell_id", "x", "y", "t", "z", "start_ms", "end_ms")
RANKED_AS_WRITTEN_COLUMNS = ("rank", "cell_id", "z")


@dataclass(frozen=True)
class HotspotParams:
    """Parameters of one analysis run; defaults are those of the original job.

    cell_size: cell edge in degrees, both axes; step_days: time slice length
    in days (may be fractional); radius: neighbourhood radius in cells
    (Chebyshev distance over x, y, t); k: cells to report; decay: weight
    decay base for distances above 1.
    """

    cell_size: float = 0.01
    step_days: float = 1.0
    radius: int = 1
    k: int = 500
    decay: float = 2.0

    def validate(self) -> "HotspotParams":
        """Raise ValueError for a parameter no analysis can use."""
        check_grid_params(self.cell_size, self.step_days)
        check_neighborhood_params(self.radius, self.decay)
        if self.k is None or int(self.k) != self.k or int(self.k) < 1:
            raise ValueError(f"k must be an integer >= 1, got {self.k!r}")
        if not math.isfinite(float(self.decay)):
            raise ValueError(f"decay must be finite, got {self.decay!r}")
        return self


@dataclass
class Analysis:
    """The tables of one analysis. ``grid`` and the global moments, a row each, are collected while it is planned."""

    grid: Grid
    params: HotspotParams
    binned: DataFrame | None
    cells: DataFrame
    stats: DataFrame
    lags: DataFrame
    scores: DataFrame

    def top(self, k: int | None = None) -> DataFrame:
        return top_cells(self.scores, self.params.k if k is None else k)


def _stored_cells(binned: DataFrame, grid: Grid) -> DataFrame:
    # Read twice (moments and neighbour expansion); stored in the shared
    # folder, so that lost executors cost nothing and no cache is left behind.
    checkpoint_root(binned.sparkSession)
    return cells_from_points(binned, grid).checkpoint()


def analyze(points: DataFrame, params: HotspotParams = HotspotParams(), grid: Grid | None = None) -> Analysis:
    """Plan the published Getis-Ord Gi* analysis of ``points``.

    Every grid cell within ``radius`` of an occupied cell is scored. Input
    row order and repeated points change nothing.
    """
    params.validate()
    if grid is None:
        grid = Grid.fit(points, params.cell_size, params.step_days)
    binned = assign_cells(points, grid)
    return analyze_cells(_stored_cells(binned, grid), grid, params, binned)


def analyze_cells(
    cells: DataFrame,
    grid: Grid,
    params: HotspotParams = HotspotParams(),
    binned: DataFrame | None = None,
    moments: Moments | None = None,
) -> Analysis:
    """Plan the Gi* scoring of per-cell values (cell_id, dwell_ms, value)
    already computed on ``grid``; ``moments`` when they are already known."""
    params.validate()
    stats = grid_stats(cells, grid)
    lags = neighborhood_sum(cells, grid, params.radius, params.decay)
    scores = gi_star(lags, moments or stats, grid, params.radius, params.decay)
    return Analysis(grid, params, binned, cells, stats, lags, scores)


def analyze_as_written(
    points: DataFrame, params: HotspotParams = HotspotParams(), grid: Grid | None = None
) -> Analysis:
    """Plan the analysis exactly as the original job computes it.

    The legacy grid always contains (0, 0, 1970); ids are not clamped at
    the upper edges; each location's lag is its own values times their
    weight sums, summed over time; scores use the first slice's weight sums.
    """
    params.validate()
    if grid is None:
        grid = Grid.fit(points, params.cell_size, params.step_days, include_origin=True)
    binned = assign_cells(points, grid, clamp=False)
    return analyze_cells_as_written(_stored_cells(binned, grid), grid, params, binned)


def analyze_cells_as_written(
    cells: DataFrame,
    grid: Grid,
    params: HotspotParams = HotspotParams(),
    binned: DataFrame | None = None,
    moments: Moments | None = None,
) -> Analysis:
    """Plan the legacy scoring of per-cell values computed on the legacy grid."""
    params.validate()
    stats = grid_stats(cells, grid)
    lags = location_sum(cells, grid, params.radius, params.decay)
    scores = gi_star_as_written(lags, moments or stats, grid, params.radius, params.decay)
    return Analysis(grid, params, binned, cells, stats, lags, scores)


def ranked(analysis: Analysis) -> DataFrame:
    """Top-k rows with rank, grid coordinates and the slice's time bounds."""
    return with_time_bounds(analysis.top(), analysis.grid).select(*RANKED_COLUMNS)


def hotspots(
    points: DataFrame,
    cell_size: float = 0.01,
    step_days: float = 1.0,
    radius: int = 1,
    k: int = 500,
    decay: float = 2.0,
) -> DataFrame:
    """Top-k space-time hot spots of ``points`` by the Getis-Ord Gi* statistic.

    Columns: rank, cell_id, x, y, t, z, start_ms, end_ms. Ties are broken by
    smaller cell_id; cells whose score is undefined are never returned.
    """
    return ranked(analyze(points, HotspotParams(cell_size, step_days, radius, k, decay)))


def hotspots_as_written(
    points: DataFrame,
    cell_size: float = 0.01,
    step_days: float = 1.0,
    radius: int = 1,
    k: int = 500,
    decay: float = 2.0,
) -> DataFrame:
    """The original job's ranking: rank, location id as cell_id, z."""
    analysis = analyze_as_written(points, HotspotParams(cell_size, step_days, radius, k, decay))
    return analysis.top().select(*RANKED_AS_WRITTEN_COLUMNS)


def with_params(df: DataFrame, params: HotspotParams) -> DataFrame:
    """Repeat the run's parameters on every row of a report."""
    return df.withColumns(
        {
            "cell_size": F.lit(float(params.cell_size)).cast("double"),
            "step_days": F.lit(float(params.step_days)).cast("double"),
            "radius": F.lit(int(params.radius)).cast("int"),
            "k": F.lit(int(params.k)).cast("int"),
        }
    )
