"""Ready-made jobs over a folder of tables, one per analysis a team runs.

Each function takes a session and the folder holding ``positions``,
``position_lines`` and ``run_requests`` (one Parquet table each) and returns
a DataFrame. Analysis defaults are those of the original job: 0.01 degree
cells, 1-day slices, radius 1, decay 2 and the top 500 cells.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import areas as area_ops
from .operators import dwell as dwell_ops
from .operators import encounters as meet_ops
from .operators import grid as grid_ops
from .operators import ingest as ingest_ops
from .operators import neighbors as nb_ops
from .operators import scoring as score_ops
from .operators import tracks as track_ops
from .plans import hotspots as hs
from .plans import report as report_ops
from .plans import requests as req_ops
from .session import checkpoint_root
from .sources import positions as pos_src
from .sources.tables import read_position_lines, read_positions, read_run_requests

DEFAULT = hs.HotspotParams()
POINT_COLUMNS = ("object_id", "ts_ms", "lon", "lat")
BINNED_COLUMNS = POINT_COLUMNS + ("x", "y", "t", "cell_id")


def positions_to_points(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points of the position reports: complete rows with finite coordinates, times as epoch ms."""
    return pos_src.positions_to_points(read_positions(spark, folder))


def positions_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reports counted by the first reason they are rejected ('kept' for clean ones), to watch the feed."""
    return pos_src.positions_quality_summary(read_positions(spark, folder))


# Grid -----------------------------------------------------------------------


def extent(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box and time range of all clean points."""
    return grid_ops.extent(positions_to_points(spark, folder))


def extent_with_origin(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy extent, widened to contain longitude 0, latitude 0 and 1970-01-01."""
    return grid_ops.extent(positions_to_points(spark, folder), include_origin=True)


def fit_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis grid (extent, steps, segment counts) for 0.01 degree cells and 1-day slices."""
    return grid_ops.fit_grid(positions_to_points(spark, folder), DEFAULT.cell_size, DEFAULT.step_days)


def fit_grid_with_origin(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy grid, fitted to the extent that contains (0, 0, 1970)."""
    return grid_ops.fit_grid(positions_to_points(spark, folder), DEFAULT.cell_size, DEFAULT.step_days, include_origin=True)


def _binned(spark: SparkSession, folder: str, legacy: bool = False):
    pts = positions_to_points(spark, folder)
    grid = grid_ops.Grid.fit(pts, DEFAULT.cell_size, DEFAULT.step_days, include_origin=legacy)
    return grid, grid_ops.assign_cells(pts, grid, clamp=not legacy)


def assign_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every point with its grid cell x, y, t (clamped into the grid) and linear cell id."""
    _, binned = _binned(spark, folder)
    return binned.select(*BINNED_COLUMNS)


def assign_cells_unclamped(spark: SparkSession, folder: str) -> DataFrame:
    """Every point binned as the legacy job does: legacy grid, upper-edge indexes not clamped."""
    _, binned = _binned(spark, folder, legacy=True)
    return binned.select(*BINNED_COLUMNS)


def locate_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Grid coordinates decoded from the ids of occupied cells."""
    grid, binned = _binned(spark, folder)
    return grid_ops.locate_cells(binned.select("cell_id").distinct(), grid)


def cell_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end (epoch ms) of each occupied cell's time slice."""
    grid, binned = _binned(spark, folder)
    return grid_ops.cell_time_bounds(binned.select("cell_id").distinct(), grid).select("cell_id", "start_ms", "end_ms")


# Dwell ----------------------------------------------------------------------


def visit_spans(spark: SparkSession, folder: str) -> DataFrame:
    """First and last report of each object in each occupied cell."""
    _, binned = _binned(spark, folder)
    return dwell_ops.visit_spans(binned)


def object_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Each object's dwell in each occupied cell, in ms and as a share of the time step."""
    grid, binned = _binned(spark, folder)
    return dwell_ops.object_dwell(dwell_ops.visit_spans(binned), grid)


def _cells(spark: SparkSession, folder: str, legacy: bool = False):
    grid, binned = _binned(spark, folder, legacy)
    return grid, dwell_ops.cells_from_points(binned, grid)


def cell_values(spark: SparkSession, folder: str) -> DataFrame:
    """Total dwell of all objects per occupied cell: the value the statistic scores."""
    return _cells(spark, folder)[1]


def cell_values_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Cell values on the legacy grid with unclamped ids."""
    return _cells(spark, folder, legacy=True)[1]


def grid_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of cell values over every grid cell, empty ones as zeros."""
    grid, cells = _cells(spark, folder)
    return score_ops.grid_stats(cells, grid)


def grid_stats_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The same moments over the legacy grid and its cell values."""
    grid, cells = _cells(spark, folder, legacy=True)
    return score_ops.grid_stats(cells, grid)


def cell_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per occupied cell for maps: position, corner, period, visiting objects, dwell."""
    grid, binned = _binned(spark, folder)
    return dwell_ops.cell_summary(binned, grid)


# Neighbourhoods -------------------------------------------------------------


def neighbor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each occupied cell paired with every in-grid cell within distance 1, itself included."""
    grid, cells = _cells(spark, folder)
    return nb_ops.neighbor_pairs(cells, grid, radius=1)


def neighbor_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour pairs within distance 2 with their decay weight and the value sent along each."""
    grid, cells = _cells(spark, folder)
    return nb_ops.neighbor_weights(cells, grid, radius=2, decay=2.0)


def neighborhood_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Distance-weighted sum of values around every cell near an occupied one (radius 1)."""
    grid, cells = _cells(spark, folder)
    return nb_ops.neighborhood_sum(cells, grid, radius=1, decay=2.0)


def weight_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Edge-corrected weight and squared-weight sums of each occupied cell (radius 2, decay 2)."""
    grid, cells = _cells(spark, folder)
    return nb_ops.cell_weight_sums(cells, grid, radius=2, decay=2.0)


def location_sum(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy lag: each location's own values times their weight sums, over all slices."""
    grid, cells = _cells(spark, folder, legacy=True)
    return nb_ops.location_sum(cells, grid, radius=1, decay=2.0)


# Scores and rankings --------------------------------------------------------


def _analysis(spark: SparkSession, folder: str, params: hs.HotspotParams = DEFAULT) -> hs.Analysis:
    return hs.analyze(positions_to_points(spark, folder), params)


def gi_star(spark: SparkSession, folder: str) -> DataFrame:
    """Gi* z-score of every cell near an occupied cell, before ranking."""
    return _analysis(spark, folder).scores


def gi_star_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Every legacy score: one z per location, time slices merged."""
    return hs.analyze_as_written(positions_to_points(spark, folder), DEFAULT).scores


def top_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best Gi* scores with their lags and weight sums."""
    return _analysis(spark, folder).top(50)


def hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The 500 top space-time hot spots by Gi*, with coordinates and slice bounds."""
    return hs.ranked(_analysis(spark, folder))


def hotspots_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy job's top-500 ranking of locations."""
    return hs.analyze_as_written(positions_to_points(spark, folder), DEFAULT).top().select(*hs.RANKED_AS_WRITTEN_COLUMNS)


def hotspots_radius2(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 hot spots on 0.05 degree cells with a two-cell neighbourhood."""
    return hs.ranked(_analysis(spark, folder, hs.HotspotParams(0.05, 1.0, 2, 100, 2.0)))


def hotspots_radius3_decay3(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 hot spots on 0.1 degree, quarter-day cells, radius 3 and decay base 3."""
    return hs.ranked(_analysis(spark, folder, hs.HotspotParams(0.1, 0.25, 3, 50, 3.0)))


def hotspots_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Top 200 hot spots on 0.02 degree cells and one-hour slices."""
    return hs.ranked(_analysis(spark, folder, hs.HotspotParams(0.02, 1 / 24, 1, 200, 2.0)))


def hotspots_significant(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell whose z reaches 1.96 (95% one-sided), for a hot spot map."""
    analysis = _analysis(spark, folder)
    return score_ops.significant_cells(analysis.scores, analysis.grid, threshold=1.96)


def top_cells_per_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best cells of each time slice, to follow gatherings day by day."""
    analysis = _analysis(spark, folder)
    return score_ops.top_cells_per_slice(analysis.scores, analysis.grid, k=10)


def hotspot_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, how many 1-day slices are significant hot spots (z >= 1.96) and the longest consecutive run."""
    analysis = _analysis(spark, folder)
    return score_ops.significance_runs(analysis.scores, analysis.grid, threshold=1.96)


def _top_with_visits(spark: SparkSession, folder: str, k: int):
    """The grid, the k best cells, and the visits in and around those."""
    analysis = _analysis(spark, folder)
    top = analysis.top(k).checkpoint()
    near = score_ops.points_around(analysis.binned, top, analysis.grid, radius=1, k=k)
    return analysis.grid, top, dwell_ops.visit_spans(near)


def hotspot_object_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten top hot spots broken down into the objects whose dwell makes up their lag."""
    grid, top, visits = _top_with_visits(spark, folder, 10)
    return score_ops.object_contributions(top, dwell_ops.object_dwell(visits, grid), grid, radius=1, decay=2.0, k=10)


def object_visits_per_hotspot(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit behind each of the 500 top hot spots, with its first and last report."""
    grid, top, visits = _top_with_visits(spark, folder, 500)
    return score_ops.object_visits(top, visits, grid, radius=1, k=500)


def _corner(grid: grid_ops.Grid) -> list:
    """Lower edges of the location x, y."""
    cell = F.lit(grid.cell_size)
    return [(F.lit(o) + F.col(i).cast("double") * cell).alias(name) for name, o, i in (("lon_lo", grid.lon_min, "x"), ("lat_lo", grid.lat_min, "y"))]


def coldspots(spark: SparkSession, folder: str) -> DataFrame:
    """The 500 coldest cells of a coarse grid (0.5 degrees, radius 2): where objects stay away."""
    analysis = hs.analyze(_plausible_points(spark, folder), hs.HotspotParams(0.5, 1.0, 2, 500, 2.0))
    grid = analysis.grid
    cold = score_ops.with_time_bounds(score_ops.coldest_cells(analysis.lags, analysis.stats, grid, 2, 2.0, 500), grid)
    return cold.select("rank", "cell_id", "x", "y", "t", *_corner(grid), "z", "start_ms", "end_ms")


def _plausible_points(spark: SparkSession, folder: str) -> DataFrame:
    return pos_src.plausible_points(positions_to_points(spark, folder))


def _hot_areas(spark: SparkSession, folder: str):
    analysis = hs.analyze(_plausible_points(spark, folder), DEFAULT)
    return area_ops.hot_slices(analysis.scores, analysis.grid, threshold=1.96), analysis.binned, analysis.grid


def hotspot_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring hot locations joined into areas, with their bounds, strength and traffic."""
    return area_ops.summarize_areas(*_hot_areas(spark, folder))


def hotspot_area_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Journeys between hot spot areas: their number, the objects making them and the median duration."""
    return area_ops.area_moves(*_hot_areas(spark, folder))


def hotspot_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Every hot location with its trend: growing hotter, cooler, or steady over the whole period."""
    analysis = hs.analyze(_plausible_points(spark, folder), DEFAULT)
    grid = analysis.grid
    hot = analysis.scores.where("z >= 1.96").select("x", "y").distinct()
    trends = score_ops.location_trends(hot, analysis.lags, analysis.stats, grid)
    return trends.select("x", "y", *_corner(grid), "s", "trend_z", "trend")


# Tracks ---------------------------------------------------------------------


def dwell_along_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Time of all vessels in every cell they crossed, also between reports, so that lanes show as well as ports."""
    points = _plausible_points(spark, folder)
    grid = grid_ops.Grid.fit(points, DEFAULT.cell_size, DEFAULT.step_days)
    return track_ops.track_dwell(track_ops.with_vessel(points), grid)


def simplified_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The few points that keep each vessel's daily track within 0.001 degrees at any time."""
    return track_ops.simplify_tracks(track_ops.with_vessel(_plausible_points(spark, folder)))


def impossible_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Vessel ids that jump faster than any ship, in the position reports and the text logs together."""
    return track_ops.impossible_moves([_plausible_points(spark, folder), pos_src.plausible_points(parse_points(spark, folder))])


def close_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Meetings of two vessels within 500 m and 10 minutes, told apart from neighbours at a hot spot."""
    analysis = hs.analyze(_plausible_points(spark, folder), DEFAULT)
    hot = analysis.scores.where("z >= 1.96").select("x", "y", F.lit(True).alias("hot")).distinct()
    points = analysis.binned.join(hot, ["x", "y"], "left").withColumn("hot", F.coalesce("hot", F.lit(False)))
    return meet_ops.close_encounters(track_ops.with_vessel(points).select("vessel", "ts_ms", "lon", "lat", "hot"))


# Reports --------------------------------------------------------------------


def _report_path(spark: SparkSession, name: str) -> str:
    """A folder of the session, in which each run replaces the report before."""
    return os.path.join(checkpoint_root(spark), "reports", name)


def write_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The hot spot ranking with its parameters, written as Parquet under the session's checkpoint folder and read back."""
    return report_ops.write_hotspots(hotspots(spark, folder), _report_path(spark, "hotspots-parquet"), DEFAULT, replace=True)


def write_hotspots_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The same report as CSV with a header line, read back."""
    return report_ops.write_hotspots_csv(hotspots(spark, folder), _report_path(spark, "hotspots-csv"), DEFAULT, replace=True)


def write_hotspots_text(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy ranking in the legacy text report format, read back line by line."""
    return report_ops.write_hotspots_text(hotspots_as_written(spark, folder), _report_path(spark, "hotspots-text"), DEFAULT, replace=True)


# Requests -------------------------------------------------------------------


def validate_run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """User requests with defaults filled in, validity, the failing parameter and repeats flagged."""
    return req_ops.validate_run_requests(read_run_requests(spark, folder))


def run_requested_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking of every valid, non-repeated user request, tagged with its id."""
    return req_ops.run_requested_hotspots(read_run_requests(spark, folder), positions_to_points(spark, folder))


# Log lines ------------------------------------------------------------------


def filter_records(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines shaped like records (no header, exactly four tokens)."""
    return ingest_ops.filter_records(read_position_lines(spark, folder)).select("line")


def parse_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points parsed from the log lines, malformed lines dropped."""
    return ingest_ops.parse_points(read_position_lines(spark, folder), on_malformed="drop")


def parse_points_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Points parsed from the log lines; fails the job on the first malformed line."""
    return ingest_ops.parse_points(read_position_lines(spark, folder), on_malformed="error")


def classify_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line labelled header, wrong arity, malformed or valid."""
    return ingest_ops.classify_log_lines(read_position_lines(spark, folder))


def log_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per received file: line counts by status and the time range of its valid lines."""
    return ingest_ops.log_quality_summary(read_position_lines(spark, folder))

