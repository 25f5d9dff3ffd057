"""How long objects stay in grid cells.

An object's dwell in a cell is the time between its first and last report
there; the value of a cell is the total dwell of all objects, as a share of
the time step. Both aggregations are min/max/sum, so Spark combines them
map-side before any shuffle and a busy cell or a prolific object costs one
row per task, not one row per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .grid import Grid, cell_time_bounds, locate_cells


def visit_spans(binned: DataFrame) -> DataFrame:
    """First and last report time of each object in each cell.

    Object ids compare exactly. Leaving a cell and returning in the same time
    slice gives one span covering both stays; a lone point gives a span of 0.
    """
    return binned.groupBy("cell_id", "object_id").agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    )


def object_dwell(visits: DataFrame, grid: Grid) -> DataFrame:
    """dwell_ms = last_ms - first_ms and dwell = dwell_ms / step_ms per visit."""
    dwell_ms = (F.col("last_ms") - F.col("first_ms")).alias("dwell_ms")
    return visits.select("cell_id", "object_id", dwell_ms).withColumn(
        "dwell", F.col("dwell_ms").cast("double") / F.lit(float(grid.step_ms))
    )


def cell_values(dwell: DataFrame, grid: Grid) -> DataFrame:
    """Total dwell of each occupied cell: dwell_ms summed exactly as BIGINT and
    divided by the time step once. Cells holding only lone points keep a row
    with value 0; empty cells have no row."""
    return (
        dwell.groupBy("cell_id")
        .agg(F.sum("dwell_ms").cast("bigint").alias("dwell_ms"))
        .withColumn("value", F.col("dwell_ms").cast("double") / F.lit(float(grid.step_ms)))
    )


def cells_from_points(binned: DataFrame, grid: Grid) -> DataFrame:
    """Points with cell ids to cell values: spans, dwell, then the per-cell sum."""
    return cell_values(object_dwell(visit_spans(binned), grid), grid)


def cell_summary(binned: DataFrame, grid: Grid) -> DataFrame:
    """One descriptive row per occupied cell, for maps.

    Position (x, y, t and the south-west corner), the time slice, the number
    of distinct objects and the cell's dwell and value. Built from the visit
    spans, so it shuffles the per-(cell, object) rows once more, never the
    points.
    """
    visits = object_dwell(visit_spans(binned), grid)
    per_cell = visits.groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("dwell_ms").cast("bigint").alias("dwell_ms")
    )
    located = locate_cells(per_cell, grid)
    c = F.lit(float(grid.cell_size))
    return cell_time_bounds(
        located.withColumns(
            {
                "lon_lo": F.lit(float(grid.lon_min)) + F.col("x").cast("double") * c,
                "lat_lo": F.lit(float(grid.lat_min)) + F.col("y").cast("double") * c,
            }
        ),
        grid,
    ).select(
        "cell_id",
        "x",
        "y",
        "t",
        "lon_lo",
        "lat_lo",
        "start_ms",
        "end_ms",
        "n_objects",
        "dwell_ms",
        (F.col("dwell_ms").cast("double") / F.lit(float(grid.step_ms))).alias("value"),
    )
