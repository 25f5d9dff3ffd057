"""Fitting a longitude x latitude x time grid to points and binning points into it.

Points are ``object_id STRING, ts_ms BIGINT, lon DOUBLE, lat DOUBLE``. Degrees
are treated as a plane with one cell size for both axes; time slices are
anchored at the earliest point, not at midnight.

The grid is fitted by one aggregate over the points and its single row is
brought to the driver as a :class:`Grid`; every later operator receives the
grid as literals, so no plan joins against a grid table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import cell_index, decode_id, linear_id

MS_PER_DAY = 86_400_000
BIGINT_MAX = 2**63 - 1

EXTENT_COLUMNS = ("lon_min", "lon_max", "lat_min", "lat_max", "ts_min_ms", "ts_max_ms")
GRID_COLUMNS = EXTENT_COLUMNS + ("cell_size", "step_ms", "nx", "ny", "nt", "n_cells")


def check_grid_params(cell_size: float, step_days: float) -> None:
    """Reject a cell size or time step that is not finite and positive."""
    for name, value in (("cell_size", cell_size), ("step_days", step_days)):
        if value is None or not math.isfinite(float(value)) or float(value) <= 0:
            raise ValueError(f"{name} must be finite and > 0, got {value!r}")


def origin_extent_columns() -> list[tuple[str, Column]]:
    """Extent columns widened to contain longitude 0, latitude 0 and epoch 0."""
    zero_d = F.lit(0.0)
    zero_l = F.lit(0).cast("bigint")
    return [
        ("lon_min", F.least("lon_min", zero_d)),
        ("lon_max", F.greatest("lon_max", zero_d)),
        ("lat_min", F.least("lat_min", zero_d)),
        ("lat_max", F.greatest("lat_max", zero_d)),
        ("ts_min_ms", F.least("ts_min_ms", zero_l)),
        ("ts_max_ms", F.greatest("ts_max_ms", zero_l)),
    ]


def extent(points: DataFrame, include_origin: bool = False) -> DataFrame:
    """Bounding box and time range of the points in one aggregate pass.

    Every point counts, outliers included. With ``include_origin`` every
    minimum becomes least(0, minimum) and every maximum greatest(0, maximum),
    so the extent always contains longitude 0, latitude 0 and 1970-01-01;
    this is the legacy extent of the original job. Without points the six
    values are NULL, or all 0 with ``include_origin``.
    """
    ext = points.agg(
        F.min("lon").alias("lon_min"),
        F.max("lon").alias("lon_max"),
        F.min("lat").alias("lat_min"),
        F.max("lat").alias("lat_max"),
        F.min("ts_ms").alias("ts_min_ms"),
        F.max("ts_ms").alias("ts_max_ms"),
    )
    if include_origin:
        ext = ext.select(*[expr.alias(name) for name, expr in origin_extent_columns()])
    return ext


def grid_frame(ext: DataFrame, cell_size: float, step_days: float) -> DataFrame:
    """Segment counts for an extent: one row with the extent, steps and sizes.

    ``nx = max(1, ceil((lon_max - lon_min) / cell_size))``, ``ny`` and ``nt``
    alike, each quotient in IEEE double. The job fails when ``nx*ny*nt`` does
    not fit BIGINT.
    """
    check_grid_params(cell_size, step_days)
    c = F.lit(float(cell_size)).cast("double")
    step = F.lit(float(MS_PER_DAY) * float(step_days)).cast("double")

    def segments(lo: str, hi: str, width):
        span = F.col(hi).cast("double") - F.col(lo).cast("double")
        return F.greatest(F.lit(1).cast("bigint"), F.ceil(span / width).cast("bigint"))

    sized = ext.select(
        *EXTENT_COLUMNS,
        c.alias("cell_size"),
        step.alias("step_ms"),
        segments("lon_min", "lon_max", c).alias("nx"),
        segments("lat_min", "lat_max", c).alias("ny"),
        segments("ts_min_ms", "ts_max_ms", step).alias("nt"),
    )
    n_cells = F.try_multiply(F.try_multiply(F.col("nx"), F.col("ny")), F.col("nt"))
    return sized.withColumn(
        "n_cells",
        F.coalesce(n_cells, F.raise_error(F.lit("grid too large: the cell count does not fit BIGINT"))).cast(
            "bigint"
        ),
    )


def fit_grid(points: DataFrame, cell_size: float = 0.01, step_days: float = 1.0, include_origin: bool = False) -> DataFrame:
    """The grid fitted to ``points`` as a one-row DataFrame (see ``grid_frame``)."""
    check_grid_params(cell_size, step_days)
    return grid_frame(extent(points, include_origin), cell_size, step_days)


@dataclass(frozen=True)
class Grid:
    """A fitted grid, held on the driver and passed to operators as literals."""

    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float
    ts_min_ms: int
    ts_max_ms: int
    cell_size: float
    step_ms: float
    nx: int
    ny: int
    nt: int
    empty: bool = False

    @property
    def n_cells(self) -> int:
        return self.nx * self.ny * self.nt

    @property
    def step_days(self) -> float:
        return self.step_ms / MS_PER_DAY

    @classmethod
    def from_row(cls, row) -> "Grid":
        d = row.asDict()
        empty = d["lon_min"] is None
        if empty:
            d.update(lon_min=0.0, lon_max=0.0, lat_min=0.0, lat_max=0.0, ts_min_ms=0, ts_max_ms=0)
        return cls(
            float(d["lon_min"]),
            float(d["lon_max"]),
            float(d["lat_min"]),
            float(d["lat_max"]),
            int(d["ts_min_ms"]),
            int(d["ts_max_ms"]),
            float(d["cell_size"]),
            float(d["step_ms"]),
            int(d["nx"]),
            int(d["ny"]),
            int(d["nt"]),
            empty,
        )

    @classmethod
    def fit(
        cls, points: DataFrame, cell_size: float = 0.01, step_days: float = 1.0, include_origin: bool = False
    ) -> "Grid":
        """Fit the grid with one Spark job and bring its single row to the driver."""
        return cls.from_row(fit_grid(points, cell_size, step_days, include_origin).first())

    @classmethod
    def from_extent(cls, ext: dict, cell_size: float, step_days: float) -> "Grid":
        """The grid of a collected extent, by the same IEEE double formulas as
        ``grid_frame``."""
        check_grid_params(cell_size, step_days)
        c = float(cell_size)
        step = float(MS_PER_DAY) * float(step_days)
        if ext["lon_min"] is None:
            return cls(0.0, 0.0, 0.0, 0.0, 0, 0, c, step, 1, 1, 1, True)

        def segments(lo, hi, width):
            return max(1, math.ceil((float(hi) - float(lo)) / width))

        grid = cls(
            float(ext["lon_min"]),
            float(ext["lon_max"]),
            float(ext["lat_min"]),
            float(ext["lat_max"]),
            int(ext["ts_min_ms"]),
            int(ext["ts_max_ms"]),
            c,
            step,
            segments(ext["lon_min"], ext["lon_max"], c),
            segments(ext["lat_min"], ext["lat_max"], c),
            segments(ext["ts_min_ms"], ext["ts_max_ms"], step),
        )
        if grid.n_cells > BIGINT_MAX:
            raise ValueError("grid too large: the cell count does not fit BIGINT")
        return grid

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The grid as the one-row table ``fit_grid`` returns."""
        values = [self.lon_min, self.lon_max, self.lat_min, self.lat_max, self.ts_min_ms, self.ts_max_ms]
        if self.empty:
            values = [None] * 6
        schema = (
            "lon_min double, lon_max double, lat_min double, lat_max double, ts_min_ms bigint, "
            "ts_max_ms bigint, cell_size double, step_ms double, nx bigint, ny bigint, nt bigint, n_cells bigint"
        )
        row = values + [self.cell_size, self.step_ms, self.nx, self.ny, self.nt, self.n_cells]
        return spark.createDataFrame([tuple(row)], schema)


def assign_cells(points: DataFrame, grid: Grid, clamp: bool = True) -> DataFrame:
    """Add x, y, t and the linear ``cell_id`` of each point's grid cell.

    With ``clamp`` (the default) indexes are capped at the last segment, so a
    point at the upper end of a range stays in the grid. Without it, such a
    point gets index nx (ny, nt) and its id lands in the next row, the next
    slice or past the grid, as in the original job.
    """
    sizes = (grid.nx, grid.ny, grid.nt) if clamp else (None, None, None)
    x = cell_index(F.col("lon"), grid.lon_min, grid.cell_size, sizes[0])
    y = cell_index(F.col("lat"), grid.lat_min, grid.cell_size, sizes[1])
    t = cell_index(F.col("ts_ms"), float(grid.ts_min_ms), grid.step_ms, sizes[2])
    binned = points.withColumns({"x": x, "y": y, "t": t})
    return binned.withColumn("cell_id", linear_id(F.col("x"), F.col("y"), F.col("t"), grid.nx, grid.ny))


def locate_cells(df: DataFrame, grid: Grid, id_col: str = "cell_id") -> DataFrame:
    """Add the x, y, t coordinates decoded from a linear cell id."""
    x, y, t = decode_id(id_col, grid.nx, grid.ny)
    return df.withColumns({"x": x, "y": y, "t": t})


def time_bounds(t, grid: Grid):
    """Start and end (epoch ms) of time slice ``t``, truncated toward zero."""
    origin = F.lit(float(grid.ts_min_ms)).cast("double")
    step = F.lit(float(grid.step_ms)).cast("double")
    start = (origin + t.cast("double") * step).cast("bigint")
    end = (origin + (t + F.lit(1)).cast("double") * step).cast("bigint")
    return start, end


def cell_time_bounds(df: DataFrame, grid: Grid, id_col: str = "cell_id") -> DataFrame:
    """Add start_ms and end_ms of each cell's time slice."""
    t = F.col("t") if "t" in df.columns else decode_id(id_col, grid.nx, grid.ny)[2]
    start, end = time_bounds(t, grid)
    return df.withColumns({"start_ms": start, "end_ms": end})
