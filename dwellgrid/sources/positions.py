"""Decoded position reports as analysis points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POINT_COLUMNS = ("object_id", "ts_ms", "lon", "lat")

# Reasons a decoded report is kept or rejected, in the order they are tested.
REJECT_REASONS = ("null_object_id", "null_ts", "missing_coordinate", "nonfinite_coordinate")
KEPT = "kept"


def _finite(c):
    # NaN compares above every number in Spark, so this is false for NaN too.
    return F.abs(c) < F.lit(float("inf"))


def positions_to_points(positions: DataFrame) -> DataFrame:
    """Clean points from position reports.

    Keeps rows whose object_id, ts, lon and lat are present and whose
    coordinates are finite. ts becomes epoch milliseconds, rounded down; it is
    an absolute instant, so the session time zone does not matter. Nothing is
    range-checked and repeated rows stay repeated.
    """
    lon, lat = F.col("lon"), F.col("lat")
    return positions.where(
        F.col("object_id").isNotNull()
        & F.col("ts").isNotNull()
        & lon.isNotNull()
        & lat.isNotNull()
        & _finite(lon)
        & _finite(lat)
    ).select(
        F.col("object_id").cast("string").alias("object_id"),
        F.unix_millis(F.col("ts")).alias("ts_ms"),
        lon.cast("double").alias("lon"),
        lat.cast("double").alias("lat"),
    )


def plausible_points(points: DataFrame) -> DataFrame:
    """Points on the globe, without the false fixes of idle receivers: exactly (0, 0), or at the epoch itself.

    A few such points stretch a grid so far that its averages say nothing.
    """
    lon, lat = F.col("lon"), F.col("lat")
    return points.where((F.abs(lon) <= 180) & (F.abs(lat) <= 90) & ((lon != 0) | (lat != 0)) & (F.col("ts_ms") != 0))


def positions_quality_summary(positions: DataFrame) -> DataFrame:
    """Count reports by the first reason that applies, 'kept' for clean ones.

    One partial aggregate per task before a shuffle of at most five keys.
    """
    lon, lat = F.col("lon"), F.col("lat")
    reason = (
        F.when(F.col("object_id").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("ts").isNull(), F.lit(REJECT_REASONS[1]))
        .when(lon.isNull() | lat.isNull(), F.lit(REJECT_REASONS[2]))
        .when(~(_finite(lon) & _finite(lat)), F.lit(REJECT_REASONS[3]))
        .otherwise(F.lit(KEPT))
    )
    return positions.select(reason.alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
