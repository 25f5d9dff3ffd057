"""Readers for the tables the analysis works on.

Each reader selects the columns it needs by name, so Parquet scans read only
those columns and any filter applied later is pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

POSITIONS = "positions"
POSITION_LINES = "position_lines"
RUN_REQUESTS = "run_requests"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded position reports: object_id, ts, lon, lat, received_at."""
    return read_table(spark, folder, POSITIONS).select("object_id", "ts", "lon", "lat", "received_at")


def read_position_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw received log lines: file_name, line_no, line."""
    return read_table(spark, folder, POSITION_LINES).select("file_name", "line_no", "line")


def read_run_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RUN_REQUESTS)
