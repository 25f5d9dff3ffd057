"""Continuous ingest of a position log folder.

Files are picked up as they appear under the folder; Spark's file source
records every file it has processed in the checkpoint, so a file is read
once even across restarts. Points are appended with the Parquet file sink,
whose commit log makes the output exactly-once: a batch interrupted by a
stop or a lost executor is replayed with the same files and its partial
output is never visible to readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.ingest import parse_points


def log_point_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming points parsed from every new file in ``folder`` and its sub-folders;
    header, wrong-arity and malformed lines are dropped."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.text(folder).withColumnRenamed("value", "line")
    return parse_points(lines, on_malformed="drop")


def start_log_ingest(
    spark: SparkSession,
    folder: str,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str = "30 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending parsed points of new log files to a Parquet table.

    With ``available_now`` the query processes every file present and stops;
    otherwise it polls the folder every ``processing_time``. Restarting with
    the same ``checkpoint_path`` resumes where the last run stopped.
    """
    points = log_point_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    writer = points.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(sink_path)


def read_ingested_points(spark: SparkSession, sink_path: str) -> DataFrame:
    """The committed points of an ingest stream (uncommitted files are ignored)."""
    return spark.read.schema("object_id string, ts_ms bigint, lon double, lat double").parquet(sink_path)
