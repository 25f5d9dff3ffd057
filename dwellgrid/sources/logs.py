"""Position log folders: text files of space-separated records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_logs(spark: SparkSession, folder: str, with_source: bool = False) -> DataFrame:
    """Read every text file in ``folder`` and its sub-folders, one row per line.

    An empty folder gives no rows, a missing one raises an error. Lines are split on ``\\n`` only, so carriage returns and any other bytes stay in
    the text. With ``with_source`` the row also carries the file it came from.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    lines = reader.text(folder).withColumnRenamed("value", "line")
    if with_source:
        lines = lines.select("line", F.col("_metadata.file_path").alias("source_file"))
    return lines
