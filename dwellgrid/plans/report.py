"""Storing ranked hot spots: Parquet, CSV with a header, or the original text report.

Every writer fills one folder, which any Spark reader can load. It refuses one
that exists, or with ``replace`` puts the new report in place of an earlier one.
A ranking holds at most k rows, so CSV and text reports are single files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .hotspots import HotspotParams, with_params
from .outputs import output_folder

REPORT_SCHEMA = (
    "rank int, cell_id bigint, x bigint, y bigint, t bigint, z double, start_ms bigint, end_ms bigint, "
    "cell_size double, step_days double, radius int, k int"
)
AS_WRITTEN_REPORT_SCHEMA = "rank int, cell_id bigint, z double, cell_size double, step_days double, radius int, k int"

# Separator after the cell id and after the score in a text report line.
TEXT_FIELD_SEPARATOR = ",  "
# A ranking line: cell id, separator, score, separator.
TEXT_LINE_PATTERN = r"^-?[0-9]+,  [^,]+,  $"


REPORT_FORMATS = ("parquet", "csv", "text")


def write_hotspots(ranked: DataFrame, path: str, params: HotspotParams, fmt: str = "parquet", replace: bool = False) -> DataFrame:
    """Write ranked rows with the run's parameters to the folder ``path`` and
    return the report read back.

    ``fmt``: ``"parquet"`` (the rows and parameters as a table), ``"csv"``
    (the same with a header line) or ``"text"`` (the original line format:
    a parameter header, then ``<cell id>,  <z>,  `` per ranked row).
    """
    if fmt == "csv":
        schema = REPORT_SCHEMA if "x" in ranked.columns else AS_WRITTEN_REPORT_SCHEMA
        return write_hotspots_csv(ranked, path, params, schema, replace)
    if fmt == "text":
        return write_hotspots_text(ranked, path, params, replace)
    if fmt != "parquet":
        raise ValueError(f"fmt must be one of {REPORT_FORMATS}, got {fmt!r}")
    spark = ranked.sparkSession
    with output_folder(spark, path, replace) as folder:
        with_params(ranked, params).write.parquet(folder)
    return spark.read.parquet(path)


def write_hotspots_csv(
    ranked: DataFrame, path: str, params: HotspotParams, schema: str = REPORT_SCHEMA, replace: bool = False
) -> DataFrame:
    """Write ranked rows with parameters as one CSV file with a header line
    to ``path``; return it read back with ``schema``."""
    # A ranking is at most k rows: one partition, written in rank order.
    report = with_params(ranked, params).coalesce(1).sortWithinPartitions("rank")
    with output_folder(ranked.sparkSession, path, replace) as folder:
        report.write.csv(folder, header=True)
    return read_csv_report(ranked.sparkSession, path, schema)


def read_csv_report(spark: SparkSession, path: str, schema: str = REPORT_SCHEMA) -> DataFrame:
    return spark.read.csv(path, schema=schema, header=True)


def _header_lines(params: HotspotParams) -> list[str]:
    return [
        f"cell_size: {params.cell_size!r}",
        f"step_days: {params.step_days!r}",
        f"radius: {int(params.radius)}",
        f"k: {int(params.k)}",
    ]


def text_report_lines(ranked: DataFrame) -> DataFrame:
    """Ranking lines in the original report format, with their rank.

    ``<cell id>,  <z>,  ``: z is written as the shortest decimal that reads
    back as the same double.
    """
    sep = F.lit(TEXT_FIELD_SEPARATOR)
    line = F.concat(F.col("cell_id").cast("string"), sep, F.col("z").cast("string"), sep)
    return ranked.select(F.col("rank").cast("int").alias("rank"), line.alias("line"))


def write_hotspots_text(ranked: DataFrame, path: str, params: HotspotParams, replace: bool = False) -> DataFrame:
    """Write one text report (a parameter header, then one line per ranked
    row in rank order) under ``path``; return the ranking lines read back
    with their position as rank."""
    spark = ranked.sparkSession
    header = spark.createDataFrame(
        [(i - len(_header_lines(params)), text) for i, text in enumerate(_header_lines(params))],
        "rank int, line string",
    )
    body = text_report_lines(ranked)
    # A ranking is at most k rows: one partition, written in order.
    report = header.unionByName(body).coalesce(1).sortWithinPartitions("rank").select("line")
    with output_folder(spark, path, replace) as folder:
        report.write.text(folder)
    return read_text_report(spark, path)


def read_text_report(spark: SparkSession, path: str) -> DataFrame:
    """Ranking lines of a text report, numbered in file order."""
    lines = spark.read.text(path, lineSep="\n").withColumn(
        "pos", F.monotonically_increasing_id()
    )
    ranking = lines.where(F.col("value").rlike(TEXT_LINE_PATTERN))
    rank = F.row_number().over(Window.orderBy("pos")).cast("int")
    return ranking.select(rank.alias("rank"), F.col("value").alias("line"))
