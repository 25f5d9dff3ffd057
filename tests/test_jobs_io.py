"""Writers, log folders, ingest and the command-line style jobs."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dwellgrid import jobs
from dwellgrid.plans.hotspots import HotspotParams, hotspots, hotspots_as_written
from dwellgrid.plans.ingest import ingest_logs, log_hotspot_report, log_hotspot_report_as_written
from dwellgrid.plans.report import read_text_report, write_hotspots, write_hotspots_csv, write_hotspots_text
from dwellgrid.sources.logs import scan_logs
from dwellgrid.sources.tables import read_position_lines

from .helpers import assert_same_rows, spark_rows


def render_logs(lines_df, root):
    """Write each file of a position_lines table under ``root`` (small tables only)."""
    by_file = {}
    for r in lines_df.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, lines in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    return os.path.join(root, "feed")


@pytest.fixture(scope="module")
def feed(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("logs"))
    return render_logs(read_position_lines(spark, small_dir), root)


def test_scan_logs_reads_every_line_byte_for_byte(spark, small_dir, feed):
    got = sorted(r.line for r in scan_logs(spark, feed).collect())
    expected = sorted(r.line for r in read_position_lines(spark, small_dir).collect())
    assert got == expected


def test_ingest_of_empty_folder_gives_empty_table(spark, scratch):
    os.makedirs(os.path.join(scratch, "feed"))
    points, counts = ingest_logs(spark, os.path.join(scratch, "feed"), os.path.join(scratch, "p"), os.path.join(scratch, "q"))
    assert points.count() == 0 and counts.lines_read == 0
    assert points.columns == ["object_id", "ts_ms", "lon", "lat"]


def test_logs_are_read_from_the_folder_and_its_sub_folders(spark, scratch):
    os.makedirs(os.path.join(scratch, "logs", "day"))
    for name in ("a.pos", os.path.join("day", "b.pos")):
        with open(os.path.join(scratch, "logs", name), "w", encoding="utf-8") as fh:
            fh.write("1704067200 v1 37.5 23.25\n")
    assert scan_logs(spark, os.path.join(scratch, "logs")).count() == 2


def test_missing_log_folder_fails_before_anything_is_written(spark, scratch):
    with pytest.raises(AnalysisException):
        log_hotspot_report(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_log_report_checks_parameters_before_reading(spark, scratch):
    with pytest.raises(ValueError):
        log_hotspot_report(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "out"), HotspotParams(radius=0))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_writers_round_trip_and_refuse_an_existing_folder(spark, small_dir, scratch):
    ranked = jobs.hotspots(spark, small_dir)
    expected = spark_rows(ranked)
    params = HotspotParams()
    parquet_path = os.path.join(scratch, "parquet")
    back = write_hotspots(ranked, parquet_path, params)
    with pytest.raises(AnalysisException):
        write_hotspots(ranked, parquet_path, params)
    assert_same_rows([r[:8] for r in spark_rows(back)], expected)
    assert_same_rows(spark_rows(spark.read.parquet(parquet_path)), spark_rows(back))
    csv_path = os.path.join(scratch, "csv")
    back_csv = write_hotspots_csv(ranked, csv_path, params)
    assert_same_rows([r[:8] for r in spark_rows(back_csv)], expected, rel=1e-12)
    header = [p for p in os.listdir(csv_path) if p.endswith(".csv")]
    assert len(header) == 1
    with open(os.path.join(csv_path, header[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "rank,cell_id,x,y,t,z,start_ms,end_ms,cell_size,step_days,radius,k"


@pytest.mark.parametrize("fmt", ["parquet", "csv", "text"])
def test_a_second_report_takes_the_place_of_the_first(spark, scratch, fmt):
    path = os.path.join(scratch, "reports", "top")
    schema = "rank int, cell_id bigint, z double"
    write_hotspots(spark.createDataFrame([(1, 5, 2.5), (2, 6, 1.5)], schema), path, HotspotParams(), fmt)
    for cell in (7, 8):
        back = write_hotspots(spark.createDataFrame([(1, cell, 3.5)], schema), path, HotspotParams(), fmt, replace=True)
        assert back.count() == 1 and str(cell) in str(back.first())
    # Whole folders of reports stay readable: earlier ones have names that readers skip.
    plain = spark.read.option("recursiveFileLookup", True).format(fmt).load(os.path.dirname(path))
    assert plain.count() == {"parquet": 1, "csv": 2, "text": 5}[fmt]
    assert len([n for n in os.listdir(os.path.dirname(path)) if n.startswith("_replaced-top-")]) == 2


def test_foreign_folders_and_failed_runs_change_nothing(spark, small_dir, feed, scratch):
    foreign = os.path.join(scratch, "foreign")
    spark.range(3).write.parquet(foreign)
    rows = spark.createDataFrame([(1, 5, 2.5)], "rank int, cell_id bigint, z double")
    with pytest.raises(ValueError, match="not written by this library"):
        write_hotspots(rows, foreign, HotspotParams(), replace=True)
    assert spark.read.parquet(foreign).count() == 3
    path = os.path.join(scratch, "top")
    write_hotspots(rows, path, HotspotParams())
    with pytest.raises(Exception, match="made up to fail"):
        failing = rows.withColumn("z", F.raise_error(F.lit("made up to fail")).cast("double"))
        write_hotspots(failing, path, HotspotParams(), replace=True)
    assert spark.read.parquet(path).count() == 1


def test_ingest_replaces_both_tables_and_never_its_input(spark, feed, scratch):
    points, quarantine = os.path.join(scratch, "points"), os.path.join(scratch, "quarantine")
    first, _ = ingest_logs(spark, feed, points, quarantine)
    n = first.count()
    second, counts = ingest_logs(spark, feed, points, quarantine, replace=True)
    assert second.count() == n == counts.lines_kept
    assert spark.read.parquet(quarantine).count() == counts.lines_quarantined
    for output in (feed, os.path.dirname(feed), os.path.join(feed, "report")):
        with pytest.raises(ValueError, match="overlaps"):
            log_hotspot_report(spark, feed, output, replace=True)


def test_text_report_lines_read_back_as_same_doubles(spark, small_dir, scratch):
    legacy = jobs.hotspots_as_written(spark, small_dir)
    path = os.path.join(scratch, "text")
    lines = write_hotspots_text(legacy, path, HotspotParams()).orderBy("rank").collect()
    expected = legacy.orderBy("rank").collect()
    assert len(lines) == len(expected)
    for line, row in zip(lines, expected):
        cell, z, tail = line.line.split(",  ")
        assert (line.rank, int(cell), float(z), tail) == (row.rank, row.cell_id, row.z, "")
    files = [p for p in os.listdir(path) if not p.startswith((".", "_"))]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        text = fh.read()
    assert "cell_size: 0.01\n" in text and "radius: 1\n" in text
    assert read_text_report(spark, path).count() == len(expected)


def test_command_line_report_and_ingest(spark, small_dir, feed, scratch):
    from dwellgrid.__main__ import main

    out = os.path.join(scratch, "cli-report")
    assert main(["report", "--positions", small_dir, "--output", out, "--top-k", "20"]) == 0
    report = spark.read.parquet(out)
    assert_same_rows([r[:8] for r in spark_rows(report)], spark_rows(hotspots(jobs.positions_to_points(spark, small_dir), k=20)))
    text_out = os.path.join(scratch, "cli-text")
    assert main(["report", "--logs", feed, "--output", text_out, "--format", "text", "--method", "as_written"]) == 0
    assert read_text_report(spark, text_out).count() > 0
    assert main(["ingest", "--logs", feed, "--output", os.path.join(scratch, "cli-ingest")]) == 0
    with pytest.raises(ValueError):
        main(["report", "--positions", small_dir, "--output", os.path.join(scratch, "bad"), "--cell-size", "0"])


@pytest.mark.parametrize("fmt", ["parquet", "csv", "text"])
def test_write_hotspots_formats(spark, small_dir, scratch, fmt):
    legacy = jobs.hotspots_as_written(spark, small_dir)
    back = write_hotspots(legacy, os.path.join(scratch, fmt), HotspotParams(), fmt)
    expected = sorted((r.rank, r.cell_id, r.z) for r in legacy.collect())
    if fmt == "text":
        got = sorted((r.rank, int(r.line.split(",  ")[0]), float(r.line.split(",  ")[1])) for r in back.collect())
    else:
        got = sorted((r.rank, r.cell_id, r.z) for r in back.collect())
        assert back.columns == ["rank", "cell_id", "z", "cell_size", "step_days", "radius", "k"]
    assert got == expected
    with pytest.raises(ValueError):
        write_hotspots(legacy, os.path.join(scratch, "bad"), HotspotParams(), "json")
