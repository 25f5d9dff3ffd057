"""Small hand-checked cases: every step on a handful of points built here."""

import math

import pytest
from pyspark.sql import functions as F

from dwellgrid.functions.cells import weight_sums
from dwellgrid.operators.dwell import cells_from_points, object_dwell, visit_spans
from dwellgrid.operators.grid import Grid, assign_cells, fit_grid
from dwellgrid.operators.neighbors import neighbor_pairs
from dwellgrid.operators.scoring import grid_stats
from dwellgrid.plans.hotspots import HotspotParams, analyze, analyze_as_written, hotspots, hotspots_as_written

# Log lines of a small case made up for the test: "<epoch seconds> <object> <lat> <lon>".
SMALL_CASE = [
    "0 a 0 0",
    "43200 a 0.5 0.5",
    "3600 b 0.25 0.25",
    "25200 b 0.75 0.75",
    "90000 a 0.5 1.5",
    "111600 a 0.5 1.75",
    "180000 c 1.25 3.25",
    "223200 c 1.5 3.5",
    "176400 b 0.5 0.5",
    "187200 b 0.5 0.25",
    "100000 d 1.5 2.5",
]

# (cell ids, lag, w1 = w2, z) of the published scores, radius 1.
SMALL_CASE_SCORES = [
    ((0, 4), 1.0, 8, 1.077288),
    ((8, 12), 1.125, 12, 0.692507),
    ((1, 5), 1.0, 12, 0.415504),
    ((19, 23), 0.5, 8, -0.097935),
    ((18, 22), 0.75, 12, -0.138501),
    ((9, 13), 1.125, 18, -0.239892),
    ((16, 20), 0.375, 8, -0.391741),
    ((11, 15), 0.5, 12, -0.692507),
    ((17, 21), 0.375, 12, -0.969510),
    ((10, 14), 0.75, 18, -1.199458),
    ((2, 6), 0.25, 12, -1.246513),
    ((3, 7), 0.0, 8, -1.273159),
]


def shifted(lines, secs=1704067200, dlat=37, dlon=23):
    out = []
    for line in lines:
        ts, oid, lat, lon = line.split(" ")
        out.append(f"{int(ts) + secs} {oid} {float(lat) + dlat} {float(lon) + dlon}")
    return out


@pytest.mark.parametrize(
    "xyz, radius, w1, w2",
    [
        ((50, 50, 50), 1, 27, 27),
        ((50, 50, 50), 2, 76, 51.5),
        ((50, 50, 50), 3, 130.5, 65.125),
        ((0, 2, 2), 2, 46.5, 32.25),
        ((0, 0, 50), 1, 12, 12),
        ((0, 0, 0), 1, 8, 8),
        ((99, 99, 99), 2, 17.5, 12.75),
    ],
)
def test_weight_sums_closed_form(spark, xyz, radius, w1, w2):
    df = spark.createDataFrame([xyz], "x bigint, y bigint, t bigint")
    a, b = weight_sums(F.col("x"), F.col("y"), F.col("t"), 100, 100, 100, radius, 2.0)
    row = df.select(a.alias("w1"), b.alias("w2")).first()
    assert (row.w1, row.w2) == (w1, w2)


# Log lines covering every rule, with invented vessel ids; the last lines
# are deliberately broken records made up for this test.
INGEST_CASES = [
    ("object_ts id lat lon", "skipped_header"),
    ("1704067200 v1 37.5 23.25", "valid"),
    ("1704067260 v1 37.5 23.25  ", "valid"),
    ("1704067320 v-2 -33.5 -70.75", "valid"),
    ("1704067380  37.5 23.25", "valid"),
    ("1704067740 v3 95.0 200.0", "valid"),
    ("1704067800 αβγ 37.5 23.25", "valid"),
    ("1704067860 " + "V" * 400 + " 37.5 23.25", "valid"),
    ("offline station 12 reconnect", "skipped_header"),
    ("Offline station 12 reconnect", "malformed"),
    ("", "wrong_arity"),
    ("   ", "wrong_arity"),
    ("1704067440 v1 37.5", "wrong_arity"),
    ("1704067500 v1 37.5 23.25 9", "wrong_arity"),
    ("1704067560,v1,37.5,23.25", "wrong_arity"),
    ("1704067560\tv1\t37.5\t23.25", "wrong_arity"),
    (" 1704067560 v1 37.5", "malformed"),
    ("1704067560 v1 37.5 23.25\r", "malformed"),
    ("ts id lat lon", "malformed"),
    ("epoch vessel lat lon", "malformed"),
    ("1704067620.5 v1 37.5 23.25", "malformed"),
    ("1704067680 v1 NaN 23.25", "malformed"),
    ("1704067680 v1 37,5 23,25", "malformed"),
    ("1704067680 v1 Infinity 23.25", "malformed"),
    ("99999999999999999 v1 37.5 23.25", "malformed"),
]
