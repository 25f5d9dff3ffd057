"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from dwellgrid import jobs
from dwellgrid.sql import all_sql

from .helpers import assert_same_rows, duckdb_frame, rows_of, spark_rows

SQL = all_sql()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder_name, small_dir, odd_dir):
    folder = small_dir if folder_name == "sf0.001" else odd_dir
    df = getattr(jobs, name)(spark, folder)
    expected = duckdb_frame(folder, SQL[name])
    assert list(expected.columns) == df.columns
    assert_same_rows(spark_rows(df), rows_of(expected, df.columns))
