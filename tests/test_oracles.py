"""Each job with a DuckDB statement returns exactly what the statement returns."""

import pytest

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir
from yearpanel import checksql
from yearpanel.plans import jobs

ORDERED = {"series_sort", "compare_countries", "top_growth"}
NAMES = [n for n in checksql.available() if hasattr(jobs, n)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb(spark, name, tables):
    base = data_dir(tables)
    df = getattr(jobs, name)(spark, base)
    con = duck(base)
    expected = rows_of_duck(con, checksql.duckdb_sql(name))
    got = rows_of_spark(df)
    assert_same(got, expected, ordered=name in ORDERED, columns=df.columns)
    assert df.columns == [d[0] for d in con.sql(checksql.duckdb_sql(name)).description]
