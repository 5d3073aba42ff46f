"""Physical plans: pushdown, pruning, JVM-only evaluation and pre-shuffle reduction."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from yearpanel.operators import audits
from yearpanel.plans import jobs

PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_observations", "latest_values", "yoy_change", "country_summary",
                                  "value_outliers", "record_flatten", "ingest_responses", "run_metrics"])
def test_no_python_evaluation(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not any(n in p for n in PY_NODES), name


def test_filters_and_columns_reach_the_scan(spark):
    p = plan(jobs.series_filter(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(indicator_code), EqualTo(indicator_code,NY.GDP.MKTP.CD)" in p
    assert "In(country_code, [CHN,IND])" in p
    p = plan(jobs.distinct_indicators(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<country_code:string,indicator_code:string>" in p


def test_first_arrival_limits_before_the_shuffle(spark):
    p = plan(jobs.clean_observations(spark, data_dir("sf0.01")))
    partial = p.index("WindowGroupLimit")
    assert "Partial" in p and "Final" in p
    assert p.index("Exchange hashpartitioning(country_code") < p.rindex("Partial")
    assert partial >= 0


def test_copies_are_dropped_after_parsing(spark):
    """Re-landed copies are removed from the parsed records, so raw bodies never cross a shuffle."""
    p = plan(jobs.record_flatten(spark, data_dir("sf0.01")))
    assert p.count("Exchange hashpartitioning") == 1
    assert p.index("Exchange hashpartitioning") < p.index("Generate")
    assert "SortAggregate" not in p


def test_run_metrics_parse_pages_once(spark):
    p = plan(jobs.run_metrics(spark, data_dir("sf0.01")))
    assert p.count("Scan parquet") == 1 and p.count("Generate") == 1


def test_run_metrics_judge_the_first_value_of_each_observation(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [(1, 1, 1, "ok", 1, "CHN", "A", 2000, float("nan"), at), (2, 1, 1, "ok", 1, "CHN", "A", 2000, 5.0, at),
            (2, 1, 1, "ok", 1, "CHN", "A", 2000, 5.0, at), (2, 1, 1, "ok", 2, "CHN", "A", 2001, None, at),
            (2, 1, 1, "ok", 3, "CHN", "A", 2002, 1.0, at), (3, 1, 2, "timeout", None, "CHN", None, None, None, at),
            (4, 1, 2, "bad_json", None, "CHN", None, None, None, at), (5, 1, 3, "empty", None, "CHN", None, None, None, at)]
    schema = ("response_id long, run_id long, request_no long, outcome string, pos int, country_code string, "
              "indicator_code string, year int, value double, extracted_at timestamp")
    assert tuple(audits.run_metrics(spark.createDataFrame(rows, schema)).first()) == (3, 1, 1, 1)
    assert tuple(audits.run_metrics(spark.createDataFrame([], schema)).first()) == (0, 0, 0, 0)
    early = [(1, 1, 1, "ok", 1, "CHN", "A", 1900, 1.0, at)]
    with pytest.raises(Exception, match="year before the minimum"):
        audits.run_metrics(spark.createDataFrame(early, schema)).collect()


def test_small_sides_are_broadcast_after_measuring(spark):
    df = jobs.top_k(spark, data_dir("sf0.01"))
    df.collect()
    final = plan(df)
    assert "isFinalPlan=true" in final and "BroadcastHashJoin" in final


def test_small_batch_upsert_never_shuffles_stored_rows(spark):
    from yearpanel.operators import clean, pages
    from yearpanel.plans import etl
    from yearpanel.session import written_copy
    from yearpanel.sources import tables

    base = data_dir("sf0.01")
    rows = written_copy(clean.clean_observations(pages.records_for_first_arrival(tables.api_responses(spark, base))), "test-batch")
    # many copies of the stored rows under other codes, so that the table is too large to broadcast
    stored = tables.stored_indicators(spark, base).crossJoin(spark.range(1500).select(F.col("id").alias("copy")))
    stored = stored.withColumns({"id": F.monotonically_increasing_id(), "indicator_code": F.sha2(F.concat_ws(" ", "indicator_code", "year", "copy"), 256)})
    stored = written_copy(stored.drop("copy"), "test-stored")
    limit = int(spark.conf.get("spark.sql.autoBroadcastJoinThreshold").rstrip("b"))
    assert stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > limit
    p = plan(etl.upsert_observations(stored, rows, dt.datetime(2026, 1, 1)))
    assert "SortMergeJoin" not in p and "Exchange hashpartitioning" not in p
    assert p.count("BroadcastHashJoin") == 2
