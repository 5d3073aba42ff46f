"""Streams over a landing folder: restarts, re-landed pages and landing order."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from yearpanel import checksql
from yearpanel.operators import pages
from yearpanel.plans import jobs
from yearpanel.plans.store import TableStore, attach_panel
from yearpanel.session import new_work_dir
from yearpanel.sources import tables
from yearpanel.streaming import landing

PARTS = 4


@pytest.fixture(scope="module")
def landed(spark):
    """The sf0.01 pages split into landing files in landing order, plus a late re-landed copy."""
    resp = tables.api_responses(spark, data_dir("sf0.01"))
    w = new_work_dir(spark, "t-landing")
    ordered = resp.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("landed_at", "response_id")))
    parts = []
    for i in range(1, PARTS + 1):
        p = f"{w}/part-{i}"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        parts.append(p)
    copy = f"{w}/copy"
    resp.orderBy("response_id").limit(40).coalesce(1).write.parquet(copy)
    return resp, parts + [copy]


def _land(spark, parts, folder):
    """Move landed files into the landing folder by re-writing them there."""
    for i, p in enumerate(parts):
        spark.read.parquet(p).coalesce(1).write.mode("overwrite").parquet(f"{folder}/f{i:03d}")


def _stream(spark, folder):
    return landing.landed_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def test_flatten_landing_exactly_once_across_restarts(spark, landed):
    resp, parts = landed
    w = new_work_dir(spark, "t-flatten")
    folder, out, cp = f"{w}/landing", f"{w}/records", f"{w}/cp"
    _land(spark, parts[:2], folder)
    landing._run(landing.flatten_landing(_stream(spark, folder), out, cp))
    _land(spark, parts[2:], folder)           # restart with more files
    landing._run(landing.flatten_landing(_stream(spark, folder), out, cp))
    landing._run(landing.flatten_landing(_stream(spark, folder), out, cp))   # nothing new
    got = spark.read.parquet(out).select(*landing.RECORD_COLUMNS)
    want = pages.record_flatten(resp).select(*landing.RECORD_COLUMNS)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_latest_values_independent_of_batches(spark, landed):
    resp, parts = landed
    w = new_work_dir(spark, "t-latest")
    folder = f"{w}/landing"
    store = TableStore(spark, f"{w}/store", landing.run_metrics_tables(spark))
    landing.ensure_stream_tables(store, ["stream_latest"])
    sink = landing.latest_values_sink(store, "stream_latest", "latest")
    _land(spark, parts[:1], folder)
    landing.run_to_end(landing.latest_values_stream(_stream(spark, folder)), sink, f"{w}/cp")
    _land(spark, parts[1:], folder)
    landing.run_to_end(landing.latest_values_stream(_stream(spark, folder)), sink, f"{w}/cp")
    con = duck(data_dir("sf0.01"))
    assert_same(rows_of_spark(store.read("stream_latest")),
                rows_of_duck(con, checksql.duckdb_sql("stream_latest_values")))


def test_run_metrics_count_relanded_pages_once(spark, landed):
    resp, parts = landed
    w = new_work_dir(spark, "t-runs")
    folder = f"{w}/landing"
    store = TableStore(spark, f"{w}/store", landing.run_metrics_tables(spark))
    landing.ensure_stream_tables(store, ["stream_requests", "stream_runs"])
    sink = landing.run_metrics_sink(store, "runs")
    _land(spark, parts, folder)
    landing.run_to_end(landing.request_counts_stream(_stream(spark, folder)), sink, f"{w}/cp")
    con = duck(data_dir("sf0.01"))
    assert_same(rows_of_spark(store.read("stream_runs")), rows_of_duck(con, checksql.duckdb_sql("stream_run_metrics")))


def test_incremental_refresh_newest_fetch_wins(spark, landed):
    resp, parts = landed
    base = data_dir("sf0.01")
    w = new_work_dir(spark, "t-refresh")
    folder = f"{w}/landing"
    store = attach_panel(spark, f"{w}/store", base)
    sink = landing.refresh_sink(store, "refresh")
    _land(spark, parts[:2], folder)
    landing.run_to_end(landing.winning_records_stream(_stream(spark, folder)), sink, f"{w}/cp")
    _land(spark, parts[2:], folder)
    landing.run_to_end(landing.winning_records_stream(_stream(spark, folder)), sink, f"{w}/cp")
    facts = store.read("stored_indicators").cache()
    stored = tables.stored_indicators(spark, base)
    key = ["country_code", "indicator_code", "year"]
    assert facts.select(*key).distinct().count() == facts.count()
    assert facts.select("id").distinct().count() == facts.count()
    # stored keys keep id and loaded_at
    j = stored.alias("s").join(facts.alias("f"), key)
    assert j.where((F.col("s.id") != F.col("f.id")) | (F.col("s.loaded_at") != F.col("f.loaded_at"))).count() == 0
    # each key with records holds the newest fetch's value
    con = duck(base)
    sql = checksql.duckdb_sql("landed_records").strip()
    want = con.sql(f"""
        WITH r AS ({sql})
        SELECT country_code, indicator_code, year,
               CAST(CAST(round_even(arg_max(value, (extracted_at, -response_id, -pos)) * 100, 0) / 100 AS VARCHAR)
                    AS DECIMAL(20,2)) AS value
        FROM r WHERE value IS NOT NULL GROUP BY ALL""").fetchall()
    got = {(r[0], r[1], r[2]): r[3] for r in facts.select(*key, "value").collect()}
    assert all(got[(a, b, c)] == v for a, b, c, v in want)
    # yoy rows of touched series are exactly the changes the facts define
    yoy = store.read("stored_yoy")
    touched = facts.join(stored.select(*key), key, "left_anti").select("country_code", "indicator_code").distinct()
    assert yoy.join(touched, ["country_code", "indicator_code"], "left_semi").where(
        F.col("yoy_change").isNull()).count() == 0


def test_replayed_micro_batch_is_harmless(spark):
    w = new_work_dir(spark, "t-replay-batch")
    store = TableStore(spark, f"{w}/store", landing.run_metrics_tables(spark))
    landing.ensure_stream_tables(store, ["stream_latest"])
    sink = landing.latest_values_sink(store, "stream_latest", "latest")
    batch = spark.createDataFrame([("AAA", "X.Y", 2020, 1.5), ("BBB", "X.Y", 2021, 2.5)],
                                  landing.LATEST_STREAM_SCHEMA)
    sink(batch, 0)
    first = sorted(tuple(r) for r in store.read("stream_latest").collect())
    n = store.last_commit_no()
    sink(batch, 0)
    assert store.last_commit_no() == n
    assert sorted(tuple(r) for r in store.read("stream_latest").collect()) == first


def _latest(spark, store, folder, checkpoint, sink=None):
    landing.run_to_end(landing.latest_values_stream(landing.landed_stream(spark, folder, 1)),
                       sink or landing.latest_values_sink(store, "stream_latest", "latest"), checkpoint)
    return sorted(tuple(r) for r in store.read("stream_latest").collect())


def _latest_store(spark, root):
    store = TableStore(spark, f"{root}/store", landing.run_metrics_tables(spark))
    landing.ensure_stream_tables(store, ["stream_latest"])
    return store


def test_restart_after_a_crash_between_publishing_and_checkpoint(spark, landed):
    _, parts = landed
    w = new_work_dir(spark, "t-crash")
    _land(spark, parts[:2], f"{w}/landing")
    want = _latest(spark, _latest_store(spark, f"{w}/whole"), f"{w}/landing/*", f"{w}/whole-cp")
    store = _latest_store(spark, w)
    sink = landing.latest_values_sink(store, "stream_latest", "latest")

    def crashing(batch, batch_id):
        sink(batch, batch_id)
        raise RuntimeError("stopped after publishing")

    with pytest.raises(Exception, match="stopped after publishing"):
        _latest(spark, store, f"{w}/landing/*", f"{w}/cp", crashing)
    assert _latest(spark, store, f"{w}/landing/*", f"{w}/cp") == want


def test_new_checkpoint_on_an_old_store_loses_nothing(spark, landed):
    _, parts = landed
    w = new_work_dir(spark, "t-new-checkpoint")
    _land(spark, parts[:1], f"{w}/first")
    _land(spark, parts[:2], f"{w}/all")
    store = _latest_store(spark, w)
    first = _latest(spark, store, f"{w}/first/*", f"{w}/cp-1")
    both = _latest(spark, store, f"{w}/all/*", f"{w}/cp-2")
    assert len(both) > len(first)
    assert both == _latest(spark, _latest_store(spark, f"{w}/fresh"), f"{w}/all/*", f"{w}/cp-3")


@pytest.mark.parametrize("job", ["stream_latest_values", "stream_run_metrics", "stream_flatten_landing"])
def test_stream_jobs_read_a_table_of_several_files(spark, job):
    w = new_work_dir(spark, "t-folder")
    tables.api_responses(spark, data_dir("sf0.001")).repartition(3).write.parquet(f"{w}/api_responses.parquet")
    run = getattr(jobs, job)
    rows = lambda base: sorted(map(str, run(spark, base).collect()))
    got = rows(w)
    assert got and got == rows(data_dir("sf0.001"))
