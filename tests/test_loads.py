"""Upserts, ids, staged publishing and the batch load."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import GDP, golden_records
from yearpanel import schemas
from yearpanel.operators import clean, storage
from yearpanel.plans import backfill, etl
from yearpanel.plans.store import TableStore, attach_panel, create_tables
from yearpanel.session import new_work_dir
from yearpanel.sources import tables

TS1 = dt.datetime(2026, 5, 1, 0, 0, 0)
TS2 = dt.datetime(2026, 6, 1, 0, 0, 0)
KEY = ["country_code", "indicator_code", "year"]


def _rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


@pytest.fixture()
def store(spark):
    work = new_work_dir(spark, "test-store")
    return attach_panel(spark, f"{work}/store", data_dir("sf0.001")), f"{work}/run"


def test_facts_unit_is_idempotent_and_keeps_ids(spark, store):
    st, work = store
    responses = tables.api_responses(spark, data_dir("sf0.001"))
    before = st.read("stored_indicators").select("id", *KEY).collect()
    run = etl.EtlRun(spark, st, work + "-a", TS1)
    rows, counts = run.extract(responses)
    run.facts_unit(rows)
    first = st.read("stored_indicators").cache()
    kept = {(r.country_code, r.indicator_code, r.year): r.id for r in first.select("id", *KEY).collect()}
    assert all(kept[(r.country_code, r.indicator_code, r.year)] == r.id for r in before)
    assert first.select("id").distinct().count() == first.count()
    assert first.select(*KEY).distinct().count() == first.count()
    run.facts_unit(rows)
    assert _rows(st.read("stored_indicators")) == _rows(first)


def test_load_rerun_after_stop_equals_one_run(spark):
    base = data_dir("sf0.001")
    responses = tables.api_responses(spark, base)
    w1, w2 = new_work_dir(spark, "t-one"), new_work_dir(spark, "t-two")
    one = attach_panel(spark, f"{w1}/store", base)
    etl.EtlRun(spark, one, f"{w1}/r", TS1).run(responses)
    two = attach_panel(spark, f"{w2}/store", base)
    with pytest.raises(etl.UnitFailed):
        etl.EtlRun(spark, two, f"{w2}/r1", TS1).run(responses, stop_after="latest")
    etl.EtlRun(spark, two, f"{w2}/r2", TS1).run(responses)
    for t in ("stored_indicators", "stored_latest", "stored_yoy", "stored_summary"):
        assert _rows(one.read(t)) == _rows(two.read(t)), t


def test_same_batch_twice_changes_nothing(spark):
    base = data_dir("sf0.001")
    responses = tables.api_responses(spark, base)
    w = new_work_dir(spark, "t-twice")
    st = attach_panel(spark, f"{w}/store", base)
    etl.EtlRun(spark, st, f"{w}/r1", TS1).run(responses)
    snap = {t: _rows(st.read(t)) for t in ("stored_indicators", "stored_latest", "stored_yoy", "stored_summary")}
    etl.EtlRun(spark, st, f"{w}/r2", TS1).run(responses)
    for t, rows in snap.items():
        assert _rows(st.read(t)) == rows, t


def test_bad_batch_leaves_table_unchanged(spark, store):
    st, work = store
    before = _rows(st.read("stored_indicators"))
    bad = clean.clean_observations(golden_records(spark)).withColumn(
        "country_code", F.when(F.col("country_code") == "IND", F.lit("INDX")).otherwise(F.col("country_code")))
    run = etl.EtlRun(spark, st, work, TS1)
    with pytest.raises(storage.ConstraintCheckFailed):
        run.facts_unit(bad)
    assert _rows(st.read("stored_indicators")) == before


def test_unstorable_change_fails_latest_and_yoy_together(spark, store):
    st, work = store
    recs = golden_records(spark, [(1, "IND", GDP, 2010, 0.01), (2, "IND", GDP, 2011, 20000000.0)])
    rows = clean.clean_observations(recs)
    before = {t: _rows(st.read(t)) for t in ("stored_latest", "stored_yoy")}
    run = etl.EtlRun(spark, st, work, TS1)
    run.facts_unit(rows)
    with pytest.raises(storage.ConstraintCheckFailed):
        run.latest_yoy_unit(rows)
    for t, r in before.items():
        assert _rows(st.read(t)) == r


def test_create_tables_only_creates_missing(spark):
    w = new_work_dir(spark, "t-create")
    st = attach_panel(spark, f"{w}/store", data_dir("sf0.001"), names=("stored_indicators",))
    first = {r.table_name: (r.existed, r.row_count) for r in create_tables(st).collect()}
    assert first["stored_indicators"][0] and first["stored_indicators"][1] > 0
    assert first["stored_latest"] == (False, 0)
    second = {r.table_name: r.row_count for r in create_tables(st).collect()}
    assert second == {k: v[1] for k, v in first.items()}
    assert st.read("stored_yoy").schema == TableStore(spark, w).schemas["stored_yoy"]


@pytest.mark.parametrize("tables_dir", ["sf0.01", "odd"])
def test_replay_equals_loading_runs_one_by_one(spark, tables_dir):
    """All four tables, also when the first page of a run timed out before any other run began."""
    base = data_dir(tables_dir)
    responses = tables.api_responses(spark, base)
    last = responses.groupBy("run_id").agg(F.min("fetched_at").alias("t")).orderBy(F.desc("t")).first().run_id
    timeout = responses.where(F.col("run_id") == last).limit(1).withColumns({
        "response_id": F.lit(-1).cast("long"), "fetched_at": F.lit(dt.datetime(2020, 1, 1)), "error": F.lit("made-up timeout"),
        "http_status": F.lit(None).cast("int"), "body": F.lit(None).cast("string")})
    responses = responses.unionByName(timeout).cache()
    runs = [r.run_id for r in responses.groupBy("run_id").agg(F.min("fetched_at").alias("t")).orderBy("t").collect()]
    assert runs[0] == last
    w = new_work_dir(spark, "t-replay")
    st = attach_panel(spark, f"{w}/store", base)
    for i, run_id in enumerate(runs):
        etl.EtlRun(spark, st, f"{w}/r{i}", TS1).run(responses.where(F.col("run_id") == run_id))
    other = attach_panel(spark, f"{w}/store-2", base)
    backfill.replay_runs(other, responses, f"{w}/all", TS1)
    for name in ("stored_indicators", "stored_latest", "stored_yoy", "stored_summary"):
        got = other.read(name)
        assert _rows(got, drop=("id", "updated_at")) == _rows(st.read(name), drop=("id", "updated_at")), name
        assert got.select("id").distinct().count() == got.count()
    responses.unpersist()


def test_empty_extract_and_broken_rule_write_nothing(spark):
    base = data_dir("sf0.001")
    w = new_work_dir(spark, "t-empty")
    st = attach_panel(spark, f"{w}/store", base)
    commits = st.last_commit_no()
    responses = tables.api_responses(spark, base)
    timeouts = responses.withColumn("http_status", F.lit(None).cast("int")).withColumn("body", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="no observation"):
        etl.EtlRun(spark, st, f"{w}/r1", TS1).run(timeouts)
    assert st.last_commit_no() == commits
    # made-up bodies whose only record is dated before the first allowed year
    early = responses.withColumn(
        "body", F.lit('[{"page":1,"pages":1},[{"indicator":{"id":"X.Y","value":"x"},'
                      '"country":{"id":"AA","value":"A"},"date":"1999","value":1.5}]]'))
    with pytest.raises(clean.QualityCheckFailed):
        etl.EtlRun(spark, st, f"{w}/r2", TS1).run(early)
    assert st.last_commit_no() == commits


def test_load_rules_hold_when_their_columns_are_not_read(spark):
    row = ("AAA", "Aland", "X.Y", "Some indicator", 1999, 1.0)
    rows = spark.createDataFrame([row], "country_code string, country_name string, indicator_code string, "
                                        "indicator_name string, year int, value double")
    with pytest.raises(Exception, match="year before the minimum"):
        clean.enforce_quality(rows).count()


def test_missing_stored_tables_are_created(spark):
    base = new_work_dir(spark, "t-missing")
    for name in ("stored_indicators", "stored_latest", "stored_summary"):
        tables.read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{base}/{name}.parquet")
    found = {r["table_name"]: (r["existed"], r["row_count"]) for r in create_tables(
        attach_panel(spark, f"{base}/store", base)).collect()}
    assert found["stored_yoy"] == (False, 0)
    assert found["stored_latest"][0]
