"""Properties on random made-up records: brute-force agreement and partition independence."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from yearpanel import config, schemas
from yearpanel.operators import analytics, clean, series
from yearpanel.plans import etl

T0 = dt.datetime(2025, 1, 1)
CODES = ["IND", "CHN", "ZZZ"]
INDS = ["NY.GDP.MKTP.CD", "SP.POP.TOTL"]

record = st.tuples(
    st.sampled_from(CODES), st.sampled_from(INDS), st.integers(2000, 2004),
    st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.015, 0.125, -2.5, 10.005]),
              st.floats(-1e6, 1e6, allow_nan=False)),
    st.integers(0, 3),  # fetch time bucket: ties are broken by response id and position
)


def _records(spark, rows, partitions):
    data = [(i // 3 + 1, 1, 1, 1, i % 3 + 1, c, c[:2], f"name {c}", ind, f"label {ind}", y, v,
             T0 + dt.timedelta(hours=t)) for i, (c, ind, y, v, t) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.RECORDS).repartition(partitions)


def _brute_force(rows):
    best = {}
    for i, (c, ind, y, v, t) in enumerate(rows):
        if v is None:
            continue
        order = (t, i // 3 + 1, i % 3 + 1)
        k = (c, ind, y)
        if k not in best or order < best[k][0]:
            best[k] = (order, v)
    out = {}
    for k, (_, v) in best.items():
        if math.isnan(v):
            continue
        out[k] = round(v * 100) / 100
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(record, min_size=1, max_size=40), partitions=st.integers(1, 5))
def test_clean_matches_brute_force_on_any_partitioning(spark, rows, partitions):
    got = {(r.country_code, r.indicator_code, r.year): r for r in
           clean.clean_observations(_records(spark, rows, partitions)).collect()}
    want = _brute_force(rows)
    assert set(got) == set(want)
    for k, v in want.items():
        r = got[k]
        assert r.value == v
        assert r.decade == (k[2] // 10) * 10
        assert r.continent == config.CONTINENTS.get(k[0])
        assert r.period == "2000s"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(record, min_size=1, max_size=40))
def test_latest_values_and_latest_row_agree(spark, rows):
    cl = clean.clean_observations(_records(spark, rows, 3))
    lv = {(r.country_code, r.indicator_code): (r.year, r.value) for r in series.latest_values(cl).collect()}
    facts = etl.facts_batch(cl).withColumn("id", cl["year"].cast("long"))
    lr = {(r.country_code, r.indicator_code): (r.year, float(r.value)) for r in analytics.latest_row(facts).collect()}
    assert set(lv) == set(lr)
    for k in lv:
        assert lv[k][0] == lr[k][0]
        assert math.isclose(lv[k][1], lr[k][1], abs_tol=0.005)
