"""Approximate summaries stay within their stated error against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from yearpanel.operators import approx, clean, pages
from yearpanel.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(spark, request):
    resp = tables.api_responses(spark, data_dir(request.param))
    recs = pages.records_for_first_arrival(resp)
    flat, cl = pages.record_flatten(resp).cache(), clean.clean_observations(recs).cache()
    yield flat, recs, cl
    flat.unpersist()
    cl.unpersist()


def test_distinct_indicators_within_bound(inputs):
    flat, recs, _ = inputs
    exact = {r.country_code: r.n for r in flat.where(F.col("value").isNotNull()).groupBy("country_code")
             .agg(F.count_distinct("indicator_code").alias("n")).collect()}
    est = {r.country_code: r.est_indicators for r in approx.approx_distinct_indicators(recs).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(1, 0.05 * n)


def test_quantiles_within_rank_bound(inputs):
    _, _, cl = inputs
    vals = {}
    for r in cl.select("indicator_code", "value").collect():
        vals.setdefault(r.indicator_code, []).append(r.value)
    for r in approx.approx_growth_quantiles(cl).collect():
        xs = sorted(vals[r.indicator_code])
        n = len(xs)
        assert r.n == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_economies(inputs):
    flat, recs, _ = inputs
    nonnull = flat.where(F.col("value").isNotNull())
    total = nonnull.count()
    exact = {r.country_code: r["count"] for r in nonnull.groupBy("country_code").count().collect()}
    got = {r.country_code: r for r in approx.approx_heavy_economies(recs).collect()}
    for k, n in exact.items():
        if n >= 0.05 * total:
            assert k in got
        if n < 0.8 * 0.05 * total:
            assert k not in got
    for k, r in got.items():
        assert abs(r.est_records - exact[k]) <= 0.005 * total
        assert r.est_share == pytest.approx(r.est_records / total)
