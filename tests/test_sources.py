"""The REST fetch with paging, failures and retries, against a made-up source."""

import datetime as dt
import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from yearpanel import schemas
from yearpanel.operators import pages
from yearpanel.plans.etl import EtlRun
from yearpanel.plans.store import TableStore
from yearpanel.sources import jdbc, rest

BASE = "https://source.invalid/v2"


def _page(country, indicator, page, pages_total, years):
    # made-up answers for the test, shaped like the source's paged JSON
    meta = {"page": page, "pages": pages_total, "per_page": 2, "total": 3}
    recs = [{"indicator": {"id": indicator, "value": "made-up indicator"},
             "country": {"id": country[:2], "value": "Madeupland"}, "countryiso3code": country,
             "date": str(y), "value": float(y - 2000)} for y in years]
    return json.dumps([meta, recs])


class FlakySource:
    """Two pages for every request; the given pages time out on their first call.

    Tasks run in separate Python workers, so calls are remembered in marker files rather than in the
    object.
    """

    def __init__(self, marker_dir, failing):
        self.dir, self.failing = marker_dir, failing

    def __call__(self, url, timeout):
        country = url.split("/country/")[1].split("/")[0]
        indicator = url.split("/indicator/")[1].split("?")[0]
        page = int(url.rsplit("&page=", 1)[1])
        marker = os.path.join(self.dir, f"{country}-{page}")
        if (country, page) in self.failing and not os.path.exists(marker):
            open(marker, "w").close()
            raise TimeoutError("no answer within the timeout")
        years = [2020, 2021] if page == 1 else [2022]
        return 200, _page(country, indicator, page, 2, years)


def test_each_page_comes_back_once_whatever_failed_first(spark):
    """Page 1 of AAA fails first, so its page 2 is unknown; the failed page 2 of BBB has landed twice."""
    req = spark.createDataFrame([(1, "AAA", "X.Y", 2020, 2022), (2, "BBB", "X.Y", 2020, 2022)],
                                "request_no int, country_code string, indicator_code string, start_year int, end_year int")
    work = tempfile.mkdtemp(prefix="flaky-")
    source = FlakySource(work, {("AAA", 1), ("BBB", 2)})
    landed = rest.land(rest.api_fetch(req, BASE, transport=source, run_id=7, per_page=2, rate_per_second=1000, parallelism=2), f"{work}/landed")
    assert landed.count() == 3 and rest.failed_pages(landed).count() == 2
    twice = landed.unionByName(rest.failed_pages(landed))
    whole = rest.fetch_with_retries(twice, f"{work}/rounds", transport=source, rate_per_second=1000, parallelism=2)
    assert sorted((r.country_code, r.page) for r in whole.collect()) == [("AAA", 1), ("AAA", 2), ("BBB", 1), ("BBB", 2)]
    assert rest.failed_pages(whole).count() == 0 and whole.select("response_id").distinct().count() == 4
    assert sorted((r.country_code, r.year) for r in pages.record_flatten(whole).collect()) == [
        (c, y) for c in ("AAA", "BBB") for y in (2020, 2021, 2022)]
    # the second round parses only the two answers of the first, not all that landed
    assert [spark.read.parquet(f"{work}/rounds/known-{n}").count() for n in (1, 2)] == [5, 2]


def test_pages_to_ask_for(spark):
    """Failed pages keep their own address; pages only announced get that of their request. The answers are made up."""
    day, columns = dt.datetime(2026, 5, 1), schemas.API_RESPONSES
    answers = [(1, 1, 500, "busy"), (1, 2, 200, '[{"pages": 4}, [{}]]'), (2, 1, 503, "busy"), (2, 1, 200, '[{"pages": 1}, null]'),
               (3, 2, 200, '[{"pages": 1}, null]'), (4, 1, None, None), (5, 1, 200, '[{"pages": 2}, [{}]]'), (5, 2, 200, "cut off")]
    landed = spark.createDataFrame([(i, 7, n, "AAA", f"X.{n}", 2020, 2022, 2, page, f"{BASE}?n={n}&page={page}", day, day, status, body, None)
                                    for i, (n, page, status, body) in enumerate(answers)], columns)
    found = sorted((r.request_no, r.page, r.indicator_code, r.request_url) for r in rest.missing_pages(landed).collect())
    assert found == [(n, page, f"X.{n}", f"{BASE}?n={n}&page={page}") for n, page in ((1, 1), (1, 3), (1, 4), (4, 1), (5, 2))]


def test_short_pauses_add_up(monkeypatch):
    """A system takes much longer over a wait of some microseconds than asked, so that such waits would take most of a fetch."""
    waits = []
    monkeypatch.setattr(rest.time, "sleep", waits.append)
    asked = pd.DataFrame([(1, i, 1, "AAA", "X.Y", 2020, 2022, 2, f"{BASE}?a={i}&page=1") for i in range(1000)], columns=rest.ASKED)
    for pause, n in ((0.00025, 250), (0.5, 1000)):
        waits.clear()
        list(rest.make_fetcher(lambda url, timeout: (200, "[]"), timeout=1, pause=pause, follow=False)(iter([asked])))
        assert len(waits) == n and sum(waits) == 1000 * pause


def test_fetched_pages_load_into_new_tables(spark):
    """From the fetch to the four stored tables, none of which exists at the start."""
    req = spark.createDataFrame([(1, "AAA", "X.Y", 2020, 2022)],
                                "request_no int, country_code string, indicator_code string, start_year int, end_year int")
    work = tempfile.mkdtemp(prefix="fetched-")
    fetched = rest.api_fetch(req, BASE, transport=FlakySource(work, set()), per_page=2, rate_per_second=1000, parallelism=1)
    store = TableStore(spark, f"{work}/store")
    counts = EtlRun(spark, store, f"{work}/run").run(rest.land(fetched, f"{work}/landed")).first()
    assert (counts.pages, counts.rows_loaded) == (2, 3)
    assert store.read("stored_indicators").count() == 3 and store.read("stored_summary").count() == 1


def test_upsert_statements():
    m = jdbc.upsert_statement("t", "t_staging", ["id", "k", "v"], ["k"], ["v"])
    assert m == "INSERT INTO t (id, k, v) SELECT id, k, v FROM t_staging ON DUPLICATE KEY UPDATE v = VALUES(v)"
    s = jdbc.upsert_statement("t", "s1", ["k", "v"], ["k"], ["v"], dialect="ansi")
    assert s.startswith("MERGE INTO t t USING s1 s ON (t.k = s.k) WHEN MATCHED THEN UPDATE SET v = s.v")


def test_quarantine_has_the_columns_of_ingested_pages(spark):
    from yearpanel.operators import pages
    from yearpanel.sources import tables

    responses = tables.api_responses(spark, data_dir("sf0.01"))
    kept, ingested = pages.quarantine_table(responses), pages.ingest_responses(responses)
    failed = sorted(tuple(r) for r in ingested.collect() if r.outcome in pages.FAILED_OUTCOMES)
    assert {*ingested.columns, "error"} <= set(kept.columns) and failed
    assert sorted(tuple(r) for r in kept.select(*ingested.columns).collect()) == failed


def test_only_unbroken_gaps_of_configured_series_are_asked_for(spark):
    from yearpanel.plans.daily import missing_ranges

    held = {("AAA", "X.Y"): [2001, 2002, 2005, 1990], ("BBB", "X.Y"): list(range(2000, 2007)), ("CCC", "X.Y"): [2003]}
    facts = spark.createDataFrame([(*k, y) for k, years in held.items() for y in years], "country_code string, indicator_code string, year int")
    economies = spark.createDataFrame([("AAA",), ("BBB",)], "economy_code string")
    indicators = spark.createDataFrame([("X.Y",), ("X.Z",)], "indicator_code string")
    rows = missing_ranges(facts, economies, indicators, 2000, 2006).collect()
    assert {tuple(r)[1:] for r in rows} == {("AAA", "X.Y", 2000, 2000), ("AAA", "X.Y", 2003, 2004), ("AAA", "X.Y", 2006, 2006),
                                            ("AAA", "X.Z", 2000, 2006), ("BBB", "X.Z", 2000, 2006)}
    assert len({r.request_no for r in rows}) == len(rows) == 5


def test_answers_are_passed_on_in_blocks_of_bounded_size():
    """One block per request would cost more than the fetch; one per task would grow with it."""
    def blocks(requests, chars):
        # made-up requests and answers
        asked = pd.DataFrame([(1, i, 1, "AAA", "X.Y", 2020, 2022, 2, f"{BASE}?a={i}&page=1") for i in range(requests)], columns=rest.ASKED)
        fetch = rest.make_fetcher(lambda url, timeout: (200, "x" * chars), timeout=1, pause=0, follow=True)
        found = list(fetch(iter([asked[: requests // 2], asked[requests // 2 :]])))
        assert [n for b in found for n in b.request_no] == list(range(requests))
        return [len(b) for b in found]

    assert blocks(2500, 10) == [1000, 1000, 500]
    assert blocks(5, 5_000_000) == [2, 2, 1]


def test_a_task_asks_for_neighbouring_addresses(spark):
    req = spark.createDataFrame([(i, "AAA", f"X.{i:03}", 2020, 2022) for i in range(200)],
                                "request_no int, country_code string, indicator_code string, start_year int, end_year int")
    got = rest.api_fetch(req, BASE, transport=lambda url, timeout: (200, "[]"), rate_per_second=100_000, parallelism=4)
    tasks = got.groupBy(F.spark_partition_id()).agg(F.min("request_url").alias("first"), F.max("request_url").alias("last"), F.count("*").alias("n"))
    found = tasks.orderBy("first").collect()
    assert len(found) == 4 and sum(t.n for t in found) == 200
    assert all(a.last < b.first for a, b in zip(found, found[1:]))
