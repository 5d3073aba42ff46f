"""Run changes, observation versions, recessions and growth drivers against plain loops on made-up panels."""

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from yearpanel import config, schemas
from yearpanel.operators import cycles, history, pages
from yearpanel.plans import archive
from yearpanel.plans.store import TableStore
from yearpanel.session import new_work_dir

T0 = dt.datetime(2025, 1, 1)
CODES = ("AAA", "BBB")


@pytest.fixture(scope="module")
def landed(spark):
    """Twelve runs over four series with failed pages, nulls, revisions, landing out of order, copies and an empty range."""
    rng = random.Random(8)
    rows = []
    for run in range(1, 13):
        for no, (country, indicator) in enumerate((c, i) for c in CODES for i in ("X.Y", "X.Z")):
            if rng.random() < 0.15:
                continue
            start, end = rng.choice([(2000, 2003), (2001, 2005), (2002, 2002)])
            records = [{"indicator": {"id": indicator, "value": "x"}, "country": {"id": country[:2], "value": country}, "date": str(year),
                        "value": rng.choice([None, 1.0, 2.0, 2.0])} for year in range(start - 1, end + 1) if rng.random() < 0.8]
            body = json.dumps([{"page": 1, "pages": 1}, records])
            status = rng.choice([200, 200, 200, 500, None])
            fetched = T0 + dt.timedelta(days=20 - run, minutes=rng.randrange(3))  # higher run numbers are older here
            rows += [(len(rows), run, no, country, indicator, start, end, 50, 1, "u", fetched, T0 + dt.timedelta(days=rng.randrange(90)),
                      status, body if status == 200 else None, None)] * rng.choice([1, 1, 2])
    rows.append((9999, 99, 1, "AAA", "X.Y", 2005, 2001, 50, 1, "u", T0, T0, None, None, "timeout"))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, schemas.API_RESPONSES).cache()


def test_run_changes_match_a_loop_over_runs(landed):
    rows = [r.asDict() for r in landed.collect()]
    runs = sorted({(min(r["fetched_at"] for r in rows if r["run_id"] == run), run) for run in {r["run_id"] for r in rows}})
    last, want = {}, {}
    for started, run in runs:
        own = {r["response_id"]: r for r in rows if r["run_id"] == run}.values()
        asked = {(r["country_code"], r["indicator_code"], y) for r in own for y in range(r["start_year"], r["end_year"] + 1)}
        got = {}
        for r in sorted(own, key=lambda r: (r["fetched_at"], r["response_id"])):
            for rec in json.loads(r["body"])[1] if r["body"] else []:
                key = (r["country_code"], rec["indicator"]["id"], int(rec["date"]))
                got[key] = rec["value"] if got.get(key) is None else got[key]
        parts = dict.fromkeys(history.CHANGES, 0)
        for key in asked:
            now, before = got.get(key), last.get(key)
            part = ("first_asked" if key not in last else "unchanged" if now == before else "added" if before is None else "revised"
                    if now is not None else "withdrawn" if key in got else "lost")
            parts[part] += 1
            last[key] = now
        want[run] = (started, len(asked), *parts.values())
    found = {r[0]: tuple(r)[1:] for r in history.run_change_report(landed).collect()}
    assert found == want
    assert all(r[1] == sum(r[2:]) for r in found.values()) and found[99][1] == 0
    assert all(any(r[k] for r in found.values()) for k in range(2, 8))


def test_history_reads_like_a_lookup_at_any_moment(landed):
    records = pages.record_flatten(landed).cache()
    versions = history.observation_history(pages.records_for_first_arrival(landed)).cache()
    plain = sorted((r.extracted_at, -r.response_id, -r.pos, (r.country_code, r.indicator_code, r.year), r.value) for r in records.collect())
    for hours in (0, 9 * 24, 12 * 24, 17 * 24, 1000):
        moment = T0 + dt.timedelta(hours=hours)
        want = {key: value for at, _, _, key, value in plain if at <= moment}
        assert {tuple(r)[:3]: r.value for r in history.known_at(versions, moment).collect()} == want
    by_key = {}
    for r in sorted(versions.collect(), key=lambda r: r.version):
        by_key.setdefault(tuple(r)[:3], []).append(r)
    for held in by_key.values():
        assert [r.version for r in held] == list(range(1, len(held) + 1)) and held[-1].valid_to is None
        assert all(a.valid_to == b.valid_from and a.value != b.value for a, b in zip(held, held[1:]))


def _clean(spark, rows):
    return spark.createDataFrame(rows, "country_code string, indicator_code string, year int, value double")


def test_a_value_that_returns_is_a_new_version(spark):
    rows = [("AAA", "X.Y", 2000, v, T0 + dt.timedelta(days=i), i, 1) for i, v in enumerate([1.0, 1.0, 2.0, None, None, 1.0])]
    df = spark.createDataFrame(rows, "country_code string, indicator_code string, year int, value double, extracted_at timestamp, response_id long, pos int")
    assert [(r.version, r.value) for r in history.observation_history(df).orderBy("version").collect()] == [(1, 1.0), (2, 2.0), (3, None), (4, 1.0)]


def test_spells_match_a_loop_over_years(spark):
    rng = random.Random(3)
    values = {(c, y): rng.choice([-3.5, -1.0, 0.0, 2.0]) for c in ("AAA", "BBB", "CCC") for y in range(2000, 2020) if rng.random() < 0.85}
    values[("DDD", 2001)] = 1.0
    want = set()
    for country in ("AAA", "BBB", "CCC"):
        newest, year = max(y for c, y in values if c == country), 2000
        while year < 2021:
            end, change = year, 1.0
            while values.get((country, end), 0) < 0:
                change *= 1 + values[country, end] / 100
                end += 1
            if end > year:
                want.add((country, year, end - 1, end - year, min(values[country, y] for y in range(year, end)), round(100 * (change - 1), 9), end - 1 == newest))
            year = end + 1
    rows = [(c, config.GDP_GROWTH, y, v) for (c, y), v in values.items()] + [("AAA", "X.Y", 2030, -1.0)]
    got = cycles.recession_spells(_clean(spark, rows)).collect()
    assert {(*tuple(r)[:5], round(r.total_change, 9), r.ongoing) for r in got} == want


def _panel(seed=1, economies=6, years=9):
    rng = np.random.default_rng(seed)
    data = {}
    for e in range(economies):
        for y in range(years):
            x = rng.normal(5 * e, 2, 4).round(2)
            data[f"E{e:02}", 2000 + y] = [round(float(x @ [0.5, -0.3, 0.1, 0.0] + 3 * e + rng.normal()), 2), *x.tolist()]
    return data


def _drivers(spark, data):
    codes = [config.GDP_GROWTH, *cycles.GROWTH_DRIVERS.values()]
    rows = [(c, code, y, v) for (c, y), values in data.items() for code, v in zip(codes, values) if v is not None]
    return {r.regressor: r for r in cycles.growth_drivers(_clean(spark, rows)).collect()}


def test_drivers_match_a_fit_with_one_dummy_per_economy(spark):
    data = _panel()
    whole = _drivers(spark, data | {("E00", 2050): [1.0, None, 2.0, 3.0, 4.0]})
    values = np.array(list(data.values()))
    names = [c for c, _ in data]
    dummies = np.array([[c == e for e in sorted(set(names))] for c in names], dtype=float)
    design = np.hstack((values[:, 1:], dummies))
    fit, rss, *_ = np.linalg.lstsq(design, values[:, 0])
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rss[0] / (len(values) - design.shape[1]))
    for i, name in enumerate(cycles.GROWTH_DRIVERS):
        assert (whole[name].coefficient, whole[name].std_error) == pytest.approx((fit[i], errors[i]))
        assert (whole[name].observations, whole[name].economies) == (54, 6)
    within = values[:, 0] - dummies @ (dummies.T @ values[:, 0] / dummies.sum(axis=0))
    assert whole["inflation"].r2_within == pytest.approx(1 - rss[0] / (within @ within))
    moved = _drivers(spark, {k: [v[0], v[1] + 100 * (k[0] == "E03"), *v[2:]] for k, v in data.items()})
    assert [moved[n].coefficient for n in moved] == pytest.approx([whole[n].coefficient for n in moved])


def test_drivers_without_a_unique_fit_are_null(spark):
    data = _panel()
    same = {k: [*v[:4], v[3]] for k, v in data.items()}
    still = {k: [v[0], 0.1 * int(k[0][1:]), *v[2:]] for k, v in data.items()}
    steady = {k: [0.7, *v[1:]] for k, v in data.items()}
    for broken in (same, still, steady, {("E00", 2000): [1.0] * 5}, {}):
        got = _drivers(spark, broken)
        assert len(got) == 4 and all((r.coefficient, r.std_error, r.r2_within) == (None, None, None) for r in got.values())
        assert {r.observations for r in got.values()} == {len(broken)}
    few = _drivers(spark, dict(list(_panel(years=5, economies=1).items())))
    assert few["exports"].std_error is None and few["exports"].coefficient is not None


def test_pruned_pages_leave_the_history_as_it_was(spark, landed):
    store = TableStore(spark, f"{new_work_dir(spark, 'prune-test')}/store")
    store.publish({"api_responses": store.stage("api_responses", landed)})

    def versions(responses):
        return sorted(map(tuple, history.observation_history(pages.records_for_first_arrival(responses)).collect()), key=str)

    def raw(*tables):
        return sorted((tuple(r) for t in tables for r in t.select(*pages.PAGE_COLUMNS).collect()), key=str)

    whole = versions(landed)
    news = {r.response_id: r for r in archive.prune_landed_pages(store).collect()}
    assert sum(r.new_versions for r in news.values()) == len(whole)
    kept, archived = store.read("api_responses"), store.read_all("archived_responses")
    assert versions(kept) == whole
    assert raw(kept, archived) == raw(landed.dropDuplicates(["response_id"]))
    assert {r.response_id for r in kept.collect()} == {i for i, r in news.items() if r.kept} != set(news)

    commits = store.last_commit_no()
    assert all(r.kept for r in archive.prune_landed_pages(store).collect()) and store.last_commit_no() == commits
    # a failed page that lands later joins those archived before
    store.publish({"api_responses": store.stage("api_responses", kept.unionByName(landed.where("response_id = 9999").withColumn("response_id", F.lit(10000).cast("long"))))})
    archive.prune_landed_pages(store)
    assert store.read_all("archived_responses").count() == archived.count() + 1
    assert raw(store.read("api_responses")) == raw(kept)


def test_pages_that_disagree_at_one_moment_both_stay(spark):
    def page(no, day, value):
        record = {"indicator": {"id": "X.Y", "value": "x"}, "country": {"id": "AA", "value": "A"}, "date": "2000", "value": value}
        return no, 1, 1, "AAA", "X.Y", 2000, 2000, 50, 1, "u", T0 + dt.timedelta(days=day), T0, 200, json.dumps([{"pages": 1}, [record]]), None

    rows = [page(1, 0, 1.0), page(2, 1, 1.0), page(3, 2, 1.0), page(4, 2, 5.0), page(5, 3, 5.0)]
    news = history.page_news(spark.createDataFrame(rows, schemas.API_RESPONSES)).collect()
    assert sorted(map(tuple, news)) == [(1, 1, True), (2, 0, False), (3, 0, True), (4, 0, True), (5, 1, True)]
