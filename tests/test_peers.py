"""Profiles, peers and alerts on small made-up panels."""

import datetime as dt
import json
import math

import pytest

from yearpanel import schemas
from yearpanel.operators import alerts, cycles, peers, reports
from yearpanel.plans import profiles
from yearpanel.plans.store import TableStore
from yearpanel.session import new_work_dir

NAME = ' "Côte"\r\nof \\ nowhere  '
ECONOMIES = [("AAA", "AA", NAME, "", None, False, "a, b"), ("BBB", "BB", "B", "Region", "High", False, ""),
             ("CCC", "CC", "C", None, None, False, None), ("ZZZ", None, "All", None, None, True, None)]
ROWS = [("AAA", "X.Y", f"old {NAME}", 2001, 0.1), ("AAA", "X.Y", NAME, 2003, 1e15), ("BBB", "X.Y", "x", 2003, 1e15), ("CCC", "X.Y", "x", 2003, 2.5),
        ("ZZZ", "X.Y", "x", 2003, 1e18), ("aaa", "X.Y", "x", 2003, 1e18), ("AAA", "X.Z", None, 2002, -0.0)]


def _economies(spark):
    return spark.createDataFrame(ECONOMIES, schemas.ECONOMIES)


def test_documents_keep_every_text_and_are_replaced(spark):
    clean = spark.createDataFrame(ROWS, "country_code string, indicator_code string, indicator_name string, year int, value double")
    store = TableStore(spark, f"{new_work_dir(spark, 'profile-test')}/store")
    for rows in (clean.where("country_code = 'BBB'"), clean, clean):
        folder = profiles.publish_profiles(store, peers.economy_profiles(rows, _economies(spark)))
    documents = {r.economy_code: r for r in profiles.read_profiles(store).collect()}
    assert profiles.read_profiles(store).count() == len(documents) == 3
    files = spark.read.text(f"{folder}/economy=AAA").collect()
    assert len(files) == 1 and json.loads(files[0].value)["economy_name"] == NAME
    assert tuple(documents["AAA"])[:5] == ("AAA", NAME, "", None, "a, b")
    assert tuple(documents["CCC"])[:5] == ("CCC", "C", None, None, None)
    assert [tuple(s) for s in documents["AAA"].indicators] == [
        ("X.Y", NAME, [2001, 2003], [0.1, 1e15], 2003, 1e15, 1, 3), ("X.Z", None, [2002], [-0.0], 2002, -0.0, 1, 1)]
    assert [s.world_rank for c in ("BBB", "CCC") for s in documents[c].indicators] == [1, 3]
    empty = profiles.publish_profiles(store, peers.economy_profiles(clean.limit(0), _economies(spark)))
    assert empty != folder and profiles.read_profiles(store).count() == 0


def test_peers_need_four_shared_measures_and_ignore_currency(spark):
    def found(factor, flat=3.0):
        rows = [("AAA", 10.0 * factor, 1.0, 1.0, 5.0, flat, None, None, None), ("BBB", 20.0 * factor, 2.0, 2.0, 6.0, flat, None, None, None),
                ("CCC", 90.0 * factor, None, 9.0, 0.0, flat, 1.0, 2.0, 3.0), ("ZZZ", 10.0, 1.0, 1.0, 5.0, flat, 1.0, 1.0, 1.0)]
        snapshot = spark.createDataFrame(rows, ["country_code", *peers.MEASURES])
        return {(r.country_code, r.peer_rank, r.peer_code, r.shared_measures): r.distance for r in peers.peer_economies(snapshot, _economies(spark)).collect()}

    once = found(1.0)
    assert set(once) == {("AAA", 1, "BBB", 4), ("BBB", 1, "AAA", 4)}
    assert found(83.5) == pytest.approx(once)
    logs = [math.log(v) for v in (10, 20, 90)]
    spread = math.sqrt(sum((v - sum(logs) / 3) ** 2 for v in logs) / 3)
    growth = math.sqrt(sum((v - 4) ** 2 for v in (1, 2, 9)) / 3)
    # two standard deviations apart where only these two economies have a measure
    assert once["AAA", 1, "BBB", 4] == pytest.approx(math.sqrt((((logs[1] - logs[0]) / spread) ** 2 + 4 + growth**-2 + 4) / 4))


def test_leads_ignore_shifts_and_need_five_varied_pairs(spark):
    growth = {2000 + i: v for i, v in enumerate([1.0, 4.0, 2.0, 8.0, 5.0, 7.0, 1.0])}
    rows = [(c, "NY.GDP.MKTP.KD.ZG", y, v) for c in ("AAA", "BBB") for y, v in growth.items()]
    rows += [(c, "X.Y", y - 2, factor * v + shift) for c, factor, shift in (("AAA", 1.0, 0.0), ("BBB", 7.0, 1e6)) for y, v in growth.items()]
    rows += [("AAA", "X.FLAT", y, 3.0) for y in growth] + [("AAA", "X.FEW", y, float(y)) for y in range(2000, 2004)]
    clean = spark.createDataFrame(rows, "country_code string, indicator_code string, year int, value double")
    got = {(r.indicator_code, r.lag): r for r in cycles.leading_indicators(clean).collect()}
    assert set(got) == {("X.Y", 1), ("X.Y", 2), ("X.Y", 3)}
    assert (got["X.Y", 2].economies, got["X.Y", 2].mean_correlation) == (2, pytest.approx(1.0))
    assert got["X.Y", 1].std_error == pytest.approx(0.0, abs=1e-6) and got["X.Y", 1].mean_correlation < 0.9
    alone = cycles.leading_indicators(clean.where("country_code = 'AAA'")).collect()
    assert len(alone) == 3 and all(r.std_error is None for r in alone)


def test_a_run_is_alerted_against_earlier_runs_only(spark):
    def page(no, run, indicator, value, status=200):
        record = {"indicator": {"id": indicator, "value": "x"}, "country": {"id": "AA", "value": "A"}, "date": "2000", "value": value}
        return (no, run, 1, "AAA", indicator, 2000, 2000, 50, 1, "u", dt.datetime(2025, 1, 1) + dt.timedelta(days=run), dt.datetime(2025, 1, 1), status,
                json.dumps([{"pages": 1}, [record]]) if status == 200 else None, None)

    rows = [page(10 * run + i, run, f"X.{i}", 1.0) for run in range(1, 7) for i in range(4)]
    rows += [page(70, 7, "X.0", None), page(71, 7, "X.1", 1.0), page(72, 7, "X.2", 1.0, 500), page(72, 7, "X.2", 1.0, 500), page(73, 8, "X.3", 1.0, 500)]
    found = lambda r: {(a.run_id, a.measure): a for a in alerts.quality_alerts(spark.createDataFrame(r, schemas.API_RESPONSES)).collect()}
    all_runs = found(rows)
    assert {k for k, a in all_runs.items() if a.alert} == {(7, m) for m in alerts.MEASURES} | {(8, "failed_pages"), (8, "missing_series")}
    assert [all_runs[7, m].value for m in alerts.MEASURES] == pytest.approx([1 / 3, 1 / 2, 2 / 3])
    assert all_runs[8, "null_values"].value is None and all_runs[5, "null_values"].upper_limit is None
    earlier = found(rows[::-1][1:])
    assert earlier == {k: a for k, a in all_runs.items() if k[0] < 8}


def test_an_indicator_that_never_changes_has_no_correlation(spark):
    rows = [(c, i, 2000 + n, v) for c, flat in (("AAA", True), ("BBB", False)) for n in range(4)
            for i, v in (("NY.GDP.MKTP.KD.ZG", 3.0 if flat else float(n)), ("FP.CPI.TOTL.ZG", -2.0 * n))]
    clean = spark.createDataFrame(rows, "country_code string, indicator_code string, year int, value double")
    assert [(r.country_code, r.years, round(r.correlation, 12)) for r in reports.indicator_correlation(clean).collect()] == [("BBB", 4, -1.0)]
