"""Worked results on a small made-up panel with every awkward case."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.fixtures import EXP, IMP, GDP, GROWTH, empty, golden_records
from yearpanel.operators import analytics, clean, series
from yearpanel.plans import etl

RUN_TS = dt.datetime(2026, 1, 2, 3, 4, 5)


@pytest.fixture(scope="module")
def cleaned(spark):
    return clean.clean_observations(golden_records(spark)).cache()


@pytest.fixture(scope="module")
def facts(spark, cleaned):
    return etl.upsert_observations(empty(spark, "stored_indicators"), cleaned, RUN_TS).cache()


def test_clean_observations(cleaned):
    rows = {(r.country_code, r.indicator_code, r.year): r for r in cleaned.collect()}
    assert len(rows) == 15
    assert rows[("IND", GDP, 2010)].value == 100.0
    assert rows[("CHN", GDP, 2023)].value == 1.01
    assert rows[("CHN", GROWTH, 2021)].value == 0.12
    assert rows[("IND", GDP, 2010)].period == "2000s" and rows[("IND", GDP, 2010)].decade == 2010
    assert rows[("IND", GROWTH, 2015)].period == "2010-2015"
    assert rows[("IND", GROWTH, 2020)].period == "2015-2020"
    assert rows[("IND", GDP, 2023)].period == "2020s"
    assert rows[("FRA", "NE.EXP.GNFS.ZS", 2022)].continent is None
    assert rows[("IND", GDP, 2010)].continent == "Asia"


def test_latest_values(cleaned):
    rows = {(r.country_code, r.indicator_code): r for r in series.latest_values(cleaned).collect()}
    assert len(rows) == 9
    assert (rows[("IND", GDP)].year, rows[("IND", GDP)].value) == (2023, 60.5)


def test_yoy_as_stored(cleaned):
    rows = {(r.country_code, r.indicator_code, r.year): r.yoy_change for r in etl.yoy_batch(cleaned).collect()}
    assert rows[("IND", GDP, 2011)] == Decimal("10.00")
    assert rows[("IND", GDP, 2013)] == Decimal("10.00")
    assert rows[("IND", GDP, 2023)] == Decimal("-50.00")
    assert rows[("IND", GROWTH, 2020)] == Decimal("-300.00")
    assert rows[("IND", GROWTH, 2021)] == Decimal("100.00")
    assert ("IND", GROWTH, 2016) not in rows
    assert ("IND", GROWTH, 2015) not in rows


def test_decade_averages(cleaned):
    rows = {(r.country_code, r.indicator_code, r.decade): r.value for r in series.decade_averages(cleaned).collect()}
    assert len(rows) == 11
    assert rows[("IND", GDP, 2010)] == pytest.approx(331 / 3)
    assert rows[("IND", GROWTH, 2010)] == -1.0
    assert rows[("IND", GROWTH, 2020)] == 6.0


def test_country_summary(facts):
    rows = {r.country_code: r for r in analytics.country_summary(facts).collect()}
    ind, chn, fra = rows["IND"], rows["CHN"], rows["FRA"]
    assert (ind.total_indicators, ind.latest_gdp, ind.latest_population, ind.avg_gdp_growth) == (
        3, Decimal("60.50"), 11, Decimal("8.00"))
    assert (chn.total_indicators, chn.latest_gdp, chn.latest_population, chn.avg_gdp_growth) == (
        4, Decimal("1.01"), None, Decimal("0.12"))
    assert (fra.total_indicators, fra.latest_gdp, fra.latest_population, fra.avg_gdp_growth) == (2, None, None, None)


def test_compare_countries(facts):
    rows = [tuple(r) for r in analytics.compare_countries(facts).collect()]
    assert rows == [(2023, Decimal("60.50"), Decimal("1.01")), (2013, Decimal("121.00"), None),
                    (2011, Decimal("110.00"), None), (2010, Decimal("100.00"), None)]


def test_top_growth(facts):
    rows = [(r.country_name, r.avg_gdp_growth) for r in analytics.top_growth(facts, as_of_year=2026).collect()]
    assert rows == [("Indiland", Decimal("3.333333")), ("Chinaria", Decimal("0.120000"))]


def test_trade_balance(facts):
    rows = [tuple(r) for r in analytics.trade_balance(facts).collect()]
    assert rows == [("Chinaria", Decimal("20.00"), Decimal("17.50"), Decimal("2.50"))]


def test_quality_rule_fails_lazily(spark):
    bad = golden_records(spark, [(1, "IND", GDP, 1999, 1.0)])
    with pytest.raises(Exception, match="year before the minimum"):
        clean.clean_observations(bad).collect()
    counts = clean.quality_counts(clean.pre_check_rows(bad)).first()
    assert counts.early_year == 1 and not counts.passed


def test_drop_missing_lets_a_first_null_hide_later_values(spark):
    recs = golden_records(spark, [(1, "CHN", GDP, 2023, None), (2, "CHN", GDP, 2023, 5.0)])
    assert clean.drop_missing(recs).count() == 0
    assert clean.dedup_first(recs).first().value == 5.0


def test_trade_balance_lists_the_largest_surplus_first(spark):
    rows = [(c, f"name of {c}", i, y, Decimal(v)) for c, i, y, v in [
        ("AAA", EXP, 2023, "20.00"), ("AAA", IMP, 2023, "25.00"), ("BBB", EXP, 2023, "40.00"), ("BBB", IMP, 2023, "30.50"),
        ("CCC", EXP, 2023, "12.00"), ("CCC", IMP, 2023, "11.00"), ("BBB", EXP, 2022, "90.00"), ("BBB", IMP, 2022, "10.00")]]
    stored = spark.createDataFrame(rows, "country_code string, country_name string, indicator_code string, year int, value decimal(20,2)")
    got = [(r["country_name"], r["trade_balance"]) for r in analytics.trade_balance(stored).collect()]
    assert got == [("name of BBB", Decimal("9.50")), ("name of CCC", Decimal("1.00")), ("name of AAA", Decimal("-5.00"))]
    history = {(r["country_code"], r["year"]): r["trade_balance"] for r in analytics.trade_balance_history(stored).collect()}
    assert history[("BBB", 2022)] == Decimal("80.00") and len(history) == 4
