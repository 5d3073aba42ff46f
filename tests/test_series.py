"""Series jobs without a stated answer: checked against brute force or held-out data."""

import random

import pytest

from tests.fixtures import golden_records
from yearpanel.operators import clean, series


def _panel(spark, rows):
    recs = golden_records(spark, [(i + 1, c, ind, y, v) for i, (c, ind, y, v) in enumerate(rows)])
    return clean.clean_observations(recs)


def test_gap_interpolation_brute_force(spark):
    rows = [("AAA", "X.Y", 2010, 1.0), ("AAA", "X.Y", 2013, 4.0), ("AAA", "X.Y", 2014, 10.0),
            ("BBB", "X.Y", 2010, 5.0), ("BBB", "X.Y", 2011, 6.0)]
    got = {(r.country_code, r.year): r.value for r in series.gap_interpolation(_panel(spark, rows)).collect()}
    assert got == {("AAA", 2011): 2.0, ("AAA", 2012): 3.0}


def test_trend_fit_matches_numpy(spark):
    np = pytest.importorskip("numpy")
    years = [2010, 2011, 2013, 2016]
    vals = [3.0, 5.5, 8.25, 15.0]
    rows = [("AAA", "X.Y", y, v) for y, v in zip(years, vals)] + [("BBB", "X.Y", 2010, 2.0), ("BBB", "X.Y", 2011, 2.0),
                                                                    ("BBB", "X.Y", 2012, 2.0)]
    out = {r.country_code: r for r in series.series_trend_fit(_panel(spark, rows)).collect()}
    slope, a = np.polyfit(years, vals, 1)
    pred = np.polyval([slope, a], years)
    r2 = 1 - ((np.array(vals) - pred) ** 2).sum() / ((np.array(vals) - np.mean(vals)) ** 2).sum()
    assert out["AAA"].slope == pytest.approx(slope)
    assert out["AAA"].level_2010 == pytest.approx(a + slope * 2010)
    assert out["AAA"].r2 == pytest.approx(r2)
    assert out["BBB"].r2 is None and out["BBB"].slope == pytest.approx(0.0)


def test_forecast_beats_naive_on_held_out_trending_series(spark):
    rnd = random.Random(7)  # made-up trending series with noise
    rows = []
    for e in range(30):
        level, step = rnd.uniform(50, 150), rnd.uniform(1, 5)
        for y in range(2005, 2021):
            rows.append((f"E{e:02d}", "X.Y", y, round(level + step * (y - 2005) + rnd.gauss(0, 0.5), 2)))
    out = series.forecast_backtest(_panel(spark, rows)).first()
    assert out.series == 30
    assert out.mae_model < out.mae_naive
    assert out.model_better_share > 0.7
