"""Per-series derivations over cleaned observations.

A series is all rows of one (country_code, indicator_code). After cleaning it
holds at most one row per year, so windows partitioned by the series key stay
small no matter how large the panel grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel import config
from yearpanel.operators.clean import CLEAN_COLUMNS

K = list(config.SERIES_KEY)


def latest_values(clean: DataFrame) -> DataFrame:
    """Per series, the last non-null value of every column in year order.

    Each column is ``max_by(col, year)`` over the rows where it is not null, so
    ``year`` is the series' newest year and a null period or continent of the
    newest row falls back to an older one.
    """
    others = [c for c in CLEAN_COLUMNS if c not in K]
    aggs = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("year"))).alias(c) for c in others]
    return clean.groupBy(*K).agg(*aggs).select(*K[:1], "country_name", K[1], *[c for c in others if c != "country_name"])


def yoy_change(clean: DataFrame) -> DataFrame:
    """Percent change against the previous present year of the series.

    Gaps are spanned; rows without a previous row or with a zero previous value
    are dropped; a negative base keeps the formula's sign.
    """
    w = Window.partitionBy(*K).orderBy("year")
    prev = F.lag("value").over(w)
    out = clean.withColumn("_prev", prev).where(F.col("_prev").isNotNull() & (F.col("_prev") != 0))
    return out.withColumn("yoy_change", (F.try_divide(F.col("value"), F.col("_prev")) - 1) * 100).drop("_prev")


def decade_averages(clean: DataFrame) -> DataFrame:
    """Mean of each series per decade, not rounded again."""
    return clean.groupBy(*K, "decade").agg(F.avg("value").alias("value"))


def period_averages(clean: DataFrame) -> DataFrame:
    """Mean of each series per period label, with the number of years averaged."""
    return (clean.where(F.col("period").isNotNull())
            .groupBy(*K, "period").agg(F.avg("value").alias("avg_value"), F.count("*").alias("years")))


def series_coverage(clean: DataFrame) -> DataFrame:
    """First and last year, years present and years missing in between."""
    out = clean.groupBy(*K).agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                                F.count("*").alias("years_present"))
    return out.withColumn(
        "years_missing", (F.col("last_year") - F.col("first_year") + 1 - F.col("years_present")).cast("long"))


def gap_interpolation(clean: DataFrame) -> DataFrame:
    """Straight-line values for the years missing inside each series.

    Each present year looks ahead to the next present year; the years strictly
    between them are generated with ``sequence`` and interpolated.
    """
    w = Window.partitionBy(*K).orderBy("year")
    pairs = (clean.select(*K, "year", "value")
             .withColumn("y1", F.lead("year").over(w)).withColumn("v1", F.lead("value").over(w))
             .where(F.col("y1") - F.col("year") > 1))
    filled = pairs.select(*K, F.col("year").alias("y0"), F.col("value").alias("v0"), "y1", "v1",
                          F.explode(F.sequence(F.col("year") + 1, F.col("y1") - 1)).alias("year"))
    value = F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col("year") - F.col("y0")) / (F.col("y1") - F.col("y0"))
    return filled.select(*K, F.col("year").cast("int").alias("year"), value.alias("value"))


def series_trend_fit(clean: DataFrame) -> DataFrame:
    """Least-squares line ``value = a + slope * year`` of every series.

    Uses Spark's regression aggregates, which keep centred moments, so large
    values and years near 2000 do not cancel. Series need three rows and two
    distinct years; r2 is null when all values are equal.
    """
    y, x = F.col("value"), F.col("year").cast("double")
    out = clean.groupBy(*K).agg(
        F.count("*").alias("n"), F.count_distinct("year").alias("_years"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("_a"),
        F.var_pop(y).alias("_vy"), F.regr_r2(y, x).alias("_r2"),
    )
    return (out.where((F.col("n") >= 3) & (F.col("_years") >= 2))
            .select(*K, "n", "slope", (F.col("_a") + F.col("slope") * 2010).alias("level_2010"),
                    F.when(F.col("_vy") == 0, F.lit(None).cast("double")).otherwise(F.col("_r2")).alias("r2")))


def rebased_index(clean: DataFrame, base_year: int = 2015) -> DataFrame:
    """Each series as an index equal to 100 in the base year.

    The base value comes from a window over the series, so no join is needed;
    series without a base-year row or with a zero base are left out.
    """
    w = Window.partitionBy(*K)
    base = F.max(F.when(F.col("year") == base_year, F.col("value"))).over(w)
    out = clean.select(*K, "year", "value").withColumn("_base", base)
    out = out.where(F.col("_base").isNotNull() & (F.col("_base") != 0))
    return out.select(*K, "year", (F.lit(100.0) * F.col("value") / F.col("_base")).alias("index_value"))


def growth_forecast(clean: DataFrame, min_years: int = 2) -> DataFrame:
    """Next year's value of every series: last value plus the fitted yearly trend.

    The trend is the least-squares slope over the series' whole history (a
    random walk with drift whose drift is learnt robustly from all years, not
    only the end points). Series with fewer than ``min_years`` rows forecast
    their last value.
    """
    y, x = F.col("value"), F.col("year").cast("double")
    out = clean.groupBy(*K).agg(
        F.count("*").alias("n"), F.max("year").alias("last_year"),
        F.max_by("value", "year").alias("last_value"), F.regr_slope(y, x).alias("slope"),
    )
    slope = F.when(F.col("n") >= min_years, F.coalesce(F.col("slope"), F.lit(0.0))).otherwise(F.lit(0.0))
    return out.select(*K, "n", "last_year", "last_value", slope.alias("slope"),
                      (F.col("last_year") + 1).alias("forecast_year"),
                      (F.col("last_value") + slope).alias("forecast"))


def forecast_backtest(clean: DataFrame, min_years: int = 3) -> DataFrame:
    """Held-out accuracy of ``growth_forecast`` per indicator.

    Each series' newest year is held out; the model is fitted on the years
    before it and its forecast for the held-out year is compared with the
    actual value and with the naive forecast (the last training value).
    """
    w = Window.partitionBy(*K)
    rows = clean.select(*K, "year", "value").withColumn("_last", F.max("year").over(w)) \
        .withColumn("_n", F.count("*").over(w)).where(F.col("_n") >= min_years)
    train = rows.where(F.col("year") < F.col("_last")).drop("_last", "_n")
    test = rows.where(F.col("year") == F.col("_last")).select(*K, F.col("year").alias("actual_year"),
                                                               F.col("value").alias("actual"))
    fit = growth_forecast(train).join(test, K)
    model = F.col("last_value") + F.col("slope") * (F.col("actual_year") - F.col("last_year"))
    err_m, err_n = F.abs(model - F.col("actual")), F.abs(F.col("last_value") - F.col("actual"))
    return fit.groupBy("indicator_code").agg(
        F.count("*").alias("series"), F.avg(err_m).alias("mae_model"), F.avg(err_n).alias("mae_naive"),
        F.avg((err_m < err_n).cast("double")).alias("model_better_share"))
