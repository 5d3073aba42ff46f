"""Analytical queries over the stored fact table.

Filters on indicator, country and year sit directly above the scan so Catalyst
pushes them into the Parquet reader. Per-indicator maxima are computed with a
grouped aggregate (partial aggregation, one row per indicator) and joined back,
never with a window partitioned by indicator alone, which would put every row
of an indicator into one task.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel import config
from yearpanel.functions import to_stored_long

K = list(config.SERIES_KEY)


def _as_of(as_of_year: int | None):
    return F.lit(as_of_year) if as_of_year is not None else F.year(F.current_date())


def series_filter(stored: DataFrame, indicator: str = config.GDP,
                  countries: Sequence[str] = ("IND", "CHN")) -> DataFrame:
    """Stored rows of one indicator for a list of economies (exact matches)."""
    return stored.where((F.col("indicator_code") == indicator) & F.col("country_code").isin(*countries))


def trailing_years(stored: DataFrame, as_of_year: int | None = None, n: int = 10) -> DataFrame:
    """Stored rows from ``as_of_year - n`` onward, with no upper bound."""
    return stored.where(F.col("year") >= _as_of(as_of_year) - n)


def indicator_pair_join(stored: DataFrame, a: str = config.EXPORTS, b: str = config.IMPORTS) -> DataFrame:
    """Two indicators of the same economy and year side by side (inner join)."""
    left = stored.where(F.col("indicator_code") == a).select(
        "country_code", "year", "country_name", F.col("value").alias("a_value"))
    right = stored.where(F.col("indicator_code") == b).select(
        "country_code", "year", F.col("value").alias("b_value"))
    return left.join(right, ["country_code", "year"], "inner")


def latest_year_subquery(stored: DataFrame) -> DataFrame:
    """Stored rows of the table-wide newest year (an uncorrelated scalar subquery)."""
    return stored.where(F.col("year") == stored.select(F.max("year")).scalar())


def distinct_indicators(stored: DataFrame) -> DataFrame:
    """Number of distinct indicators stored per economy."""
    return stored.groupBy("country_code").agg(F.count_distinct("indicator_code").alias("indicator_count"))


def conditional_agg(stored: DataFrame) -> DataFrame:
    """Per economy: highest GDP, highest population and mean growth over all years."""
    ic, v = F.col("indicator_code"), F.col("value")
    return stored.groupBy("country_code").agg(
        F.max(F.when(ic == config.GDP, v)).alias("max_gdp"),
        F.max(F.when(ic == config.POPULATION, v)).alias("max_population"),
        F.avg(F.when(ic == config.GDP_GROWTH, v)).alias("avg_growth"),
    )


def group_avg(stored: DataFrame, indicator: str = config.GDP_GROWTH) -> DataFrame:
    """Mean stored value of one indicator per country name, exactly as stored."""
    return (stored.where(F.col("indicator_code") == indicator)
            .groupBy("country_name").agg(F.avg("value").alias("avg_value"), F.count("*").alias("row_count")))


def latest_row(stored: DataFrame) -> DataFrame:
    """The whole newest stored row of each series."""
    w = Window.partitionBy(*K).orderBy(F.col("year").desc())
    return stored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def series_sort(stored: DataFrame) -> DataFrame:
    """All stored rows by economy, indicator, then newest year first."""
    return stored.orderBy(F.col("country_code").asc(), F.col("indicator_code").asc(), F.col("year").desc())


def indicator_max_year(stored: DataFrame) -> DataFrame:
    """Newest year of each indicator: one row per indicator."""
    return stored.groupBy("indicator_code").agg(F.max("year").alias("_max_year"))


def top_k(stored: DataFrame, k: int = 3) -> DataFrame:
    """Per indicator, the k economies with the highest value in its newest year.

    The per-indicator newest year is a small aggregate joined back (adaptive
    execution broadcasts it once its size is measured); the ranking then sees
    one row per economy and indicator, and its group limit runs before the
    shuffle.
    """
    newest = indicator_max_year(stored)
    rows = (stored.where(F.col("value").isNotNull())
            .join(newest, "indicator_code")
            .where(F.col("year") == F.col("_max_year")))
    w = Window.partitionBy("indicator_code").orderBy(F.col("value").desc(), F.col("country_code").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("indicator_code", F.col("rank").cast("int"), "country_code", "year", "value")


def country_summary(stored: DataFrame) -> DataFrame:
    """Per country over the newest row of each series: count, GDP, population, growth.

    ``avg_gdp_growth`` averages the one newest growth row, so it is the latest
    growth. When one code carries several names, the group holding the newest
    year wins, then the lowest name.
    """
    newest = latest_row(stored)
    ic, v = F.col("indicator_code"), F.col("value")
    groups = newest.groupBy("country_code", "country_name").agg(
        # newest rows are unique per (code, indicator), so a plain count is the distinct count
        F.count("indicator_code").cast("int").alias("total_indicators"),
        F.max(F.when(ic == config.GDP, v)).alias("latest_gdp"),
        to_stored_long(F.max(F.when(ic == config.POPULATION, v))).alias("latest_population"),
        F.round(F.avg(F.when(ic == config.GDP_GROWTH, v)), 2).cast("decimal(10,2)").alias("avg_gdp_growth"),
        F.max("year").alias("_newest"),
    )
    w = Window.partitionBy("country_code").orderBy(F.col("_newest").desc(), F.col("country_name").asc())
    return (groups.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("country_code", "country_name", "total_indicators",
                    F.col("latest_gdp").cast("decimal(20,2)").alias("latest_gdp"),
                    "latest_population", "avg_gdp_growth"))


def compare_countries(stored: DataFrame, indicator: str = config.GDP, first: str = "IND",
                      second: str = "CHN") -> DataFrame:
    """One indicator by year for two economies side by side, newest year first."""
    rows = series_filter(stored, indicator, (first, second))
    cc, v = F.col("country_code"), F.col("value")
    return (rows.groupBy("year")
            .agg(F.max(F.when(cc == first, v)).alias("India_GDP"), F.max(F.when(cc == second, v)).alias("China_GDP"))
            .orderBy(F.col("year").desc()))


def top_growth(stored: DataFrame, as_of_year: int | None = None, k: int = 3, n: int = 10) -> DataFrame:
    """The k country names with the highest mean GDP growth over the trailing years."""
    rows = trailing_years(stored.where(F.col("indicator_code") == config.GDP_GROWTH), as_of_year, n)
    means = rows.groupBy("country_name").agg(F.avg("value").alias("avg_gdp_growth"))
    return means.orderBy(F.col("avg_gdp_growth").desc_nulls_last(), F.col("country_name").asc()).limit(k)


def _trade_pairs(stored: DataFrame) -> DataFrame:
    e = stored.where(F.col("indicator_code") == config.EXPORTS).select(
        "country_code", "year", "country_name", F.col("value").alias("exports_pct_gdp"))
    i = stored.where(F.col("indicator_code") == config.IMPORTS).select(
        "country_code", "year", F.col("value").alias("imports_pct_gdp"))
    return e.join(i, ["country_code", "year"], "inner").withColumn(
        "trade_balance", F.col("exports_pct_gdp") - F.col("imports_pct_gdp"))


def trade_balance(stored: DataFrame) -> DataFrame:
    """Exports minus imports in the table's newest year (any indicator), largest first."""
    newest = stored.select(F.max("year")).scalar()
    pairs = _trade_pairs(stored.where(F.col("year") == newest))
    return (pairs.select("country_name", "exports_pct_gdp", "imports_pct_gdp", "trade_balance")
            .orderBy(F.col("trade_balance").desc_nulls_last()))


def trade_balance_history(stored: DataFrame) -> DataFrame:
    """Exports minus imports for every stored economy and year having both."""
    return _trade_pairs(stored).select("country_code", "year", "exports_pct_gdp", "imports_pct_gdp",
                                       "trade_balance")


def stale_series(stored: DataFrame) -> DataFrame:
    """Stored series whose newest year lags the table's newest year."""
    newest = stored.select(F.max("year")).scalar()
    per = stored.groupBy(*K).agg(F.max("year").alias("latest_year"))
    return (per.where(F.col("latest_year") < newest)
            .select(*K, "latest_year", (newest - F.col("latest_year")).cast("int").alias("lag_years")))


def current_year() -> int:
    return datetime.date.today().year
