"""Cross-economy reports over cleaned observations and their latest values.

Groups here are (indicator, year), (continent, year) or (income group,
indicator): each holds at most one row per economy, and the economies table is
fixed in size, so exact medians and ranks stay small per group. The economies
dimension (about 250 rows, never growing) is broadcast after a row-count check;
other joins are left to Spark, whose adaptive execution broadcasts a side only
once its materialised size is known to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel import config
from yearpanel.functions import broadcast_if_small, correlation

K = list(config.SERIES_KEY)


def continent_decade_averages(clean: DataFrame) -> DataFrame:
    """Mean value per continent, indicator and decade; unmapped economies left out."""
    return (clean.where(F.col("continent").isNotNull())
            .groupBy("continent", "indicator_code", "decade")
            .agg(F.avg("value").alias("avg_value"), F.count_distinct("country_code").alias("economies"),
                 F.count("*").alias("observations")))


def _members(latest: DataFrame, economies: DataFrame) -> DataFrame:
    # the economies dimension has a fixed size; it is broadcast after a row-count check
    dims = economies.select(F.col("economy_code").alias("country_code"), "region_name", "income_group",
                            "is_aggregate")
    return latest.join(broadcast_if_small(dims), "country_code", "inner").where(~F.col("is_aggregate"))


def region_latest_averages(latest: DataFrame, economies: DataFrame) -> DataFrame:
    """Average of each series' latest value over the member economies of a region."""
    rows = _members(latest, economies).where(F.col("region_name").isNotNull())
    return rows.groupBy("region_name", "indicator_code").agg(
        F.avg("value").alias("avg_latest"), F.count("*").alias("economies"),
        F.max("year").alias("newest_year"), F.min("year").alias("oldest_year"))


def income_group_medians(latest: DataFrame, economies: DataFrame) -> DataFrame:
    """Exact median of each indicator's latest value per income group."""
    rows = _members(latest, economies).where(F.col("income_group").isNotNull())
    return rows.groupBy("income_group", "indicator_code").agg(
        F.count("*").alias("economies"), F.median("value").alias("median_latest"))


def _wide() -> list:
    ic, v = F.col("indicator_code"), F.col("value")
    return [F.max(F.when(ic == code, v)).alias(name) for code, name in config.DEFAULT_INDICATORS]


def indicator_wide_matrix(clean: DataFrame) -> DataFrame:
    """One row per economy and year with the eight default indicators as columns."""
    codes = [c for c, _ in config.DEFAULT_INDICATORS]
    rows = clean.where(F.col("indicator_code").isin(*codes))
    return rows.groupBy("country_code", "year").agg(*_wide())


def latest_snapshot_wide(latest: DataFrame) -> DataFrame:
    """One row per economy with the latest value of each default indicator."""
    codes = [c for c, _ in config.DEFAULT_INDICATORS]
    rows = latest.where(F.col("indicator_code").isin(*codes))
    return rows.groupBy("country_code").agg(F.max("year").alias("newest_year"), *_wide())


def gdp_share_by_continent(latest: DataFrame) -> DataFrame:
    """Each economy's share of its continent's total latest GDP, with its rank."""
    rows = latest.where((F.col("indicator_code") == config.GDP) & F.col("continent").isNotNull())
    w_all = Window.partitionBy("continent")
    w_rank = Window.partitionBy("continent").orderBy(F.col("value").desc())
    return rows.select(
        "continent", "country_code", "year", "value",
        (F.lit(100.0) * F.col("value") / F.sum("value").over(w_all)).alias("share_pct"),
        F.rank().over(w_rank).cast("int").alias("rank"),
    )


def population_weighted_growth(clean: DataFrame) -> DataFrame:
    """GDP growth per continent and year weighted by population."""
    ic, v = F.col("indicator_code"), F.col("value")
    pairs = (clean.where(F.col("continent").isNotNull() & ic.isin(config.GDP_GROWTH, config.POPULATION))
             .groupBy("continent", "country_code", "year")
             .agg(F.max(F.when(ic == config.GDP_GROWTH, v)).alias("g"),
                  F.max(F.when(ic == config.POPULATION, v)).alias("p"))
             .where(F.col("g").isNotNull() & (F.col("p") > 0)))
    return pairs.groupBy("continent", "year").agg(
        (F.sum(F.col("g") * F.col("p")) / F.sum("p")).alias("weighted_growth"),
        F.count("*").alias("economies"))


def growth_rank_by_year(clean: DataFrame) -> DataFrame:
    """Economies ranked by GDP growth within each year (ties share a rank)."""
    rows = clean.where(F.col("indicator_code") == config.GDP_GROWTH)
    w = Window.partitionBy("year").orderBy(F.col("value").desc())
    return rows.select("year", "country_code", "value", F.rank().over(w).cast("int").alias("rank"),
                       F.count("*").over(Window.partitionBy("year")).alias("economies"))


def per_capita_consistency(clean: DataFrame) -> DataFrame:
    """Reported GDP per person against GDP divided by population."""
    ic, v = F.col("indicator_code"), F.col("value")
    codes = (config.GDP, config.POPULATION, config.GDP_PER_CAPITA)
    wide = (clean.where(ic.isin(*codes)).groupBy("country_code", "year")
            .agg(F.max(F.when(ic == config.GDP, v)).alias("gdp"),
                 F.max(F.when(ic == config.POPULATION, v)).alias("pop"),
                 F.max(F.when(ic == config.GDP_PER_CAPITA, v)).alias("reported")))
    wide = wide.where(F.col("gdp").isNotNull() & (F.col("pop") > 0) & F.col("reported").isNotNull())
    implied = F.col("gdp") / F.col("pop")
    return wide.select("country_code", "year", "reported", implied.alias("implied"),
                       F.when(implied == 0, F.lit(None).cast("double"))
                       .otherwise(F.col("reported") / implied).alias("ratio"))


def value_outliers(clean: DataFrame, threshold: float = 5.0, min_rows: int = 5) -> DataFrame:
    """Observations far from the cross-country median of their indicator and year.

    Median and median absolute deviation are exact window aggregates over the
    (indicator, year) group, which holds one row per economy.
    """
    w = Window.partitionBy("indicator_code", "year")
    rows = clean.select(*K, "year", "value").withColumn("median", F.median("value").over(w)) \
        .withColumn("_n", F.count("*").over(w)).where(F.col("_n") >= min_rows)
    rows = rows.withColumn("_dev", F.abs(F.col("value") - F.col("median"))).withColumn("mad", F.median("_dev").over(w))
    rows = rows.where(F.col("mad") > 0).withColumn("score", F.col("_dev") / F.col("mad"))
    return rows.where(F.col("score") > threshold).select(*K, "year", "value", "median", "mad", "score")


def yoy_extremes(yoy: DataFrame, k: int = 5) -> DataFrame:
    """Per indicator, the k largest year-over-year moves in either direction.

    The per-indicator group limit runs before the shuffle, so each map task
    sends at most k rows per indicator however large an indicator is.
    """
    w = Window.partitionBy("indicator_code").orderBy(F.abs(F.col("yoy_change")).desc(),
                                                     F.col("country_code").asc(), F.col("year").asc())
    ranked = yoy.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("indicator_code", F.col("rank").cast("int"), "country_code", "year", "value", "yoy_change")


def indicator_catalog_coverage(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogued indicator: economies, observations and year span in the data."""
    stats = clean.groupBy("indicator_code").agg(
        F.count_distinct("country_code").alias("economies"), F.count("*").alias("observations"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    out = catalog.select("indicator_code", "indicator_name").join(stats, "indicator_code", "left")
    return out.select("indicator_code", "indicator_name",
                      F.coalesce("economies", F.lit(0)).alias("economies"),
                      F.coalesce("observations", F.lit(0)).alias("observations"), "first_year", "last_year")


def series_volatility(yoy: DataFrame, as_of_year: int | None = None, n: int = 10) -> DataFrame:
    """Spread of each series' year-over-year changes over the trailing years.

    Population standard deviation and mean of the changes from ``as_of_year -
    n`` onward (default: the current year); series with fewer than two
    changes in the window are left out.
    """
    start = (F.lit(as_of_year) if as_of_year is not None else F.year(F.current_date())) - n
    rows = yoy.where(F.col("year") >= start)
    out = rows.groupBy(*K).agg(F.count("*").alias("changes"), F.avg("yoy_change").alias("mean_change"),
                               F.stddev_pop("yoy_change").alias("volatility"))
    return out.where(F.col("changes") >= 2)


def growth_cagr(clean: DataFrame) -> DataFrame:
    """Compound annual growth rate of each series between its first and last year.

    ``(last / first) ** (1 / (last_year - first_year)) - 1`` in percent, for
    series spanning at least one year with positive first and last values.
    """
    out = clean.groupBy(*K).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("first_value"), F.max_by("value", "year").alias("last_value"))
    out = out.where((F.col("last_year") > F.col("first_year")) & (F.col("first_value") > 0)
                    & (F.col("last_value") > 0))
    years = (F.col("last_year") - F.col("first_year")).cast("double")
    rate = (F.pow(F.col("last_value") / F.col("first_value"), F.lit(1.0) / years) - 1) * 100
    return out.withColumn("cagr_pct", rate)


def indicator_correlation(clean: DataFrame, a: str = config.GDP_GROWTH, b: str = "FP.CPI.TOTL.ZG",
                          min_years: int = 3) -> DataFrame:
    """Pearson correlation over years of two indicators within each economy.

    Years are paired by economy; economies with fewer than ``min_years``
    paired years, or a constant indicator, get no correlation row.
    """
    ic, v = F.col("indicator_code"), F.col("value")
    pairs = (clean.where(ic.isin(a, b)).groupBy("country_code", "year")
             .agg(F.max(F.when(ic == a, v)).alias("a"), F.max(F.when(ic == b, v)).alias("b"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    out = pairs.groupBy("country_code").agg(F.count("*").alias("years"), correlation("a", "b").alias("correlation"),
                                            F.stddev_pop("a").alias("_sa"), F.stddev_pop("b").alias("_sb"))
    return (out.where((F.col("years") >= min_years) & (F.col("_sa") > 0) & (F.col("_sb") > 0))
            .select("country_code", "years", "correlation"))


def catalog_freshness(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Indicators revised at the source after their newest landed fetch.

    Compares the catalogue's ``last_updated`` with the newest ``fetched_at`` of
    any page asking for the indicator; indicators never fetched are listed
    with a null newest fetch.
    """
    fetched = responses.groupBy("indicator_code").agg(F.max("fetched_at").alias("newest_fetch"))
    out = catalog.select("indicator_code", "last_updated").join(fetched, "indicator_code", "left")
    return out.where(F.col("newest_fetch").isNull() | (F.col("last_updated") > F.col("newest_fetch")))
