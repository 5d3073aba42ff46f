"""How single economies compare with all others: who belongs in a comparison, who is like whom, and profiles to publish.

Comparisons between economies hold a few hundred rows, as many as the world has economies, however large
the panel behind them is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel import config
from yearpanel.functions import broadcast_if_small
from yearpanel.session import written_copy

MEASURES = tuple(name for _, name in config.DEFAULT_INDICATORS)
#: Measures of size, compared by ratio and not by difference.
SIZES = ("gdp", "gdp_per_capita", "population")


def single_economies(rows: DataFrame, economies: DataFrame) -> DataFrame:
    """The rows whose ``country_code`` is that of a known economy and not of a group of economies."""
    codes = economies.where(~F.col("is_aggregate")).select(F.col("economy_code").alias("country_code"))
    return rows.join(broadcast_if_small(codes), "country_code", "left_semi")


def peer_economies(snapshot: DataFrame, economies: DataFrame, peers: int = 5, min_shared: int = 4) -> DataFrame:
    """For each economy, the ``peers`` others whose latest values are most like its own.

    ``snapshot`` has one row per economy with the measures as columns. Each measure is standardised, sizes as
    logarithms, so that none outweighs another and currencies don't matter. The distance is the root of the mean
    squared difference over the measures that both economies have, at least ``min_shared``.
    """
    world = Window.partitionBy(F.lit(0))

    def standard(name: str):
        value = F.when(F.col(name) > 0, F.ln(name)) if name in SIZES else F.col(name)
        differs = F.min(value).over(world) < F.max(value).over(world)
        return F.when(differs, (value - F.avg(value).over(world)) / F.stddev_pop(value).over(world))

    scores = written_copy(single_economies(snapshot, economies).select("country_code", F.array(*map(standard, MEASURES)).alias("scores")), "scores")
    others = scores.select(F.col("country_code").alias("peer_code"), F.col("scores").alias("peer_scores"))
    squares = F.filter(F.zip_with("scores", "peer_scores", lambda a, b: (a - b) * (a - b)), lambda d: d.isNotNull())
    total = F.aggregate("squares", F.lit(0.0), lambda so_far, d: so_far + d)
    pairs = (scores.join(others, F.col("country_code") != F.col("peer_code")).withColumn("squares", squares)
             .withColumn("shared_measures", F.size("squares")).where(F.col("shared_measures") >= min_shared)
             .withColumn("distance", F.sqrt(total / F.col("shared_measures"))))
    nearest = Window.partitionBy("country_code").orderBy("distance", "peer_code")
    return (pairs.withColumn("peer_rank", F.row_number().over(nearest)).where(F.col("peer_rank") <= peers)
            .select("country_code", "peer_rank", "peer_code", "distance", "shared_measures"))


def economy_profiles(clean: DataFrame, economies: DataFrame) -> DataFrame:
    """One row per economy: its names and groups, and every series with its years, values and rank in the world.

    ``world_rank`` compares the newest value of a series with those of all economies in the same year; equal
    values share a rank. A profile is as long as the catalogue of indicators.
    """
    peers = Window.partitionBy("indicator_code", "year")
    ranked = single_economies(clean, economies).select(
        *config.FACT_KEY, "indicator_name", "value", F.rank().over(peers.orderBy(F.desc("value"))).cast("long").alias("world_rank"),
        F.count("*").over(peers).alias("ranked_economies"))
    point = F.struct("year", "value", "indicator_name", "world_rank", "ranked_economies")
    points, newest = F.col("points"), F.element_at("points", -1)
    series = ranked.groupBy(*config.SERIES_KEY).agg(F.array_sort(F.collect_list(point)).alias("points")).select("country_code", F.struct(
        "indicator_code", newest["indicator_name"].alias("indicator_name"), points["year"].alias("years"), points["value"].alias("year_values"),
        newest["year"].alias("latest_year"), newest["value"].alias("latest_value"), newest["world_rank"].alias("world_rank"),
        newest["ranked_economies"].alias("ranked_economies")).alias("series"))
    profiles = series.groupBy(F.col("country_code").alias("economy_code")).agg(F.array_sort(F.collect_list("series")).alias("indicators"))
    about = economies.select("economy_code", "economy_name", "region_name", "income_group", "capital_name")
    return about.join(profiles, "economy_code").select(*about.columns, "indicators")
