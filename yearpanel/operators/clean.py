"""Cleaning: null skipping, first-arrival deduplication, enrichment, checks.

Arrival order is (fetched_at, response_id, pos): the earliest fetch wins, ties
broken by page id and position. Deduplication is a ``row_number() == 1`` window
over the observation key; Spark plans it with a partial group limit before the
shuffle, so each map task ships at most one row per key and a hot key cannot
flood one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearpanel import config
from yearpanel.functions import continent_of, decade_of, period_of, round_half_even_2

ARRIVAL = ("extracted_at", "response_id", "pos")
CLEAN_COLUMNS = ("country_code", "country_name", "indicator_code", "indicator_name", "year", "value",
                 "extracted_at", "decade", "period", "continent")


class QualityCheckFailed(RuntimeError):
    """Raised when a cleaned batch breaks a load rule."""


def first_arrival(df: DataFrame, key: Sequence[str] = config.FACT_KEY,
                  order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Keep the first row of each key in the given order, columns unchanged."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def skip_null_values(records: DataFrame) -> DataFrame:
    """Drop records whose value is null; zeros and negatives stay."""
    return records.where(F.col("value").isNotNull())


def dedup_first(records: DataFrame) -> DataFrame:
    """One non-null observation per economy, indicator and year: the first to arrive."""
    return first_arrival(skip_null_values(records))


def drop_missing(records: DataFrame) -> DataFrame:
    """First-wins dedup with nulls included, then drop kept null or NaN values.

    A null that arrived first therefore hides later values of its key.
    """
    kept = first_arrival(records)
    return kept.where(F.col("value").isNotNull() & ~F.isnan("value"))


def decade_bucket(dedup: DataFrame) -> DataFrame:
    return dedup.select("country_code", "indicator_code", "year", decade_of("year").alias("decade"))


def period_bin(dedup: DataFrame) -> DataFrame:
    return dedup.select("country_code", "indicator_code", "year", period_of("year").alias("period"))


def round_value(dedup: DataFrame) -> DataFrame:
    return dedup.select("country_code", "indicator_code", "year", round_half_even_2("value").alias("value"))


def continent_lookup(economies: DataFrame) -> DataFrame:
    """Continent of every economy from the fixed map; unmapped codes get null."""
    return economies.select("economy_code", "economy_name", continent_of("economy_code").alias("continent"))


def enrich(dedup: DataFrame) -> DataFrame:
    """Add decade, period and continent; round the value (ties to even)."""
    return dedup.select(
        "country_code", "country_name", "indicator_code", "indicator_name", "year",
        round_half_even_2("value").alias("value"), "extracted_at",
        decade_of("year").alias("decade"), period_of("year").alias("period"),
        continent_of("country_code").alias("continent"),
    )


def pre_check_rows(records: DataFrame) -> DataFrame:
    """The cleaned rows before the load rules are enforced."""
    kept = dedup_first(records).where(~F.isnan("value"))
    return enrich(kept)


def quality_counts(rows: DataFrame, min_year: int = config.MIN_YEAR, extra=()) -> DataFrame:
    """One row counting breaches of the three load rules, and ``passed``.

    ``extra`` aggregates are computed in the same pass.
    """
    out = rows.agg(
        F.count_if(F.col("country_code").isNull()).alias("null_country"),
        F.count_if(F.col("year").isNull()).alias("null_year"),
        F.count_if(F.col("year") < min_year).alias("early_year"),
        *extra,
    )
    return out.withColumn(
        "passed", (F.col("null_country") == 0) & (F.col("null_year") == 0) & (F.col("early_year") == 0))


def assert_quality(rows: DataFrame, min_year: int = config.MIN_YEAR) -> None:
    """Run the checks now and raise ``QualityCheckFailed`` on any breach."""
    r = quality_counts(rows, min_year).first()
    if not r["passed"]:
        raise QualityCheckFailed(
            f"load rules broken: null_country={r['null_country']} null_year={r['null_year']} "
            f"early_year={r['early_year']}")


def enforce_quality(rows: DataFrame, min_year: int = config.MIN_YEAR, applies: Column | None = None) -> DataFrame:
    """Make the plan itself fail on a row that breaks a load rule; ``applies`` tells which rows are judged.

    The rules form a filter that passes good rows and raises an error on others, so the
    check costs no extra pass and holds whatever columns are read later, even for a count.
    """
    cc, y = F.col("country_code"), F.col("year")
    broken = (F.when(cc.isNull(), F.lit("null country code in cleaned batch"))
              .when(y.isNull(), F.lit("null year in cleaned batch"))
              .when(y < min_year, F.concat(F.lit("year before the minimum: "), y.cast("string"))))
    passes = broken.isNull() if applies is None else broken.isNull() | ~applies
    return rows.where(F.when(passes, True).otherwise(F.raise_error(broken).cast("boolean")))


def clean_observations(records: DataFrame, min_year: int = config.MIN_YEAR) -> DataFrame:
    """One clean, enriched, rounded observation per economy, indicator and year.

    Steps in order: skip null values, keep the first arrival per key, drop NaN,
    add decade, period and continent, round to two places, enforce the load
    rules. Names and codes come from the kept record unchanged.
    """
    return enforce_quality(pre_check_rows(records), min_year).select(*CLEAN_COLUMNS)
