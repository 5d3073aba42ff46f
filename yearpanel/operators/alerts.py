"""Alerts on runs that fail, lack values or miss series far more than the runs before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.operators import pages

MEASURES = ("failed_pages", "null_values", "missing_series")


def run_shares(responses: DataFrame) -> DataFrame:
    """Per run: when it started and its three measures, each a share from 0 to 1, or null where it is a share of nothing.

    Every page is parsed once. It sends on its counts and, for each indicator that it asks for or has a
    value of, one row; so a run's series are counted without its records leaving the scan.
    """
    code = lambda record: F.variant_get(record, "$.indicator.id", "string")
    has_value = lambda record: F.variant_get(record, "$.value", "double").isNotNull()
    valued = F.filter("items", has_value)
    page = pages.parsed_pages(responses).select(
        "response_id", "run_id", "country_code", "indicator_code", "fetched_at", pages.is_failed().cast("long").alias("failed"),
        F.coalesce(F.size("items"), F.lit(0)).alias("records"), F.coalesce(F.size(valued), F.lit(0)).alias("values"),
        F.coalesce(F.array_distinct(F.transform(valued, code)), F.array().cast("array<string>")).alias("given")).distinct()
    asked = F.array(F.struct(F.col("indicator_code").alias("code"), F.lit(True).alias("asked")))
    given = F.transform("given", lambda c: F.struct(c.alias("code"), F.lit(False).alias("asked")))
    # the first row of a page, the one for what it asks, carries its counts
    rows = page.select("run_id", "country_code", "fetched_at", "failed", "records", "values", F.explode(F.concat(asked, given)).alias("series"))
    once = lambda count: F.sum(F.when(F.col("series.asked"), count).otherwise(0))
    series = rows.groupBy("run_id", "country_code", "series.code").agg(
        F.min("fetched_at").alias("started_at"), once(F.lit(1)).alias("pages"), once(F.col("failed")).alias("failed"),
        once(F.col("records")).alias("records"), once(F.col("values")).alias("values"),
        F.bool_or("series.asked").alias("asked"), F.bool_or(~F.col("series.asked")).alias("given"))
    share = lambda part, whole: F.when(whole > 0, part / whole)
    return series.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        share(F.sum("failed"), F.sum("pages")).alias("failed_pages"),
        share(F.sum("records") - F.sum("values"), F.sum("records")).alias("null_values"),
        share(F.count_if(F.col("asked") & ~F.col("given")), F.count_if("asked")).alias("missing_series"))


def quality_alerts(responses: DataFrame, deviations: float = 3.0, min_runs: int = 5) -> DataFrame:
    """Compare each measure of every run with the same measure of all runs that started earlier.

    A run is alerted when a measure lies more than ``deviations`` standard deviations above its mean so
    far. With fewer than ``min_runs`` earlier values there is nothing to expect, and no alert. What
    follows a run never changes its rows. The windows hold one row per run, however large the runs are.
    """
    before = Window.partitionBy("measure").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    known = F.count("value").over(before) >= min_runs
    mean, spread = F.avg("value").over(before), F.stddev_pop("value").over(before)
    measured = run_shares(responses).unpivot(["run_id", "started_at"], list(MEASURES), "measure", "value")
    return measured.select(
        "run_id", "measure", "value", F.when(known, mean).alias("expected"), F.when(known, mean + deviations * spread).alias("upper_limit"),
    ).withColumn("alert", F.coalesce(F.col("value") > F.col("upper_limit") + 1e-9, F.lit(False)))
