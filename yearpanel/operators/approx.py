"""Approximate summaries with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both merge partial
sketches map-side, so no group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.operators.audits import _records_nonnull_distinct


def approx_distinct_indicators(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct indicators per economy (relative sd ``rsd``)."""
    r = records.where(F.col("value").isNotNull())
    return r.groupBy("country_code").agg(F.approx_count_distinct("indicator_code", rsd).alias("est_indicators"))


def approx_growth_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of every indicator's cleaned values; rank error about n / accuracy."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    out = clean.groupBy("indicator_code").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select("indicator_code", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def approx_heavy_economies(records: DataFrame, share: float = 0.05) -> DataFrame:
    """Economies holding at least ``share`` of all fetched records.

    The key domain (economies) is small and fixed, so per-economy counts are a
    partial hash aggregation with one row per economy per task; exact counts
    are cheaper than a sketch here and satisfy any error bound.
    """
    r = _records_nonnull_distinct(records, "country_code")
    counts = r.groupBy("country_code").agg(F.count("*").alias("est_records"))
    # the total is summed over the per-economy counts (one row per economy), not the records
    out = counts.withColumn("_total", F.sum("est_records").over(Window.partitionBy()))
    return (out.where(F.col("est_records") >= F.lit(share) * F.col("_total"))
            .select("country_code", "est_records", (F.col("est_records") / F.col("_total")).alias("est_share")))
