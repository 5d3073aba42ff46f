"""Growth over the years: recessions of each economy, and what moves together with growth or ahead of it inside economies."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel import config
from yearpanel.functions import correlation

#: What GDP growth is explained by, and the indicators behind the names.
GROWTH_DRIVERS = {"inflation": "FP.CPI.TOTL.ZG", "unemployment": "SL.UEM.TOTL.ZS", "exports": config.EXPORTS, "imports": config.IMPORTS}


def recession_spells(clean: DataFrame, indicator: str = config.GDP_GROWTH) -> DataFrame:
    """Unbroken runs of calendar years with negative growth, per economy.

    A missing year ends a spell. ``total_change`` is the percent change of output over the whole
    spell, and ``ongoing`` tells whether the economy's newest year belongs to it.
    """
    economy = Window.partitionBy("country_code")
    rows = clean.where(F.col("indicator_code") == indicator).select("country_code", "year", "value", F.max("year").over(economy).alias("newest"))
    # within a spell, the year and its place among the negative years rise together
    spell = F.col("year") - F.row_number().over(economy.orderBy("year"))
    return (rows.where("value < 0").withColumn("spell", spell).groupBy("country_code", "spell")
            .agg(F.min("year").alias("start_year"), F.max("year").alias("end_year"), F.count("*").cast("int").alias("years"),
                 F.min("value").alias("worst_growth"), (100 * (F.product(1 + F.col("value") / 100) - 1)).alias("total_change"),
                 (F.max("year") == F.max("newest")).alias("ongoing"))
            .drop("spell"))


def leading_indicators(clean: DataFrame, lags: int = 3, min_pairs: int = 5, growth: str = config.GDP_GROWTH) -> DataFrame:
    """How well each indicator tells the growth of one to ``lags`` years later, as a mean correlation over economies.

    Each economy is judged by its own ups and downs, so levels and units don't matter. It counts where it has
    ``min_pairs`` pairs of years and both sides vary. Values travel to the years they may tell of, where they meet
    growth in one window; the panel is read once.
    """
    is_growth = F.col("indicator_code") == growth
    ahead = F.when(is_growth, F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.lit(lags)))
    told = clean.select("country_code", "indicator_code", "year", "value", F.explode(ahead).alias("lag"))
    met = Window.partitionBy("country_code", F.col("year") + F.col("lag"))
    pairs = told.withColumn("growth", F.max(F.when(is_growth, F.col("value"))).over(met)).where(~is_growth & F.col("growth").isNotNull())
    fits = (pairs.groupBy("indicator_code", "lag", "country_code")
            .agg(correlation("value", "growth").alias("r"), F.count("*").alias("pairs"),
                 *[(F.min(c) < F.max(c)).alias(f"{c}_varies") for c in ("value", "growth")])
            .where((F.col("pairs") >= min_pairs) & F.col("value_varies") & F.col("growth_varies")))
    return fits.groupBy("indicator_code", "lag").agg(
        F.count("*").alias("economies"), F.avg("r").alias("mean_correlation"), (F.stddev_samp("r") / F.sqrt(F.count("*"))).alias("std_error"))


def _solved(regressors: list[str]):
    """Turn sums of cross products into coefficients; one row in, one row per regressor out.

    Columns: ``observations``, ``economies``, ``products`` (upper triangle of the demeaned products, target first) and
    ``squares`` (sums of the undemeaned squares, which tell rounding noise from variation).
    """
    import pandas as pd

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np

        k = len(regressors)
        for batch in batches:
            for row in batch.itertuples(index=False):
                coefficients, errors, r2 = [None] * k, [None] * k, None
                sums = np.zeros((k + 1, k + 1))
                if row.observations:
                    sums[np.triu_indices(k + 1)] = row.products
                    sums += np.triu(sums, 1).T
                    varies = np.diag(sums) > 1e-24 * np.asarray(row.squares, dtype=float)
                    if varies.all():
                        scale = np.sqrt(np.diag(sums))
                        related = sums / np.outer(scale, scale)
                        inner, toward = related[1:, 1:], related[1:, 0]
                        if np.linalg.eigvalsh(inner)[0] > 1e-12:
                            inverse = np.linalg.inv(inner)
                            fitted = inverse @ toward
                            left = max(0.0, 1 - fitted @ toward)
                            r2, coefficients = 1 - left, (fitted * scale[0] / scale[1:]).tolist()
                            free = row.observations - row.economies - k
                            if free > 0:
                                errors = (np.sqrt(left / free * np.diag(inverse)) * scale[0] / scale[1:]).tolist()
                yield pd.DataFrame({"regressor": regressors, "coefficient": pd.array(coefficients, "Float64"), "std_error": pd.array(errors, "Float64"),
                                    "observations": row.observations, "economies": row.economies, "r2_within": pd.array([r2] * k, "Float64")})

    return solve


def growth_drivers(clean: DataFrame, target: str = config.GDP_GROWTH, drivers: Mapping[str, str] = GROWTH_DRIVERS) -> DataFrame:
    """How ``drivers`` move with growth inside economies: a fixed-effects regression over the panel.

    Only years that have all indicators count. Each variable is taken as its distance from the
    economy's own mean, so lasting differences between economies have no effect. Spark reduces the
    panel to one row of summed products, and the small system of equations is solved from that row.
    Coefficients are null if the data don't determine them.
    """
    codes = [target, *drivers.values()]
    wide = (clean.where(F.col("indicator_code").isin(codes)).groupBy("country_code", "year")
            .agg(*[F.max(F.when(F.col("indicator_code") == code, F.col("value"))).alias(f"v{i}") for i, code in enumerate(codes)]).dropna())
    economy = Window.partitionBy("country_code")
    places = range(len(codes))
    centred = wide.select("country_code", *[F.col(f"v{i}") for i in places], *[(F.col(f"v{i}") - F.avg(f"v{i}").over(economy)).alias(f"d{i}") for i in places])
    sums = centred.agg(
        F.count("*").alias("observations"), F.count_distinct("country_code").alias("economies"),
        F.array(*[F.sum(F.col(f"d{i}") * F.col(f"d{j}")) for i in places for j in places if i <= j]).alias("products"),
        F.array(*[F.sum(F.col(f"v{i}") * F.col(f"v{i}")) for i in places]).alias("squares"))
    return sums.mapInPandas(_solved(list(drivers)), "regressor string, coefficient double, std_error double, observations bigint, "
                                                    "economies bigint, r2_within double")
