"""Storage casts and the storage rules a batch must pass before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel import config
from yearpanel.functions import to_stored_decimal


class ConstraintCheckFailed(RuntimeError):
    """Raised when a staged table breaks a storage rule."""


def storage_cast(clean: DataFrame) -> DataFrame:
    """Cleaned doubles as stored decimals (half away from zero); null period stays null."""
    return clean.select("country_code", "indicator_code", "year", to_stored_decimal("value").alias("value"),
                        "decade", "period")


NOT_NULL = ("country_code", "country_name", "indicator_code", "indicator_name", "year")


def constraint_check(rows: DataFrame, key=config.FACT_KEY, not_null=NOT_NULL,
                     lengths: dict[str, int] | None = None, value_col: str | None = "value",
                     value_limit: float = config.VALUE_LIMIT) -> DataFrame:
    """One row per storage rule with its violation count and ``passed``.

    All rules are counted in a single aggregation pass; only the duplicate-key
    rule needs a distinct count over the key.
    """
    lengths = config.MAX_LENGTHS if lengths is None else lengths
    aggs, names = [], []
    for c in not_null:
        names.append(f"null_{c}")
        aggs.append(F.count_if(F.col(c).isNull()))
    for c, n in lengths.items():
        if c in rows.columns:
            names.append(f"long_{c}")
            aggs.append(F.count_if(F.char_length(c) > n))
    if value_col:
        v = F.col(value_col).cast("double")
        names.append("value_out_of_range")
        aggs.append(F.count_if(v.isNotNull() & (F.isnan(v) | ~(F.abs(v) < value_limit))))
    names.append("duplicate_key")
    aggs.append(F.count("*") - F.count_distinct(F.struct(*key)))
    one = rows.agg(*[a.cast("long").alias(n) for a, n in zip(aggs, names)])
    long = one.unpivot([], names, "rule", "violations")
    return long.withColumn("passed", F.col("violations") == 0)


def assert_constraints(report: DataFrame, what: str = "batch") -> None:
    """Raise ``ConstraintCheckFailed`` listing every failed rule."""
    bad = [(r["rule"], r["violations"]) for r in report.where(~F.col("passed")).collect()]
    if bad:
        raise ConstraintCheckFailed(f"{what} breaks storage rules: {bad}")
