"""Scalar column expressions: bins, lookups, rounding and storage casts.

Each returns a ``Column`` built from ``pyspark.sql.functions`` so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearpanel import config


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decade_of(year: str | Column) -> Column:
    """Floor a year to its decade: 2010 and 2019 give 2010; null stays null."""
    y = _c(year)
    return (F.floor(y / 10) * 10).cast("int")


def period_of(year: str | Column, edges: Sequence[int] = config.PERIOD_EDGES,
              labels: Sequence[str] = config.PERIOD_LABELS) -> Column:
    """Right-closed period label; the first bin is closed on both sides.

    Years outside all bins, and null years, get null.
    """
    y = _c(year)
    expr = F.when(y.between(edges[0], edges[1]), F.lit(labels[0]))
    for lo, hi, label in zip(edges[1:-1], edges[2:], labels[1:]):
        expr = expr.when((y > lo) & (y <= hi), F.lit(label))
    return expr


def continent_of(code: str | Column, continents: Mapping[str, str] = config.CONTINENTS) -> Column:
    """Continent of an exact three-letter code from a fixed map, else null.

    The map is a literal of a handful of entries, so it is evaluated inline
    rather than joined.
    """
    pairs = []
    for k, v in continents.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[_c(code)]


def round_half_even_2(value: str | Column) -> Column:
    """Round a double to two places, ties to even on the scaled double.

    ``rint(v * 100) / 100``: 1.015 gives 1.01 and 0.125 gives 0.12 because the
    scaled doubles are 101.49999... and 12.5.
    """
    return F.rint(_c(value) * 100) / 100


def _finite(v: Column) -> Column:
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def to_stored_decimal(value: str | Column, precision: int = 20, scale: int = 2, what: str = "value") -> Column:
    """Cast a double to its stored decimal, rounding half away from zero.

    A NaN or infinite value fails the job instead of silently becoming null; a
    value too large for the decimal fails through the ANSI cast.
    """
    v = _c(value)
    bad = v.isNotNull() & ~_finite(v)
    return F.when(bad, F.raise_error(F.lit(f"{what} is not finite and cannot be stored"))) \
        .otherwise(v).cast(f"decimal({precision},{scale})")


def to_stored_long(value: str | Column) -> Column:
    """Round a number half away from zero to a whole number stored as bigint."""
    return F.round(_c(value), 0).cast("long")


def correlation(a: str, b: str) -> Column:
    """Pearson correlation as an aggregate; null if a side is constant, where ``corr`` fails under ANSI rules."""
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Meant for dimension tables (a cheap count); beyond the bound the join is
    left to Spark's own size-based choice.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
