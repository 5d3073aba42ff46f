"""Read the panel's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearpanel import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def api_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_responses")


def stored_indicators(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stored_indicators")


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every row and column of the stored fact table, types as declared."""
    return stored_indicators(spark, base)
