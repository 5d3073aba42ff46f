"""Declared schemas of every table the jobs read or write.

Nothing is inferred: sources are read with these schemas and stored tables are
created from them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BooleanType()
DEC20 = T.DecimalType(20, 2)
DEC10 = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ECONOMIES = _struct(
    ("economy_code", S), ("iso2_code", S), ("economy_name", S), ("region_name", S),
    ("income_group", S), ("is_aggregate", B), ("capital_name", S),
)

INDICATOR_CATALOG = _struct(
    ("indicator_code", S), ("indicator_name", S), ("unit", S), ("source_id", I),
    ("topic", S), ("source_note", S), ("last_updated", TS),
)

API_RESPONSES = _struct(
    ("response_id", L), ("run_id", L), ("request_no", I), ("country_code", S),
    ("indicator_code", S), ("start_year", I), ("end_year", I), ("per_page", I),
    ("page", I), ("request_url", S), ("fetched_at", TS), ("landed_at", TS),
    ("http_status", I), ("body", S), ("error", S),
)

STORED_INDICATORS = _struct(
    ("id", L), ("country_code", S), ("country_name", S), ("indicator_code", S),
    ("indicator_name", S), ("year", I), ("value", DEC20), ("decade", I),
    ("period", S), ("continent", S), ("extracted_at", TS), ("loaded_at", TS),
)

STORED_LATEST = _struct(
    ("id", L), ("country_code", S), ("indicator_code", S), ("latest_year", I),
    ("latest_value", DEC20), ("updated_at", TS),
)

STORED_YOY = _struct(
    ("id", L), ("country_code", S), ("indicator_code", S), ("year", I),
    ("value", DEC20), ("yoy_change", DEC10),
)

STORED_SUMMARY = _struct(
    ("id", L), ("country_code", S), ("country_name", S), ("total_indicators", I),
    ("latest_gdp", DEC20), ("latest_population", L), ("avg_gdp_growth", DEC10),
    ("updated_at", TS),
)

# One flattened record of a response page.
RECORDS = _struct(
    ("response_id", L), ("run_id", L), ("request_no", I), ("page", I), ("pos", I),
    ("country_code", S), ("payload_country_id", S), ("country_name", S),
    ("indicator_code", S), ("indicator_name", S), ("year", I), ("value", D),
    ("extracted_at", TS),
)

# A cleaned observation, ready to be cast to storage types.
CLEAN = _struct(
    ("country_code", S), ("country_name", S), ("indicator_code", S), ("indicator_name", S),
    ("year", I), ("value", D), ("extracted_at", TS), ("decade", I), ("period", S),
    ("continent", S),
)

# One economy as published for charts, with its series.
ECONOMY_PROFILES = _struct(
    ("economy_code", S), ("economy_name", S), ("region_name", S), ("income_group", S), ("capital_name", S),
    ("indicators", T.ArrayType(_struct(
        ("indicator_code", S), ("indicator_name", S), ("years", T.ArrayType(I)), ("year_values", T.ArrayType(D)),
        ("latest_year", I), ("latest_value", D), ("world_rank", L), ("ranked_economies", L)))),
)

TABLES: dict[str, T.StructType] = {
    "economies": ECONOMIES,
    "indicator_catalog": INDICATOR_CATALOG,
    "api_responses": API_RESPONSES,
    "archived_responses": API_RESPONSES,
    "stored_indicators": STORED_INDICATORS,
    "stored_latest": STORED_LATEST,
    "stored_yoy": STORED_YOY,
    "stored_summary": STORED_SUMMARY,
}

STORED_TABLES: tuple[str, ...] = ("stored_indicators", "stored_latest", "stored_yoy", "stored_summary")
