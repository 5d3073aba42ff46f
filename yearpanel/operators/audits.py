"""Run counts, revisions, coverage gaps and drift between stored and fresh tables.

Drift reports are full outer joins on the table key with null-safe
comparisons; both sides are keyed tables, so the join is a plain shuffle join
that adaptive execution can re-plan as a broadcast when one side is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearpanel import config
from yearpanel.functions import broadcast_if_small, to_stored_decimal
from yearpanel.operators import analytics, clean, pages

K = list(config.SERIES_KEY)
FACT_KEY = list(config.FACT_KEY)


class EmptyExtract(RuntimeError):
    """Raised when a landed batch yields no usable observation."""


def _records_nonnull_distinct(records: DataFrame, *cols: str) -> DataFrame:
    """Distinct records by (response_id, pos) on a narrow projection.

    Deduplicating after parsing on a few columns replaces a shuffle of the raw
    page bodies.
    """
    return records.where(F.col("value").isNotNull()).select("response_id", "pos", *cols).dropDuplicates(
        ["response_id", "pos"])


def extract_counts(records: DataFrame) -> DataFrame:
    """rows_extracted and duplicates_removed of records (page copies counted once)."""
    r = _records_nonnull_distinct(records, "country_code", "indicator_code", "year")
    return r.agg(F.count("*").alias("rows_extracted"),
                 (F.count("*") - F.count_distinct(F.struct(*FACT_KEY))).alias("duplicates_removed"))


def run_metrics(landed: DataFrame) -> DataFrame:
    """One row: rows extracted, duplicates removed, rows kept and failed requests.

    ``landed`` has a row for each record and for each page without records. Observations and failed
    requests are keys of one aggregation, so that page bodies are parsed once.
    """
    has_value = F.col("value").isNotNull()
    keyed = landed.select(
        *[F.when(has_value, F.col(c)).alias(c) for c in FACT_KEY], has_value.alias("has_value"), "value",
        F.when(pages.is_failed(), F.struct("run_id", "request_no")).alias("failed_request"),
        F.struct(*clean.ARRIVAL).alias("arrival"))
    groups = keyed.groupBy(*FACT_KEY, "has_value", "failed_request").agg(
        F.count_distinct("arrival").alias("records"), F.min_by("value", "arrival").alias("first_value"))
    kept = F.col("has_value") & ~F.isnan("first_value")
    extracted = F.coalesce(F.sum(F.when(F.col("has_value"), F.col("records"))), F.lit(0))
    return clean.enforce_quality(groups, applies=kept).agg(
        extracted.alias("rows_extracted"), (extracted - F.count_if("has_value")).alias("duplicates_removed"),
        F.count_if(kept).alias("rows_kept"), F.count("failed_request").alias("failed_requests"))


def empty_guard(records: DataFrame) -> DataFrame:
    """One row: records with a non-null value and whether there are any."""
    n = _records_nonnull_distinct(records).agg(F.count("*").alias("rows_extracted"))
    return n.withColumn("has_data", F.col("rows_extracted") > 0)


def require_data(records: DataFrame) -> int:
    """Raise ``EmptyExtract`` when the batch has no usable observation."""
    n = empty_guard(records).first()["rows_extracted"]
    if n == 0:
        raise EmptyExtract("the landed batch has no observation with a value")
    return n


def append_batches(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored history and freshly fetched records in one long table, duplicates kept."""
    cols = ["source", "country_code", "indicator_code", "year", "value", "extracted_at"]
    s = stored.select(F.lit("stored").alias("source"), "country_code", "indicator_code", "year",
                      F.col("value").cast("double").alias("value"), "extracted_at")
    f = fetched.where(F.col("value").isNotNull()).select(F.lit("fetched").alias("source"), *cols[1:])
    return s.unionByName(f)


def _arrival(sign: int = 1) -> Column:
    return F.struct(F.col("extracted_at"), F.col("response_id") * sign, F.col("pos") * sign)


def value_revisions(records: DataFrame) -> DataFrame:
    """Observations whose value changed between fetches, first and newest value."""
    r = records.where(F.col("value").isNotNull())
    out = r.groupBy(*FACT_KEY).agg(
        F.count_distinct("value").alias("distinct_values"),
        F.min_by("value", _arrival()).alias("first_value"),
        # newest fetch wins; among equal fetch times the smallest page id and position
        F.max_by("value", F.struct(F.col("extracted_at"), -F.col("response_id"), -F.col("pos"))).alias("last_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count_distinct("response_id").alias("fetches"),
    )
    return out.where(F.col("distinct_values") >= 2)


def name_drift_report(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Economies whose name differs across fetched records and stored rows."""
    names = (records.select("country_code", "country_name")
             .unionByName(stored.select("country_code", "country_name"))
             .where(F.col("country_name").isNotNull()).distinct())
    out = names.groupBy("country_code").agg(F.sort_array(F.collect_list("country_name")).alias("names"))
    out = out.withColumn("name_count", F.size("names").cast("int")).where(F.col("name_count") >= 2)
    return out.select("country_code", "name_count", "names")


def missing_series_report(responses: DataFrame, clean: DataFrame) -> DataFrame:
    """Requested series with no cleaned observation, with request and failure counts."""
    c = pages.classify_pages(pages.spread_pages(responses)).select("country_code", "indicator_code", "run_id", "request_no",
                                               "response_id", "outcome")
    asked = c.groupBy(*K).agg(
        F.count_distinct("run_id", "request_no").alias("requests"),
        F.count_distinct(F.when(pages.is_failed(), F.col("response_id"))).alias("failed_pages"))
    present = clean.select(*K).distinct()
    return asked.join(present, K, "left_anti")


def unfetched_requests(economies: DataFrame, catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Catalogue pairs (economy, indicator) that no landed response asked for."""
    grid = request_pairs(economies, catalog)
    asked = responses.select("country_code", "indicator_code").distinct()
    return grid.join(asked, K, "left_anti")


def request_pairs(economies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every economy with every catalogued indicator.

    The economies table has a fixed size (about 250 rows), so it is the
    broadcast side and the product grows only linearly with the catalogue.
    """
    e = economies.select(F.col("economy_code").alias("country_code"))
    i = catalog.select("indicator_code")
    return i.crossJoin(broadcast_if_small(e)).select("country_code", "indicator_code")


def positions(df: DataFrame, col: str, name: str) -> DataFrame:
    """Number distinct values of ``col`` 1..n in code point order, without one task.

    Values are range-partitioned and sorted; each partition numbers its own
    rows and a tiny table of per-partition counts gives the offsets.
    """
    vals = df.select(col).distinct().repartitionByRange(col).sortWithinPartitions(col)
    vals = vals.withColumn("_p", F.spark_partition_id())
    vals = vals.withColumn("_i", F.row_number().over(Window.partitionBy("_p").orderBy(col)))
    counts = vals.groupBy("_p").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    # one row per partition of the numbering: bounded by the partition count
    out = vals.join(F.broadcast(offsets.select("_p", "_off")), "_p")
    return out.select(col, (F.col("_off") + F.col("_i")).alias(name))


def request_grid(economies: DataFrame, catalog: DataFrame, start_year: int = config.DEFAULT_START_YEAR,
                 end_year: int = config.DEFAULT_END_YEAR) -> DataFrame:
    """Every economy-indicator pair numbered economy first, with the year range."""
    e = positions(economies, "economy_code", "_e")
    i = positions(catalog, "indicator_code", "_ix")
    n_ind = catalog.select(F.count_distinct("indicator_code").alias("_n"))
    grid = i.crossJoin(broadcast_if_small(e)).crossJoin(F.broadcast(n_ind))
    return grid.select(((F.col("_e") - 1) * F.col("_n") + F.col("_ix")).cast("long").alias("request_no"),
                       F.col("economy_code").alias("country_code"), "indicator_code",
                       F.lit(start_year).cast("int").alias("start_year"),
                       F.lit(end_year).cast("int").alias("end_year"))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def latest_drift(stored: DataFrame, stored_latest: DataFrame) -> DataFrame:
    """Stored latest values that disagree with the newest stored fact of their series."""
    fresh = analytics.latest_row(stored).select(*K, F.col("year").alias("fact_year"),
                                                F.col("value").alias("fact_value"), F.lit(True).alias("_f"))
    old = stored_latest.select(*K, F.col("latest_year").alias("stored_year"),
                               F.col("latest_value").alias("stored_value"), F.lit(True).alias("_s"))
    j = old.join(fresh, K, "full_outer")
    bad = (F.col("_f").isNull() | F.col("_s").isNull()
           | _differs(F.col("stored_year"), F.col("fact_year")) | _differs(F.col("stored_value"), F.col("fact_value")))
    return j.where(bad).select(*K, "stored_year", "stored_value", "fact_year", "fact_value")


def fresh_changes(stored: DataFrame) -> DataFrame:
    """Year-over-year changes recomputed from stored facts, as stored decimals.

    Computed in double arithmetic on the stored values, as the stored changes
    were, then cast half away from zero; a change too large to store is null.
    """
    w = Window.partitionBy(*K).orderBy("year")
    v = F.col("value").cast("double")
    prev = F.lag(v).over(w)
    rows = stored.select(*K, "year", "value", v.alias("v"), prev.alias("prev")).where(
        F.col("prev").isNotNull() & (F.col("prev") != 0) & F.col("v").isNotNull())
    change = (F.try_divide(F.col("v"), F.col("prev")) - 1) * 100
    return rows.select(*K, "year", "value", change.try_cast("decimal(10,2)").alias("fresh_change"))


def storable_changes(stored: DataFrame) -> DataFrame:
    """Rows of the change table as the stored facts define them; fails on a change too large to store."""
    too_large = F.raise_error(F.lit("year-over-year change cannot be stored")).cast("decimal(10,2)")
    return fresh_changes(stored).select(*FACT_KEY, "value", F.coalesce("fresh_change", too_large).alias("yoy_change"))


def yoy_drift(stored: DataFrame, stored_yoy: DataFrame) -> DataFrame:
    """Stored changes that disagree with the facts, are missing, or have no basis."""
    fresh = fresh_changes(stored).withColumn("_f", F.lit(True))
    old = stored_yoy.select(*FACT_KEY, F.col("yoy_change").alias("stored_change"), F.lit(True).alias("_s"))
    j = old.join(fresh, FACT_KEY, "full_outer")
    status = (F.when(F.col("_s").isNull(), "missing").when(F.col("_f").isNull(), "orphan")
              .when(_differs(F.col("stored_change"), F.col("fresh_change")), "differs"))
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *FACT_KEY, "stored_change", "fresh_change", "status")


SUMMARY_MEASURES = ("total_indicators", "latest_gdp", "latest_population", "avg_gdp_growth")


def summary_drift(stored: DataFrame, stored_summary: DataFrame) -> DataFrame:
    """Stored country summaries that no longer match a fresh computation."""
    fresh = analytics.country_summary(stored).select(
        "country_code", *[F.col(m).alias(f"f_{m}") for m in SUMMARY_MEASURES], F.lit(True).alias("in_fresh"))
    old = stored_summary.select("country_code", *[F.col(m).alias(f"s_{m}") for m in SUMMARY_MEASURES],
                                F.lit(True).alias("in_stored"))
    j = old.join(fresh, "country_code", "full_outer").fillna(False, ["in_fresh", "in_stored"])
    both = F.col("in_fresh") & F.col("in_stored")
    fields = F.filter(F.array(*[F.when(~both | _differs(F.col(f"s_{m}"), F.col(f"f_{m}")), F.lit(m))
                                for m in SUMMARY_MEASURES]), lambda x: x.isNotNull())
    return (j.withColumn("drifted_fields", fields).where(F.size("drifted_fields") > 0)
            .select("country_code", "drifted_fields", "in_stored", "in_fresh"))


def stored_vs_fresh_diff(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Key-by-key status of the fresh batch against the stored facts."""
    fresh = clean.select(*FACT_KEY, to_stored_decimal("value").alias("fresh_value"), F.lit(True).alias("_f"))
    old = stored.select(*FACT_KEY, F.col("value").alias("stored_value"), F.lit(True).alias("_s"))
    j = old.join(fresh, FACT_KEY, "full_outer")
    status = (F.when(F.col("_s").isNull(), "new").when(F.col("_f").isNull(), "stored_only")
              .when(_differs(F.col("stored_value"), F.col("fresh_value")), "changed").otherwise("same"))
    return j.select(*FACT_KEY, "stored_value", "fresh_value", status.alias("status"))
