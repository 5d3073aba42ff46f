"""The batch load: landed pages in, four stored tables upserted and published.

``etl_run`` treats a set of landed pages as one extract batch:

1. parse every page once and write the flattened rows (records plus one stub
   row per page without records) to the run's work folder;
2. stop with no write when nothing was extracted or a load rule is broken;
3. write the cleaned batch once, so every unit reads it instead of the JSON;
4. run three units, each staged, checked and then published atomically:
   facts; latest values together with year-over-year changes; the per-country
   summary computed from the new fact table.

Units are idempotent: running the same batch again with the same ``run_ts``
changes nothing, which also makes a re-run after a failure between units end
in the same tables as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel import config, schemas
from yearpanel.functions import to_stored_decimal
from yearpanel.operators import analytics, audits, clean, pages, series, storage
from yearpanel.plans.store import TableStore, create_tables
from yearpanel.plans.upsert import upsert_with_ids

K = list(config.SERIES_KEY)
FACT_KEY = list(config.FACT_KEY)
FACT_COLUMNS = schemas.STORED_INDICATORS.fieldNames()
LATEST_COLUMNS = schemas.STORED_LATEST.fieldNames()
YOY_COLUMNS = schemas.STORED_YOY.fieldNames()
SUMMARY_COLUMNS = schemas.STORED_SUMMARY.fieldNames()
SUMMARY_MEASURES = ["total_indicators", "latest_gdp", "latest_population", "avg_gdp_growth"]


class UnitFailed(RuntimeError):
    """A unit stopped before publishing; its tables are unchanged."""


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# ---- batches in storage form ---------------------------------------------------------

def facts_batch(clean_rows: DataFrame) -> DataFrame:
    return clean_rows.withColumn("value", to_stored_decimal("value"))


def latest_batch(clean_rows: DataFrame) -> DataFrame:
    lv = series.latest_values(clean_rows)
    return lv.select(*K, F.col("year").alias("latest_year"), to_stored_decimal("value").alias("latest_value"))


def yoy_batch(clean_rows: DataFrame) -> DataFrame:
    """Changes of the batch as stored decimals; a change that cannot be stored fails."""
    y = series.yoy_change(clean_rows)
    ch = F.col("yoy_change")
    bad = F.isnan(ch) | (F.abs(ch) >= config.YOY_LIMIT)
    ch = F.when(bad, F.raise_error(F.lit("year-over-year change cannot be stored"))).otherwise(ch)
    return y.select(*FACT_KEY, to_stored_decimal("value").alias("value"),
                    to_stored_decimal(ch, 10, 2, "yoy_change").alias("yoy_change"))


def yoy_violations(clean_rows: DataFrame) -> int:
    y = series.yoy_change(clean_rows)
    ch = F.col("yoy_change")
    return y.where(F.isnan(ch) | (F.abs(ch) >= config.YOY_LIMIT)).count()


# ---- the four upserts ----------------------------------------------------------------

def upsert_observations(target: DataFrame, clean_rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Insert new keys; on existing keys change only value and extracted_at."""
    return upsert_with_ids(target, facts_batch(clean_rows), FACT_KEY, ["value", "extracted_at"],
                           columns=FACT_COLUMNS, run_ts=run_ts, insert_ts_cols=["loaded_at"])


def upsert_latest(target: DataFrame, latest: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The latest value of each series in ``latest_batch`` overwrites the stored one, even if older."""
    return upsert_with_ids(target, latest, K, ["latest_year", "latest_value"],
                           columns=LATEST_COLUMNS, run_ts=run_ts, changed_ts_col="updated_at")


def upsert_yoy(target: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes of ``yoy_batch`` overwrite the stored ones."""
    return upsert_with_ids(target, changes, FACT_KEY, ["value", "yoy_change"], columns=YOY_COLUMNS)


def upsert_summary(target: DataFrame, summary: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fresh per-country summaries: the four measures change, the stored name stays."""
    return upsert_with_ids(target, summary, ["country_code"], SUMMARY_MEASURES,
                           columns=SUMMARY_COLUMNS, run_ts=run_ts, changed_ts_col="updated_at")


def audit_timestamps(target: DataFrame, result: DataFrame, keys=K,
                     compared=("latest_year", "latest_value"), ts_col: str = "updated_at") -> DataFrame:
    """Per key of an upsert result: whether it changed, and its change time."""
    old = target.select(*keys, *[F.col(c).alias(f"o_{c}") for c in compared], F.lit(True).alias("_o"))
    j = result.join(old, list(keys), "left")
    changed = F.col("_o").isNull()
    for c in compared:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"o_{c}"))
    return j.select(*keys, changed.alias("changed"), F.col(ts_col).alias("updated_at"))


# ---- checks ----------------------------------------------------------------------------

def check_facts(clean_rows: DataFrame) -> None:
    storage.assert_constraints(storage.constraint_check(clean_rows), "fact batch")


def check_latest_yoy(clean_rows: DataFrame) -> None:
    n = yoy_violations(clean_rows)
    if n:
        raise storage.ConstraintCheckFailed(f"{n} year-over-year changes are not finite or too large to store")


def check_summary(summary: DataFrame) -> None:
    rep = storage.constraint_check(summary, key=("country_code",), not_null=("country_code",),
                                   lengths={"country_code": 3, "country_name": 100}, value_col="latest_gdp")
    storage.assert_constraints(rep, "summary")


# ---- the run -----------------------------------------------------------------------------

def landed_rows(responses: DataFrame) -> DataFrame:
    """Records of every page plus one stub row (null ``pos``) per page without records."""
    c = pages.classify_pages(pages.spread_pages(responses))
    ex = c.select("response_id", "run_id", "request_no", "page", "country_code", "fetched_at", "outcome",
                  F.posexplode_outer("items").alias("pos0", "item"))
    item = F.col("item")
    return ex.select(
        "response_id", "run_id", "request_no", "page", "outcome",
        (F.col("pos0") + 1).cast("int").alias("pos"), "country_code",
        F.variant_get(item, "$.country.id", "string").alias("payload_country_id"),
        F.variant_get(item, "$.country.value", "string").alias("country_name"),
        F.variant_get(item, "$.indicator.id", "string").alias("indicator_code"),
        F.variant_get(item, "$.indicator.value", "string").alias("indicator_name"),
        F.variant_get(item, "$.date", "string").cast("int").alias("year"),
        F.variant_get(item, "$.value", "double").alias("value"),
        F.col("fetched_at").alias("extracted_at"),
    )


def run_counts(landed: DataFrame) -> DataFrame:
    """pages, failed_pages, rows_extracted and duplicates_removed of a landed batch."""
    p = landed.agg(F.count_distinct("response_id").alias("pages"),
                   F.count_distinct(F.when(pages.is_failed(), F.col("response_id"))).alias("failed_pages"))
    recs = landed.where(F.col("pos").isNotNull())
    return p.crossJoin(audits.extract_counts(recs))


class EtlRun:
    """One batch load into a ``TableStore``; ``work`` is the run's scratch folder."""

    def __init__(self, spark: SparkSession, store: TableStore, work: str, run_ts: dt.datetime | None = None):
        self.spark, self.store, self.work = spark, store, work.rstrip("/")
        self.run_ts = run_ts or now_utc()

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.work}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def extract(self, responses: DataFrame) -> tuple[DataFrame, dict]:
        landed = self._write("landed", landed_rows(responses))
        counts = run_counts(landed).first().asDict()
        if counts["rows_extracted"] == 0:
            raise audits.EmptyExtract("the landed batch has no observation with a value")
        recs = landed.where(F.col("pos").isNotNull()).drop("outcome")
        rows = self._write("clean", clean.pre_check_rows(recs))
        q = clean.quality_counts(rows, extra=[F.count("*").alias("n")]).first()
        if not q["passed"]:
            raise clean.QualityCheckFailed(
                f"load rules broken: null_country={q['null_country']} null_year={q['null_year']} "
                f"early_year={q['early_year']}")
        counts["rows_kept"] = q["n"]
        return rows, counts

    def facts_unit(self, rows: DataFrame) -> None:
        check_facts(rows)
        out = upsert_observations(self.store.read("stored_indicators"), rows, self.run_ts)
        path = self.store.stage("stored_indicators", out)
        self.store.publish({"stored_indicators": path}, f"facts {self.run_ts.isoformat()}")

    def latest_yoy_unit(self, rows: DataFrame) -> None:
        check_latest_yoy(rows)
        latest = upsert_latest(self.store.read("stored_latest"), self._write("latest", latest_batch(rows)), self.run_ts)
        yoy = upsert_yoy(self.store.read("stored_yoy"), self._write("yoy", yoy_batch(rows)))
        paths = {"stored_latest": self.store.stage("stored_latest", latest),
                 "stored_yoy": self.store.stage("stored_yoy", yoy)}
        self.store.publish(paths, f"latest+yoy {self.run_ts.isoformat()}")

    def summary_unit(self) -> None:
        facts = self.store.read("stored_indicators")
        fresh = self._write("summary", analytics.country_summary(facts))
        check_summary(fresh)
        out = upsert_summary(self.store.read("stored_summary"), fresh, self.run_ts)
        self.store.publish({"stored_summary": self.store.stage("stored_summary", out)},
                           f"summary {self.run_ts.isoformat()}")

    def run(self, responses: DataFrame, stop_after: str | None = None) -> DataFrame:
        """Run every unit, on new empty tables where some are missing; ``stop_after`` ('facts' or 'latest') simulates a crash."""
        create_tables(self.store)
        rows, counts = self.extract(responses)
        self.facts_unit(rows)
        if stop_after == "facts":
            raise UnitFailed("stopped after the facts unit")
        self.latest_yoy_unit(rows)
        if stop_after == "latest":
            raise UnitFailed("stopped after the latest and year-over-year unit")
        self.summary_unit()
        counts["rows_loaded"] = counts["rows_kept"]
        cols = ["pages", "failed_pages", "rows_extracted", "duplicates_removed", "rows_kept", "rows_loaded"]
        return self.spark.createDataFrame([tuple(int(counts[c]) for c in cols)],
                                          ", ".join(f"{c} bigint" for c in cols))


def staged_facts(spark: SparkSession, store: TableStore, work: str, responses: DataFrame,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """Upsert the cleaned batch into the fact table only if it passes the storage rules.

    On a failed check the published table stays as it was; either way the
    returned rows are what readers now see.
    """
    run = EtlRun(spark, store, work, run_ts)
    rows, _ = run.extract(responses)
    try:
        run.facts_unit(rows)
    except storage.ConstraintCheckFailed:
        pass
    return store.read("stored_indicators")
