"""Replay every landed run, in fetch order, through the batch load, set-based.

Applying runs one after another with ``etl_run`` gives, for each series, the
values of the last run that contained it and was applied; a run that
fails (no data, a broken load rule, a storage rule, or a change that cannot be
stored) leaves the tables as they were. Instead of a driver loop of one load
per run, every run is cleaned at once (deduplication per run and key), each
run's checks are aggregated per run, and the last applied run per key is
picked with one aggregation per stored table: the work is a handful of shuffles however many
runs there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel import config
from yearpanel.functions import decade_of, period_of, round_half_even_2, continent_of, to_stored_decimal
from yearpanel.operators import analytics
from yearpanel.operators.clean import ARRIVAL
from yearpanel.plans import etl
from yearpanel.plans.store import TableStore

K = list(config.SERIES_KEY)
RK = ["run_id", *config.FACT_KEY]


def run_order(landed: DataFrame) -> DataFrame:
    """Each run with the first fetch time of its pages; runs apply in that order."""
    return landed.groupBy("run_id").agg(F.min("extracted_at").alias("run_start"))


def clean_per_run(records: DataFrame) -> DataFrame:
    """Cleaned observations of every run separately: first arrival per run and key."""
    r = records.where(F.col("value").isNotNull())
    w = Window.partitionBy(*RK).orderBy(*[F.col(c).asc() for c in ARRIVAL])
    kept = r.withColumn("_rn", F.row_number().over(w)).where((F.col("_rn") == 1) & ~F.isnan("value"))
    return kept.select("run_id", "country_code", "country_name", "indicator_code", "indicator_name", "year",
                       round_half_even_2("value").alias("value"), "extracted_at",
                       decade_of("year").alias("decade"), period_of("year").alias("period"),
                       continent_of("country_code").alias("continent"))


def run_status(rows: DataFrame) -> DataFrame:
    """Per run: whether its facts unit and its latest/yoy unit would be applied."""
    lengths = [F.char_length(c) > n for c, n in config.MAX_LENGTHS.items()]
    bad_row = (F.col("country_code").isNull() | F.col("year").isNull() | (F.col("year") < config.MIN_YEAR)
               | F.col("country_name").isNull() | F.col("indicator_code").isNull()
               | F.col("indicator_name").isNull() | ~(F.abs("value") < config.VALUE_LIMIT))
    for c in lengths:
        bad_row = bad_row | F.coalesce(c, F.lit(False))
    w = Window.partitionBy("run_id", *K).orderBy("year")
    prev = F.lag("value").over(w)
    ch = (F.try_divide(F.col("value"), prev) - 1) * 100
    bad_change = prev.isNotNull() & (prev != 0) & (F.isnan(ch) | (F.abs(ch) >= config.YOY_LIMIT))
    flags = rows.select("run_id", bad_row.alias("_bad"), bad_change.alias("_bad_change"))
    return flags.groupBy("run_id").agg(
        (~F.bool_or("_bad")).alias("facts_ok"),
        (~F.bool_or("_bad") & ~F.bool_or(F.coalesce("_bad_change", F.lit(False)))).alias("latest_ok"))


def last_per_key(rows: DataFrame, keys: list[str], cols: list[str], *, within: str | None = None) -> DataFrame:
    """Per key, ``cols`` of the last run that has it; ``within`` orders the rows of that run."""
    order = F.struct("run_start", "run_id", *([within] if within else []))
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_last")).select(*keys, "_last.*")


def facts_after(target: DataFrame, rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The fact table after the runs in ``rows``: names from a key's first run, values from its last."""
    named = [c for c in etl.FACT_COLUMNS if c in rows.columns and c not in (*etl.FACT_KEY, "value", "extracted_at")]
    order = F.struct("run_start", "run_id")
    batch = rows.groupBy(*etl.FACT_KEY).agg(F.min_by(F.struct(*named), order).alias("_first"),
                                            F.max_by(F.struct("value", "extracted_at"), order).alias("_last"))
    return etl.upsert_observations(target, batch.select(*etl.FACT_KEY, "_first.*", "_last.*"), run_ts)


def changes_per_run(rows: DataFrame) -> DataFrame:
    """Year-over-year changes within each run, by the rules of the batch load."""
    prev = F.lag("value").over(Window.partitionBy("run_id", *K).orderBy("year"))
    return (rows.withColumn("_prev", prev).where(F.col("_prev").isNotNull() & (F.col("_prev") != 0))
            .withColumn("yoy_change", (F.try_divide(F.col("value"), F.col("_prev")) - 1) * 100).drop("_prev"))


def replay_runs(store: TableStore, responses: DataFrame, work: str, run_ts: dt.datetime | None = None) -> None:
    """Leave the four stored tables as loading every landed run in turn would, in one commit.

    Pages are parsed once. Runs are ordered by the first fetch of any of their pages, failed ones
    included. A run that breaks a rule keeps its units from being applied, and the summary is that of
    the facts after the last run whose units all were.
    """
    run_ts = run_ts or etl.now_utc()

    def written(name: str, df: DataFrame) -> DataFrame:
        path = f"{work.rstrip('/')}/{name}"
        df.write.parquet(path)
        return store.spark.read.parquet(path)

    etl.create_tables(store)
    landed = written("landed", etl.landed_rows(responses))
    rows = written("clean", clean_per_run(landed.where("pos is not null")))
    runs = written("runs", run_status(rows).join(run_order(landed), "run_id"))
    # one row per run: Spark broadcasts it by measured size, and splits a run that is most of the rows otherwise
    ranked = rows.join(runs, "run_id")
    facts_rows, later_rows = ranked.where("facts_ok"), ranked.where("latest_ok")

    stored = store.read("stored_indicators")
    paths = {"stored_indicators": store.stage("stored_indicators", facts_after(stored, facts_rows, run_ts))}
    latest = last_per_key(later_rows, K, ["year", "value"], within="year").select(
        *K, F.col("year").alias("latest_year"), to_stored_decimal("value").alias("latest_value"))
    paths["stored_latest"] = store.stage("stored_latest", etl.upsert_latest(store.read("stored_latest"), written("latest", latest), run_ts))
    changes = last_per_key(changes_per_run(later_rows), etl.FACT_KEY, ["value", "yoy_change"]).select(
        *etl.FACT_KEY, to_stored_decimal("value").alias("value"), to_stored_decimal("yoy_change", 10, 2, "yoy_change").alias("yoy_change"))
    paths["stored_yoy"] = store.stage("stored_yoy", etl.upsert_yoy(store.read("stored_yoy"), written("yoy", changes)))

    started = F.unix_micros("run_start")
    done = runs.where("latest_ok").agg(F.max(F.struct(started.alias("start"), "run_id")).alias("last")).first()["last"]
    if done is not None:
        after = (started > done["start"]) | ((started == done["start"]) & (F.col("run_id") > done["run_id"]))
        facts = store.read_path("stored_indicators", paths["stored_indicators"])
        if not runs.where(F.col("facts_ok") & after).isEmpty():
            facts = facts_after(stored, facts_rows.where(~after), run_ts)
        summary = written("summary", analytics.country_summary(facts))
        etl.check_summary(summary)
        paths["stored_summary"] = store.stage("stored_summary", etl.upsert_summary(store.read("stored_summary"), summary, run_ts))
    store.publish(paths, f"replay {run_ts.isoformat()}")
