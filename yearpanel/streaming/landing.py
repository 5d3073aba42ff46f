"""Streams of landed response pages folded into tables, restart-safe.

Pages land as Parquet files in a folder; every job reads that folder as a
file stream with the declared page schema and keeps its progress in a
checkpoint folder, so a stop and restart neither loses nor repeats a file.

- ``flatten_landing`` appends every record of every distinct good page once:
  pages are deduplicated by ``response_id`` in the state store, and the file
  sink's commit log makes each micro-batch's output appear exactly once.
- ``latest_values_stream`` keeps, per series, the newest year's winning
  record (greatest fetch time, then smallest page id and position) as one
  streaming aggregate; the order of ``max_by`` makes the result independent of
  landing order and batch boundaries.
- ``run_metrics_stream`` keeps per-request page counts in state and rolls
  touched runs up into per-run health counts.
- ``incremental_refresh`` folds each micro-batch's winning records into the
  stored tables of a ``TableStore`` and recomputes the latest and
  year-over-year rows of the touched series.

Sinks that publish to the store record the query and the micro-batch in the commit
note and don't publish a batch again, so a replayed batch is harmless. The query's id
lives in its checkpoint: a new checkpoint on an old store starts its own count.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearpanel import config, schemas
from yearpanel.functions import continent_of, decade_of, period_of, round_half_even_2, to_stored_decimal
from yearpanel.operators import analytics, audits, pages
from yearpanel.plans.store import TableStore
from yearpanel.plans.upsert import resolve_new_ids, upsert_with_ids
from yearpanel.session import written_copy

K = list(config.SERIES_KEY)
FACT_KEY = list(config.FACT_KEY)
LATE_AFTER = dt.timedelta(hours=24)


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table, one Parquet file or a folder of them, as a stream of pages.

    ``path`` may be a pattern. The last part of a plain path is made one, since a file stream
    takes single files only by pattern.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    if not any(c in path for c in "*?[{"):
        path = f"{parent}/{{{name}}}"
    r = spark.readStream.schema(schemas.API_RESPONSES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def _start(writer, spark: SparkSession, partitions: int | None) -> StreamingQuery:
    """Start a query; ``partitions`` of its state, or the session's shuffle partitions if not given.

    A query keeps the count it first started with in its checkpoint, so it should suit the
    cluster at its largest.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or before))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _run(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---- records, exactly once ----------------------------------------------------------------

RECORD_COLUMNS = ["response_id", "pos", "run_id", "country_code", "indicator_code", "year", "value", "extracted_at"]


def distinct_pages(stream: DataFrame) -> DataFrame:
    """Pages of the stream with re-landed copies dropped, however late a copy lands.

    Every response id seen is kept in the state store, eight bytes a page.
    """
    return stream.dropDuplicates(["response_id"])


def flatten_landing(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                    partitions: int | None = None) -> StreamingQuery:
    """Append every record of every distinct good page to ``out_path`` once."""
    once = distinct_pages(stream)
    recs = pages.flatten_records(pages.classify_pages(once)).select(*RECORD_COLUMNS)
    w = (recs.writeStream.format("parquet").outputMode("append")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return _start(w, stream.sparkSession, partitions)


# ---- latest value per series ----------------------------------------------------------------

def latest_values_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per series the winning record of its newest year."""
    recs = pages.flatten_records(pages.classify_pages(stream)).where(F.col("value").isNotNull())
    order = F.struct(F.col("year"), F.col("extracted_at"), -F.col("response_id"), -F.col("pos"))
    agg = recs.groupBy(*K).agg(F.max_by(F.struct("year", "value"), order).alias("w"))
    return agg.select(*K, F.col("w.year").alias("latest_year"),
                      round_half_even_2(F.col("w.value")).alias("latest_value"))


LATEST_STREAM_SCHEMA = "country_code string, indicator_code string, latest_year int, latest_value double"


def _tag(name: str, batch: DataFrame, batch_id: int) -> str:
    """Names a micro-batch of one streaming query; the query's id is kept in its checkpoint."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "no query"
    return f"{name} {query} batch {batch_id}"


def _published(store: TableStore, tag: str, batch: DataFrame) -> bool:
    """Whether an earlier attempt published this micro-batch.

    It is still read to its end then: the query commits its state as the batch is read.
    """
    if tag not in store.notes():
        return False
    batch.write.format("noop").mode("overwrite").save()
    return True


def _materialize(store: TableStore, batch: DataFrame) -> DataFrame:
    """Write a micro-batch once and read it back.

    Each action on a foreachBatch DataFrame re-runs the micro-batch (reading
    and parsing its files again); the sinks below run several actions, so
    they work from this written copy, which also cuts the lineage.
    """
    path = f"{store.root}/_batches/{uuid.uuid4().hex}"
    batch.write.parquet(path)
    return batch.sparkSession.read.parquet(path)


def latest_values_sink(store: TableStore, table: str, name: str):
    """foreachBatch function replacing the touched series' rows of ``table``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(name, batch, batch_id)
        if _published(store, tag, batch):
            return
        batch = _materialize(store, batch)
        old = store.read(table)
        out = old.join(batch.select(*K), K, "left_anti").unionByName(batch.select(*old.columns))
        store.publish({table: store.stage(table, out)}, tag)

    return apply


# ---- run health -------------------------------------------------------------------------------

def request_counts_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of distinct pages per (run, request)."""
    once = distinct_pages(stream)
    c = pages.classify_pages(once)
    nonnull = F.size(F.filter("items", lambda r: F.variant_get(r, "$.value", "double").isNotNull()))
    per_page = c.select(
        "run_id", "request_no", "fetched_at",
        pages.is_failed().cast("long").alias("failed"),
        F.coalesce(F.when(F.col("outcome") == "ok", nonnull), F.lit(0)).cast("long").alias("records"),
        (F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")).cast("long").alias("late"))
    return per_page.groupBy("run_id", "request_no").agg(
        F.count("*").alias("pages"), F.sum("failed").alias("failed_pages"), F.sum("records").alias("records"),
        F.sum("late").alias("late_pages"), F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"))


REQUEST_SCHEMA = ("run_id bigint, request_no int, pages bigint, failed_pages bigint, records bigint, "
                  "late_pages bigint, first_fetch timestamp, last_fetch timestamp")
RUN_SCHEMA = ("run_id bigint, requests bigint, pages bigint, failed_pages bigint, records bigint, "
              "late_pages bigint, first_fetch timestamp, last_fetch timestamp")


def roll_up_runs(requests: DataFrame) -> DataFrame:
    return requests.groupBy("run_id").agg(
        F.count("*").alias("requests"), F.sum("pages").alias("pages"), F.sum("failed_pages").alias("failed_pages"),
        F.sum("records").alias("records"), F.sum("late_pages").alias("late_pages"),
        F.min("first_fetch").alias("first_fetch"), F.max("last_fetch").alias("last_fetch"))


def run_metrics_sink(store: TableStore, name: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(name, batch, batch_id)
        if _published(store, tag, batch):
            return
        batch = _materialize(store, batch)
        req_old = store.read("stream_requests")
        rk = ["run_id", "request_no"]
        req = req_old.join(batch.select(*rk), rk, "left_anti").unionByName(batch.select(*req_old.columns))
        req_path = store.stage("stream_requests", req)
        req = store.read_path("stream_requests", req_path)
        runs_old = store.read("stream_runs")
        touched = batch.select("run_id").distinct()
        fresh = roll_up_runs(req.join(touched, "run_id", "left_semi"))
        runs = runs_old.join(touched, "run_id", "left_anti").unionByName(fresh.select(*runs_old.columns))
        store.publish({"stream_requests": req_path, "stream_runs": store.stage("stream_runs", runs)}, tag)

    return apply


# ---- incremental refresh of the stored tables -------------------------------------------------

def winning_records_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per observation key the record fetched last."""
    recs = pages.flatten_records(pages.classify_pages(stream)).where(F.col("value").isNotNull())
    order = F.struct(F.col("extracted_at"), -F.col("response_id"), -F.col("pos"))
    w = recs.groupBy(*FACT_KEY).agg(
        F.max_by(F.struct("value", "extracted_at", "country_name", "indicator_name"), order).alias("w"))
    return w.select(*FACT_KEY, "w.value", "w.extracted_at", "w.country_name", "w.indicator_name")


def refresh_batch(store: TableStore, batch: DataFrame, processed_at: dt.datetime, tag: str) -> None:
    """Fold one micro-batch of winning records into facts, latest and yoy; one commit."""
    rows = batch.select(
        *FACT_KEY, "country_name", "indicator_name",
        to_stored_decimal(round_half_even_2("value")).alias("value"), "extracted_at",
        decade_of("year").alias("decade"), period_of("year").alias("period"),
        continent_of("country_code").alias("continent"))
    facts = upsert_with_ids(store.read("stored_indicators"), rows, FACT_KEY, ["value", "extracted_at"],
                            columns=schemas.STORED_INDICATORS.fieldNames(), run_ts=processed_at,
                            insert_ts_cols=["loaded_at"])
    facts_path = store.stage("stored_indicators", facts)
    facts = store.read_path("stored_indicators", facts_path)

    touched = rows.select(*K).distinct()
    tf = facts.join(touched, K, "left_semi")
    # latest rows of touched series, recomputed from the fact table; written once, since an upsert reads its batch several times
    fresh_latest = written_copy(analytics.latest_row(tf).select(*K, F.col("year").alias("latest_year"),
                                                                F.col("value").alias("latest_value")), "fresh-latest")
    latest = upsert_with_ids(store.read("stored_latest"), fresh_latest, K, ["latest_year", "latest_value"],
                             columns=schemas.STORED_LATEST.fieldNames(), run_ts=processed_at,
                             changed_ts_col="updated_at")
    # yoy rows of touched series: replaced by the changes the facts now define
    yoy_old = store.read("stored_yoy")
    fresh = written_copy(audits.storable_changes(tf), "fresh-changes")
    yoy_new_keys = fresh.select(*FACT_KEY).join(yoy_old.select(*FACT_KEY), FACT_KEY, "left_anti")
    yoy_ids = resolve_new_ids(yoy_new_keys, yoy_old.select("id"), FACT_KEY)
    kept = yoy_old.join(touched, K, "left_anti")
    replaced = (fresh.join(yoy_old.select(*FACT_KEY, "id"), FACT_KEY, "left")
                .join(yoy_ids.withColumnRenamed("id", "_nid"), FACT_KEY, "left")
                .withColumn("id", F.coalesce("id", "_nid")).drop("_nid"))
    yoy = kept.unionByName(replaced.select(*kept.columns))
    store.publish({"stored_indicators": facts_path,
                   "stored_latest": store.stage("stored_latest", latest),
                   "stored_yoy": store.stage("stored_yoy", yoy)}, tag)


def refresh_sink(store: TableStore, name: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(name, batch, batch_id)
        if _published(store, tag, batch):
            return
        processed_at = dt.datetime.now(dt.timezone.utc)
        refresh_batch(store, _materialize(store, batch), processed_at, tag)

    return apply


def run_to_end(df: DataFrame, sink, checkpoint: str, available_now: bool = True,
               partitions: int | None = None) -> StreamingQuery:
    """Start a foreachBatch query in update mode; with ``available_now`` run it to the end."""
    w = df.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = _start(w, df.sparkSession, partitions)
    if available_now:
        _run(q)
    return q


def run_metrics_tables(spark: SparkSession) -> dict:
    return {"stream_requests": spark.createDataFrame([], REQUEST_SCHEMA).schema,
            "stream_runs": spark.createDataFrame([], RUN_SCHEMA).schema,
            "stream_latest": spark.createDataFrame([], LATEST_STREAM_SCHEMA).schema}


def ensure_stream_tables(store: TableStore, names) -> None:
    missing = {n: store.create_empty(n) for n in names if not store.exists(n)}
    if missing:
        store.publish(missing, "create stream tables")
