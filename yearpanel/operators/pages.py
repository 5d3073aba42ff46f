"""Landed response pages: deduplication, classification and flattening.

A landed page is one HTTP answer of the REST source, kept raw in the ``body``
column. A good page is a JSON array ``[meta, records]`` whose element 1 is a
non-empty array. Bodies are parsed once per page with ``try_parse_json`` into a
VARIANT, which tells invalid JSON (null) apart from valid JSON of the wrong
shape; records are then exploded and their fields read with ``variant_get``.
All of it runs in the JVM; no Python touches a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED_OUTCOMES = ("timeout", "http_error", "bad_json", "error_envelope")
PAGE_COLUMNS = ("response_id", "run_id", "request_no", "country_code", "indicator_code", "start_year",
                "end_year", "per_page", "page", "request_url", "fetched_at", "landed_at", "http_status",
                "body", "error")


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def landed_pages(responses: DataFrame) -> DataFrame:
    """One row per response_id, raw columns kept: re-landed pages are identical copies.

    For listings of the raw pages themselves. The pages are hash-partitioned
    on response_id (unique per page, so no skew) into the configured number of
    shuffle partitions and deduplicated without a second exchange. Jobs that
    parse the pages drop copies later, from narrower derived rows.
    """
    return responses.repartition(_shuffle_partitions(responses), "response_id").dropDuplicates(["response_id"])


def spread_pages(responses: DataFrame) -> DataFrame:
    """Give the JSON parse at least one task per core.

    A landing table read as fewer splits than cores (a few large row groups)
    would parse on a few threads; such a scan is spread round-robin first. A
    large table already yields many more splits than cores and is left as it is.
    """
    if responses.isStreaming:
        return responses
    cores = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() < cores:
        return responses.repartition(cores)
    return responses


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``outcome``, ``items``, ``meta_readable`` and ``announced``.

    ``items`` is element 1 as array<variant> for good pages. The body is parsed
    once, in one projection. A filter on ``outcome`` placed above this would be
    pushed below it by Catalyst with the parse copied into the predicate, so
    record paths explode ``items`` and counts aggregate over the outcome
    instead of filtering on it.

    outcome, first match wins: 'timeout' (no status), 'http_error' (status not
    2xx), 'bad_json' (body null or not JSON), 'error_envelope' (not an array of
    two or more elements), 'empty' (element 1 null, empty or not an array),
    else 'ok'. ``announced`` is the ``pages`` field of element 0 when readable.
    """
    parsed = pages.withColumn("_doc", F.try_parse_json("body"))
    arr = F.try_variant_get("_doc", "$", "array<variant>")
    el1 = F.try_variant_get("_doc", "$[1]", "array<variant>")
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), "timeout")
        .when(~status.between(200, 299), "http_error")
        .when(F.col("_doc").isNull(), "bad_json")
        .when(arr.isNull() | (F.size(arr) < 2), "error_envelope")
        .when(el1.isNull() | (F.size(el1) == 0), "empty")
        .otherwise("ok")
    )
    return (
        parsed.withColumn("outcome", outcome)
        .withColumn("items", F.when(F.col("outcome") == "ok", el1))
        .withColumn("meta_readable", F.try_variant_get("_doc", "$[0]", "map<string,variant>").isNotNull())
        .withColumn("announced", F.when(F.col("outcome").isin("ok", "empty"),
                                        F.try_variant_get("_doc", "$[0].pages", "int")))
        .drop("_doc")
    )


def is_failed(outcome: str | Column = "outcome") -> Column:
    """True for pages that lost data: timeout, HTTP error, bad JSON or error envelope."""
    o = F.col(outcome) if isinstance(outcome, str) else outcome
    return o.isin(*FAILED_OUTCOMES)


def _field(item: Column, path: str, typ: str) -> Column:
    return F.variant_get(item, path, typ)


def flatten_records(classified: DataFrame) -> DataFrame:
    """One typed row per record of every good page (``pos`` is 1-based).

    ``country_code`` is the requested three-letter code, not the payload's
    ``country.id``, which is kept as ``payload_country_id``. ``year`` is the
    record's date cast with ANSI rules, so a non-integer date fails the job.
    """
    # items is null except on good pages; an outer explode followed by a null
    # filter keeps the generator from inferring filters on the parsed body
    exploded = classified.select(
        "response_id", "run_id", "request_no", "page", "country_code", "fetched_at",
        F.posexplode_outer("items").alias("pos0", "item"),
    ).where(F.col("item").isNotNull())
    item = F.col("item")
    return exploded.select(
        "response_id", "run_id", "request_no", "page",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "country_code",
        _field(item, "$.country.id", "string").alias("payload_country_id"),
        _field(item, "$.country.value", "string").alias("country_name"),
        _field(item, "$.indicator.id", "string").alias("indicator_code"),
        _field(item, "$.indicator.value", "string").alias("indicator_name"),
        _field(item, "$.date", "string").cast("int").alias("year"),
        _field(item, "$.value", "double").alias("value"),
        F.col("fetched_at").alias("extracted_at"),
    )


def parsed_pages(responses: DataFrame) -> DataFrame:
    """Classified pages, parsed where they are read, before any shuffle.

    Copies of a re-landed page are identical, so everything derived from them
    is identical too; jobs therefore deduplicate their narrow derived rows
    (records, per-page outcomes) with ``distinct`` instead of shuffling raw
    bodies to drop copies first.
    """
    return classify_pages(spread_pages(responses))


def record_flatten(responses: DataFrame) -> DataFrame:
    """Every record of every distinct good page, one typed row each."""
    return flatten_records(parsed_pages(responses)).distinct()


def records_for_first_arrival(responses: DataFrame) -> DataFrame:
    """Records without the page-level deduplication.

    Copies of a page yield identical records with the same arrival order, so
    any first-arrival (or last-arrival) pick is unaffected by them; skipping
    the dedup saves a shuffle of the raw bodies.
    """
    return flatten_records(classify_pages(spread_pages(responses)))


def envelope_unwrap(responses: DataFrame) -> DataFrame:
    """Raw payload fields of every record of every distinct good page, uncast."""
    c = parsed_pages(responses)
    ex = c.select("response_id", F.posexplode_outer("items").alias("pos0", "item")).where(F.col("item").isNotNull())
    item = F.col("item")
    return ex.select(
        "response_id",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        _field(item, "$.country.id", "string").alias("country_id"),
        _field(item, "$.indicator.id", "string").alias("indicator_id"),
        _field(item, "$.date", "string").alias("date"),
        _field(item, "$.value", "double").alias("value"),
    ).distinct()


def ingest_responses(responses: DataFrame) -> DataFrame:
    """Classify each distinct page; counts of records and null values for good ones."""
    c = parsed_pages(responses)
    nulls = F.size(F.filter("items", lambda r: F.variant_get(r, "$.value", "double").isNull()))
    return c.select(
        "response_id", "run_id", "request_no", "country_code", "indicator_code", "page", "outcome",
        F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("records"),
        F.when(F.col("outcome") == "ok", nulls).otherwise(0).cast("int").alias("null_values"),
    ).distinct()


def quarantine(responses: DataFrame) -> DataFrame:
    """Failed pages with their page columns, outcome and error text.

    A report over the rare failed pages; its filter re-parses bodies in the
    predicate, which is acceptable here and avoided on the record paths.
    """
    c = classify_pages(landed_pages(responses))
    return c.where(is_failed()).select(*PAGE_COLUMNS, "outcome")


def quarantine_table(responses: DataFrame) -> DataFrame:
    """Failed pages with the columns of ``ingest_responses``, their error text and their raw columns."""
    return quarantine(responses).withColumns({"records": F.lit(0), "null_values": F.lit(0)})


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Requests (run, request number) with at least one failed page."""
    c = parsed_pages(responses).select("response_id", "run_id", "request_no", "country_code", "indicator_code",
                                       "outcome").distinct()
    # The requested codes depend on the request, so grouping by them as well
    # keeps a hash aggregation (no string buffers) without changing the groups.
    return (
        c.groupBy("run_id", "request_no", "country_code", "indicator_code")
        .agg(F.count_if(is_failed()).cast("int").alias("failed_pages"),
             F.count("*").cast("int").alias("pages"))
        .where(F.col("failed_pages") > 0)
    )


def page_completeness(responses: DataFrame) -> DataFrame:
    """Per request: the announced page count and whether all pages landed good.

    A page counts as good when it is 'ok' or 'empty' with a readable element 0.
    """
    c = parsed_pages(responses).select("response_id", "run_id", "request_no", "page", "outcome", "meta_readable",
                                       "announced").distinct()
    good = (F.col("outcome") == "ok") | ((F.col("outcome") == "empty") & F.col("meta_readable"))
    out = c.groupBy("run_id", "request_no").agg(
        F.max(F.when(good, F.col("announced"))).alias("announced"),
        F.count_distinct(F.when(good, F.col("page"))).cast("int").alias("good_pages"),
    )
    return out.withColumn(
        "complete", F.col("announced").isNotNull() & (F.col("good_pages") >= F.col("announced")))
