"""Jobs from request to stored tables: the whole daily job, and the extension of a panel by what it lacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel import config
from yearpanel.operators import audits
from yearpanel.plans import etl
from yearpanel.plans.store import TableStore, create_tables
from yearpanel.sources import rest
from yearpanel.streaming import landing

REQUEST = [*config.SERIES_KEY, "start_year", "end_year"]


def fetch_and_load(store: TableStore, work: str, economies: DataFrame, indicators: DataFrame, base_url: str,
                   transport: rest.Transport = rest.urllib_transport, start_year: int = config.DEFAULT_START_YEAR,
                   end_year: int = config.DEFAULT_END_YEAR, run_ts: dt.datetime | None = None, pause: float = 0.5,
                   retries: int = 3, parallelism: int = 4, timeout: float = 10.0) -> DataFrame:
    """Fetch, land and load every series of ``economies`` and ``indicators``; returns the pages given up.

    Between two requests the job waits ``pause`` seconds on average, however many tasks share the
    work. Pages that fail, and later pages that a recovered first page announces, are asked for again in up to
    ``retries`` rounds. All answers land in the new folder ``work`` before the load starts. The load
    creates the stored tables that ``store`` lacks and updates all four. Pages that never came are
    left out of it and returned, with what is needed to ask for them again.
    """
    work = work.rstrip("/")
    grid = audits.request_grid(economies, indicators, start_year, end_year)
    landed = _landed_answers(grid, work, base_url, retries, transport=transport, timeout=timeout, rate_per_second=1 / pause, parallelism=parallelism)
    etl.EtlRun(store.spark, store, f"{work}/load", run_ts).run(landed)
    return store.spark.read.parquet(f"{work}/given-up")


def _landed_answers(requests: DataFrame, work: str, base_url: str, retries: int, **asked) -> DataFrame:
    """Fetch ``requests`` with retries and land the answers; pages that never came are listed in ``work``/given-up."""
    first = rest.land(rest.api_fetch(requests, base_url, **asked), f"{work}/first")
    landed = rest.land(rest.fetch_with_retries(first, f"{work}/retries", max_rounds=retries, **asked), f"{work}/landed")
    rest.missing_pages(landed).write.parquet(f"{work}/given-up")
    return landed


def missing_ranges(facts: DataFrame, economies: DataFrame, indicators: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """A numbered request for every longest run of years, from ``start_year`` to ``end_year``, that ``facts`` has no row for."""
    grid = audits.request_grid(economies, indicators, start_year, end_year)
    held = (facts.where(F.col("year").between(start_year, end_year)).groupBy(*config.SERIES_KEY)
            .agg(F.collect_set("year").alias("held")))
    # gaps lie between neighbours among the years held and the two years just outside the range
    years = F.array_sort(F.concat(F.array(F.lit(start_year - 1), F.lit(end_year + 1)), F.coalesce("held", F.array().cast("array<int>"))))
    gaps = F.zip_with(F.slice("years", 1, F.size("years") - 1), F.slice("years", 2, F.size("years") - 1),
                      lambda a, b: F.struct((a + 1).alias("start_year"), (b - 1).alias("end_year")))
    most = (end_year - start_year) // 2 + 1
    return (grid.select("request_no", *config.SERIES_KEY).join(held, list(config.SERIES_KEY), "left").withColumn("years", years)
            .select("request_no", *config.SERIES_KEY, F.posexplode(F.filter(gaps, lambda g: g["start_year"] <= g["end_year"])).alias("n", "gap"))
            .select(((F.col("request_no") - 1) * most + F.col("n") + 1).cast("int").alias("request_no"), *config.SERIES_KEY, "gap.*"))


def extend_panel(store: TableStore, work: str, economies: DataFrame, indicators: DataFrame, base_url: str,
                 transport: rest.Transport = rest.urllib_transport, start_year: int = config.MIN_YEAR, end_year: int = 2024,
                 run_ts: dt.datetime | None = None, pause: float = 0.5, retries: int = 3, parallelism: int = 4,
                 timeout: float = 10.0) -> DataFrame:
    """Fetch and load only the years of the configured series that the stored facts lack.

    Returns the requests made, each with the number of values it brought (``values_loaded``). Stored facts
    stay as they are. Latest values and changes of the series that grew are computed anew from all their facts
    and published together with these; summaries follow. A source without new values is no error. Pages given
    up are listed in ``work``/given-up, and the next run asks for their years again.
    """
    work = work.rstrip("/")
    create_tables(store)
    missing_ranges(store.read("stored_indicators"), economies, indicators, start_year, end_year).write.parquet(f"{work}/requests")
    requests = store.spark.read.parquet(f"{work}/requests")
    landed = _landed_answers(requests, work, base_url, retries, transport=transport, timeout=timeout, rate_per_second=1 / pause, parallelism=parallelism)
    run = etl.EtlRun(store.spark, store, f"{work}/load", run_ts)
    try:
        rows, _ = run.extract(landed)
    except audits.EmptyExtract:
        return requests.select(*REQUEST, F.lit(0).cast("long").alias("values_loaded"))
    # only what was asked for: an answer with other years must not touch stored facts
    asked = requests.select(*config.SERIES_KEY, "start_year", "end_year")
    new = rows.join(asked, list(config.SERIES_KEY)).where(F.col("year").between(F.col("start_year"), F.col("end_year")))
    new.write.parquet(f"{work}/new")
    new = store.spark.read.parquet(f"{work}/new")
    etl.check_facts(new.select(*rows.columns))
    landing.refresh_batch(store, new, run.run_ts, f"extend {run.run_ts.isoformat()}")
    run.summary_unit()
    loaded = new.groupBy(*REQUEST).agg(F.count("*").alias("values_loaded"))
    return requests.select(*REQUEST).join(loaded, REQUEST, "left").fillna(0, ["values_loaded"])
