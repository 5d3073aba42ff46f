"""Ready-to-run jobs over a folder of panel tables.

Every function takes a session and the folder holding the tables
(``api_responses.parquet``, ``stored_indicators.parquet`` and so on) and
returns a lazy DataFrame. Jobs that publish tables stage them under the
session's checkpoint folder and return what readers see afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators import alerts, analytics, approx, audits, clean, cycles, history, pages, peers, reports, series, storage
from yearpanel.plans import archive, backfill, etl, profiles, repair
from yearpanel.plans.store import TableStore, attach_panel
from yearpanel.plans.store import create_tables as ensure_tables
from yearpanel.session import new_work_dir
from yearpanel.sources import csv_files, tables
from yearpanel.streaming import landing


# ---- landed pages -----------------------------------------------------------

def _responses(spark: SparkSession, base: str) -> DataFrame:
    return tables.api_responses(spark, base)


def record_flatten(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per record of every distinct good page."""
    return pages.record_flatten(_responses(spark, base))


def envelope_unwrap(spark: SparkSession, base: str) -> DataFrame:
    """Raw payload fields (uncast) of every record of every distinct good page."""
    return pages.envelope_unwrap(_responses(spark, base))


def ingest_responses(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct landed page with its outcome, record count and null-value count.

    Failed pages are written, with their columns, outcome and error text, to
    a quarantine table under the checkpoint folder before the classification
    is returned.
    """
    resp = _responses(spark, base)
    pages.quarantine_table(resp).write.parquet(f"{new_work_dir(spark, 'ingest')}/quarantine")
    return pages.ingest_responses(resp)


def quarantined_pages(spark: SparkSession, base: str) -> DataFrame:
    """Failed pages with their columns, outcome and error text."""
    return pages.quarantine(_responses(spark, base))


def fetch_failures(spark: SparkSession, base: str) -> DataFrame:
    """Requests that lost data, with failed and total page counts."""
    return pages.fetch_failures(_responses(spark, base))


def page_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per request, the announced page count and whether every page landed good."""
    return pages.page_completeness(_responses(spark, base))


def dedup_landed_pages(spark: SparkSession, base: str) -> DataFrame:
    """One row per landed response id; re-landed copies dropped."""
    return pages.landed_pages(_responses(spark, base))


# ---- cleaning -----------------------------------------------------------------

def _records(spark: SparkSession, base: str) -> DataFrame:
    return pages.records_for_first_arrival(_responses(spark, base))


def clean_batch(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned observations of all landed pages."""
    return clean.clean_observations(_records(spark, base))


def skip_null_values(spark: SparkSession, base: str) -> DataFrame:
    """Records with a value (zeros kept, duplicates kept)."""
    return clean.skip_null_values(record_flatten(spark, base))


def dedup_first(spark: SparkSession, base: str) -> DataFrame:
    """The first-arriving non-null record of every economy, indicator and year."""
    return clean.dedup_first(_records(spark, base))


def drop_missing(spark: SparkSession, base: str) -> DataFrame:
    """First-arriving record per key with nulls included, then null and NaN values dropped."""
    return clean.drop_missing(_records(spark, base))


def decade_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Decade of every deduplicated observation."""
    return clean.decade_bucket(dedup_first(spark, base))


def period_bin(spark: SparkSession, base: str) -> DataFrame:
    """Right-closed period label of every deduplicated observation."""
    return clean.period_bin(dedup_first(spark, base))


def round_value(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated values rounded to two places, ties to even."""
    return clean.round_value(dedup_first(spark, base))


def continent_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Continent of every economy from the fixed map."""
    return clean.continent_lookup(tables.read_table(spark, base, "economies"))


def quality_checks(spark: SparkSession, base: str) -> DataFrame:
    """Counts of rows breaking the three load rules, and whether all pass."""
    return clean.quality_counts(clean.pre_check_rows(_records(spark, base)))


def clean_observations(spark: SparkSession, base: str) -> DataFrame:
    """One clean, enriched, rounded observation per key; fails on a broken load rule."""
    return clean_batch(spark, base)


# ---- series -------------------------------------------------------------------

def latest_values(spark: SparkSession, base: str) -> DataFrame:
    """Per series, the newest value of every column."""
    return series.latest_values(clean_batch(spark, base))


def yoy_change(spark: SparkSession, base: str) -> DataFrame:
    """Percent change against the previous present year of each series."""
    return series.yoy_change(clean_batch(spark, base))


def decade_averages(spark: SparkSession, base: str) -> DataFrame:
    """Mean value of each series per decade."""
    return series.decade_averages(clean_batch(spark, base))


def period_averages(spark: SparkSession, base: str) -> DataFrame:
    """Mean value of each series per period label."""
    return series.period_averages(clean_batch(spark, base))


def series_coverage(spark: SparkSession, base: str) -> DataFrame:
    """First and last year, years present and years missing of each series."""
    return series.series_coverage(clean_batch(spark, base))


def gap_interpolation(spark: SparkSession, base: str) -> DataFrame:
    """Straight-line values for years missing inside each series."""
    return series.gap_interpolation(clean_batch(spark, base))


def series_trend_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares trend, level at 2010 and r2 of each series."""
    return series.series_trend_fit(clean_batch(spark, base))


def rebased_index(spark: SparkSession, base: str) -> DataFrame:
    """Each series as an index equal to 100 in 2015."""
    return series.rebased_index(clean_batch(spark, base))


def growth_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next year's value of each series from its fitted trend."""
    return series.growth_forecast(clean_batch(spark, base))


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy of the forecast per indicator against the naive forecast."""
    return series.forecast_backtest(clean_batch(spark, base))


# ---- stored fact table ------------------------------------------------------------

def _stored(spark: SparkSession, base: str) -> DataFrame:
    return tables.stored_indicators(spark, base)


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """The stored fact table as declared."""
    return tables.table_scan(spark, base)


def series_filter(spark: SparkSession, base: str) -> DataFrame:
    """Stored GDP rows of India and China."""
    return analytics.series_filter(_stored(spark, base))


def trailing_years(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows from ten years before the current year onward."""
    return analytics.trailing_years(_stored(spark, base))


def indicator_pair_join(spark: SparkSession, base: str) -> DataFrame:
    """Exports and imports of the same economy and year side by side."""
    return analytics.indicator_pair_join(_stored(spark, base))


def latest_year_subquery(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows of the table-wide newest year."""
    return analytics.latest_year_subquery(_stored(spark, base))


def distinct_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct stored indicators per economy."""
    return analytics.distinct_indicators(_stored(spark, base))


def conditional_agg(spark: SparkSession, base: str) -> DataFrame:
    """Per economy: highest GDP, highest population and mean growth."""
    return analytics.conditional_agg(_stored(spark, base))


def group_avg(spark: SparkSession, base: str) -> DataFrame:
    """Mean stored GDP growth per country name."""
    return analytics.group_avg(_stored(spark, base))


def latest_row(spark: SparkSession, base: str) -> DataFrame:
    """The newest stored row of each series."""
    return analytics.latest_row(_stored(spark, base))


def series_sort(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows by economy, indicator and newest year first."""
    return analytics.series_sort(_stored(spark, base))


def top_k(spark: SparkSession, base: str) -> DataFrame:
    """Per indicator, the three highest economies in its newest year."""
    return analytics.top_k(_stored(spark, base))


def country_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per country over the newest stored rows: indicator count, GDP, population, growth."""
    return analytics.country_summary(_stored(spark, base))


def compare_countries(spark: SparkSession, base: str) -> DataFrame:
    """GDP of India and China by year, newest first."""
    return analytics.compare_countries(_stored(spark, base))


def top_growth(spark: SparkSession, base: str) -> DataFrame:
    """The three country names with the highest mean growth over the trailing years."""
    return analytics.top_growth(_stored(spark, base))


def trade_balance(spark: SparkSession, base: str) -> DataFrame:
    """Exports minus imports in the table's newest year, largest surplus first."""
    return analytics.trade_balance(_stored(spark, base))


def trade_balance_history(spark: SparkSession, base: str) -> DataFrame:
    """Exports minus imports for every stored economy and year having both."""
    return analytics.trade_balance_history(_stored(spark, base))


def stale_series(spark: SparkSession, base: str) -> DataFrame:
    """Stored series whose newest year lags the table's newest year."""
    return analytics.stale_series(_stored(spark, base))


# ---- reports over cleaned observations -------------------------------------------

def _economies(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "economies")


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "indicator_catalog")


def continent_decade_averages(spark: SparkSession, base: str) -> DataFrame:
    """Mean value per continent, indicator and decade."""
    return reports.continent_decade_averages(clean_batch(spark, base))


def region_latest_averages(spark: SparkSession, base: str) -> DataFrame:
    """Average latest value of each indicator over a region's member economies."""
    return reports.region_latest_averages(latest_values(spark, base), _economies(spark, base))


def income_group_medians(spark: SparkSession, base: str) -> DataFrame:
    """Median latest value of each indicator per income group."""
    return reports.income_group_medians(latest_values(spark, base), _economies(spark, base))


def indicator_wide_matrix(spark: SparkSession, base: str) -> DataFrame:
    """One row per economy and year with the eight default indicators as columns."""
    return reports.indicator_wide_matrix(clean_batch(spark, base))


def latest_snapshot_wide(spark: SparkSession, base: str) -> DataFrame:
    """One row per economy with the latest value of each default indicator."""
    return reports.latest_snapshot_wide(latest_values(spark, base))


def gdp_share_by_continent(spark: SparkSession, base: str) -> DataFrame:
    """Each economy's share of its continent's latest GDP, ranked."""
    return reports.gdp_share_by_continent(latest_values(spark, base))


def population_weighted_growth(spark: SparkSession, base: str) -> DataFrame:
    """GDP growth per continent and year weighted by population."""
    return reports.population_weighted_growth(clean_batch(spark, base))


def growth_rank_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Economies ranked by GDP growth within each year."""
    return reports.growth_rank_by_year(clean_batch(spark, base))


def per_capita_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Reported GDP per person against GDP divided by population."""
    return reports.per_capita_consistency(clean_batch(spark, base))


def value_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Observations far from the cross-country median of their indicator and year."""
    return reports.value_outliers(clean_batch(spark, base))


def yoy_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Per indicator, the five largest year-over-year moves."""
    return reports.yoy_extremes(yoy_change(spark, base))


def series_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Spread of year-over-year changes of each series over the trailing ten years."""
    return reports.series_volatility(yoy_change(spark, base))


def growth_cagr(spark: SparkSession, base: str) -> DataFrame:
    """Compound annual growth rate of each series between its first and last year."""
    return reports.growth_cagr(clean_batch(spark, base))


def indicator_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation over years of GDP growth and inflation within each economy."""
    return reports.indicator_correlation(clean_batch(spark, base))


def growth_drivers(spark: SparkSession, base: str) -> DataFrame:
    """How inflation, unemployment, exports and imports move with GDP growth inside economies."""
    return cycles.growth_drivers(clean_batch(spark, base))


def recession_spells(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken years of shrinking output per economy, with length, depth and whether they last."""
    return cycles.recession_spells(clean_batch(spark, base))


def leading_indicators(spark: SparkSession, base: str) -> DataFrame:
    """How well each indicator tells GDP growth one, two or three years ahead."""
    return cycles.leading_indicators(peers.single_economies(clean_batch(spark, base), _economies(spark, base)))


def peer_economies(spark: SparkSession, base: str) -> DataFrame:
    """The five economies most like each one, by the latest values of the default indicators."""
    return peers.peer_economies(latest_snapshot_wide(spark, base), _economies(spark, base))


def catalog_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Catalogued indicators revised at the source after their newest fetch."""
    return reports.catalog_freshness(_catalog(spark, base), _responses(spark, base))


def indicator_catalog_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Economies, observations and year span of every catalogued indicator."""
    return reports.indicator_catalog_coverage(clean_batch(spark, base), _catalog(spark, base))


# ---- approximate summaries ---------------------------------------------------------

def approx_distinct_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct indicators per economy."""
    return approx.approx_distinct_indicators(_records(spark, base))


def approx_growth_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of every indicator's cleaned values."""
    return approx.approx_growth_quantiles(clean_batch(spark, base))


def approx_heavy_economies(spark: SparkSession, base: str) -> DataFrame:
    """Economies holding at least 5% of all fetched records."""
    return approx.approx_heavy_economies(_records(spark, base))


# ---- run counts, coverage and drift --------------------------------------------------

def run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Rows extracted, duplicates removed, rows kept and failed requests of the landed batch."""
    return audits.run_metrics(etl.landed_rows(_responses(spark, base)))


def empty_guard(spark: SparkSession, base: str) -> DataFrame:
    """Records with a value, and whether a load may proceed."""
    return audits.empty_guard(_records(spark, base))


def append_batches(spark: SparkSession, base: str) -> DataFrame:
    """Stored history and fetched records in one long table, duplicates kept."""
    return audits.append_batches(_stored(spark, base), record_flatten(spark, base))


def value_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Observations whose value changed between fetches."""
    return audits.value_revisions(_records(spark, base))


def run_change_report(spark: SparkSession, base: str) -> DataFrame:
    """Per run, the asked observations that were added, revised, withdrawn or lost against earlier runs."""
    return history.run_change_report(_responses(spark, base))


def observation_history(spark: SparkSession, base: str) -> DataFrame:
    """Every value that each observation ever had, with the time it held."""
    return history.observation_history(_records(spark, base))


def quality_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Each run's failed pages, null values and missing series against the runs before it."""
    return alerts.quality_alerts(_responses(spark, base))


def name_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Economies with more than one spelling of their name."""
    return audits.name_drift_report(_records(spark, base), _stored(spark, base))


def missing_series_report(spark: SparkSession, base: str) -> DataFrame:
    """Requested series that yielded no cleaned observation."""
    return audits.missing_series_report(_responses(spark, base), clean_batch(spark, base))


def unfetched_requests(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue pairs that no landed response asked for."""
    return audits.unfetched_requests(_economies(spark, base), _catalog(spark, base), _responses(spark, base))


def request_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every economy-indicator pair numbered economy first, with the year range."""
    return audits.request_grid(_economies(spark, base), _catalog(spark, base))


def latest_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stored latest values that disagree with the newest stored facts."""
    return audits.latest_drift(_stored(spark, base), tables.read_table(spark, base, "stored_latest"))


def yoy_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stored year-over-year changes that disagree with the stored facts."""
    return audits.yoy_drift(_stored(spark, base), tables.read_table(spark, base, "stored_yoy"))


def summary_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stored country summaries that no longer match a fresh computation."""
    return audits.summary_drift(_stored(spark, base), tables.read_table(spark, base, "stored_summary"))


def stored_vs_fresh_diff(spark: SparkSession, base: str) -> DataFrame:
    """Key-by-key status of the fresh batch against the stored facts."""
    return audits.stored_vs_fresh_diff(_stored(spark, base), clean_batch(spark, base))


# ---- storage -------------------------------------------------------------------------

def storage_cast(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned values in their stored decimal form."""
    return storage.storage_cast(clean_batch(spark, base))


def constraint_check(spark: SparkSession, base: str) -> DataFrame:
    """Violations of each storage rule in the cleaned batch."""
    return storage.constraint_check(clean_batch(spark, base))


# ---- loads into a versioned store ------------------------------------------------------
# Each job below starts a store under the session's checkpoint folder whose
# stored tables are the ones under ``base`` (attached, not copied), runs its
# load there and returns what readers of the store see afterwards.

def _store(spark: SparkSession, base: str, label: str) -> tuple[TableStore, str]:
    work = new_work_dir(spark, label)
    return attach_panel(spark, f"{work}/store", base), f"{work}/run"


def create_tables(spark: SparkSession, base: str) -> DataFrame:
    """The four stored tables after creating any that are missing."""
    store, _ = _store(spark, base, "create-tables")
    return ensure_tables(store)


def _extracted(spark: SparkSession, base: str, label: str):
    store, work = _store(spark, base, label)
    run = etl.EtlRun(spark, store, work)
    rows, _ = run.extract(_responses(spark, base))
    return store, run, rows


def upsert_observations(spark: SparkSession, base: str) -> DataFrame:
    """The fact table after upserting the cleaned batch."""
    store, run, rows = _extracted(spark, base, "upsert-facts")
    run.facts_unit(rows)
    return store.read("stored_indicators")


def surrogate_id(spark: SparkSession, base: str) -> DataFrame:
    """The id of every key of the fact table after the upsert."""
    return upsert_observations(spark, base).select("country_code", "indicator_code", "year", "id")


def upsert_latest(spark: SparkSession, base: str) -> DataFrame:
    """The latest table after upserting the batch's latest values (with YoY, as one unit)."""
    store, run, rows = _extracted(spark, base, "upsert-latest")
    run.latest_yoy_unit(rows)
    return store.read("stored_latest")


def upsert_yoy(spark: SparkSession, base: str) -> DataFrame:
    """The YoY table after upserting the batch's changes (with latest, as one unit)."""
    store, run, rows = _extracted(spark, base, "upsert-yoy")
    run.latest_yoy_unit(rows)
    return store.read("stored_yoy")


def audit_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Per series of the latest upsert: whether it changed and its change time."""
    store, run, rows = _extracted(spark, base, "audit-ts")
    before = store.read("stored_latest")
    run.latest_yoy_unit(rows)
    return etl.audit_timestamps(before, store.read("stored_latest"))


def upsert_summary(spark: SparkSession, base: str) -> DataFrame:
    """The summary table after upserting fresh per-country summaries."""
    store, work = _store(spark, base, "upsert-summary")
    etl.EtlRun(spark, store, work).summary_unit()
    return store.read("stored_summary")


def repair_stored_tables(spark: SparkSession, base: str) -> DataFrame:
    """Corrections that bring the stored latest, change and summary tables in line with the facts."""
    store, _ = _store(spark, base, "repair")
    return repair.repair_stored_tables(store)


def facts_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """The stored facts as read back from CSV files, one written for each economy."""
    folder = f"{new_work_dir(spark, 'facts-csv')}/reports"
    csv_files.write_facts(_stored(spark, base), folder)
    return csv_files.read_facts(spark, folder)


def dashboard_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Every series of every economy as read back from the published JSON documents, one per economy."""
    store = TableStore(spark, f"{new_work_dir(spark, 'profiles')}/store")
    profiles.publish_profiles(store, peers.economy_profiles(clean_batch(spark, base), _economies(spark, base)))
    published = profiles.read_profiles(store)
    return published.select("*", F.inline("indicators")).drop("indicators")


def prune_landed_pages(spark: SparkSession, base: str) -> DataFrame:
    """What each landed page added to the history, after pages that added nothing were archived."""
    store = attach_panel(spark, f"{new_work_dir(spark, 'prune')}/store", base, ["api_responses"])
    return archive.prune_landed_pages(store)


def staged_load(spark: SparkSession, base: str) -> DataFrame:
    """The fact table readers see after a validated, atomically published load."""
    store, work = _store(spark, base, "staged-load")
    return etl.staged_facts(spark, store, work, _responses(spark, base))


def etl_run(spark: SparkSession, base: str) -> DataFrame:
    """One full load of all landed pages; returns the run's counts."""
    store, work = _store(spark, base, "etl-run")
    return etl.EtlRun(spark, store, work).run(_responses(spark, base))


def etl_rerun_after_failure(spark: SparkSession, base: str) -> DataFrame:
    """A load stopped after its first unit, then run again with the same run time."""
    store, work = _store(spark, base, "etl-rerun")
    ts = etl.now_utc()
    try:
        etl.EtlRun(spark, store, f"{work}-1", ts).run(_responses(spark, base), stop_after="facts")
    except etl.UnitFailed:
        pass
    etl.EtlRun(spark, store, f"{work}-2", ts).run(_responses(spark, base))
    return store.read("stored_indicators")


def run_by_run_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The latest table after replaying every landed run in fetch order."""
    store, work = _store(spark, base, "replay")
    backfill.replay_runs(store, _responses(spark, base), work)
    return store.read("stored_latest")


# ---- streams over the landing folder -------------------------------------------------------
# The table api_responses is read as the landing zone. Each job runs its stream until
# every landed file is processed.


def _stream(spark: SparkSession, base: str) -> DataFrame:
    return landing.landed_stream(spark, tables.table_path(base, "api_responses"))


def stream_flatten_landing(spark: SparkSession, base: str) -> DataFrame:
    """Records of every distinct good page, landed exactly once by a stream."""
    work = new_work_dir(spark, "stream-records")
    out = f"{work}/records"
    landing._run(landing.flatten_landing(_stream(spark, base), out, f"{work}/checkpoint"))
    return spark.read.parquet(out).select(*landing.RECORD_COLUMNS)


def _stream_store(spark: SparkSession, label: str) -> tuple[TableStore, str]:
    work = new_work_dir(spark, label)
    store = TableStore(spark, f"{work}/store", landing.run_metrics_tables(spark))
    return store, work


def stream_latest_values(spark: SparkSession, base: str) -> DataFrame:
    """Latest value of every series, kept current by a stream; newest fetch wins."""
    store, work = _stream_store(spark, "stream-latest")
    landing.ensure_stream_tables(store, ["stream_latest"])
    landing.run_to_end(landing.latest_values_stream(_stream(spark, base)),
                       landing.latest_values_sink(store, "stream_latest", "latest"), f"{work}/checkpoint")
    return store.read("stream_latest")


def stream_run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per-run health counts kept current by a stream of landed pages."""
    store, work = _stream_store(spark, "stream-runs")
    landing.ensure_stream_tables(store, ["stream_requests", "stream_runs"])
    landing.run_to_end(landing.request_counts_stream(_stream(spark, base)),
                       landing.run_metrics_sink(store, "runs"), f"{work}/checkpoint")
    return store.read("stream_runs")


def incremental_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The fact table after a stream folded every landed page into the stored tables."""
    store, work = _store(spark, base, "refresh")
    landing.run_to_end(landing.winning_records_stream(_stream(spark, base)),
                       landing.refresh_sink(store, "refresh"), f"{work}-checkpoint")
    return store.read("stored_indicators")
