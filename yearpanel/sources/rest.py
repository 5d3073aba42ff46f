"""Fetching series from the REST source as a distributed Spark job.

The request table (one row per economy and indicator with its year range) is
spread over a bounded number of partitions and fetched with ``mapInPandas``:
each task walks its requests page by page, sleeping between calls so that the
whole job stays within the source's rate budget, and yields one row per page
answer with its status, body or error. ``land`` writes the answers, which are
the input of the page jobs and of the batch load.

``fetch_with_retries`` asks again for the pages that failed, and for those that
a recovered page announces, in rounds, up to a retry limit. The HTTP client is
injectable (``transport``); the default uses the standard library and a timeout.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel import schemas

PAGE_SCHEMA = ("run_id bigint, request_no int, country_code string, indicator_code string, start_year int, "
               "end_year int, per_page int, page int, request_url string, fetched_at timestamp, "
               "landed_at timestamp, http_status int, body string, error string, pages int")

PAGE_KEY = ["run_id", "request_no", "page"]
#: What must be known of a page to ask for it.
ASKED = [*PAGE_KEY, "country_code", "indicator_code", "start_year", "end_year", "per_page", "request_url"]

#: A task passes its answers on when it holds so many, or so many characters of them.
BLOCK_ANSWERS, BLOCK_CHARS = 1000, 8_000_000

#: The shortest wait in seconds; a system takes far longer over a shorter one than asked. Shorter pauses add up to it.
LEAST_WAIT = 0.001

# A transport takes (url, timeout seconds) and returns (http status, body text);
# it raises on a network failure or timeout.
Transport = Callable[[str, float], tuple[int, str]]


def ship_by_value(*modules) -> None:
    """Pickle the functions of ``modules`` by value for executors.

    The fetch runs Python on executors; shipping its code with the task means
    the workers need not have this package installed.
    """
    for m in modules:
        cloudpickle.register_pickle_by_value(m)


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return r.status, r.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def announced_pages(body: str | None) -> int | None:
    """The ``pages`` count of element 0 of a good answer, else None."""
    try:
        doc = json.loads(body) if body else None
        return int(doc[0]["pages"]) if isinstance(doc, list) and doc and isinstance(doc[0], dict) else None
    except (ValueError, KeyError, TypeError):
        return None


def _fetch_one(transport: Transport, url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    try:
        status, body = transport(url, timeout)
        err = None if 200 <= status <= 299 else f"{status} Server Error for url: {url}"
        return status, body, err
    except Exception as e:  # a timeout or a network failure lands as a failed page
        return None, None, f"{type(e).__name__}: {e}"


def make_fetcher(transport: Transport, timeout: float, pause: float, follow: bool):
    """The per-partition function of ``mapInPandas`` for a table of pages to ask for.

    With ``follow``, a page's answer that announces more pages has them fetched too. Answers are
    passed on in blocks of bounded size, so a task never holds more than one block.
    """
    def block(answers: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(answers, columns=[c.split()[0] for c in PAGE_SCHEMA.split(", ")])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size, owed = [], 0, 0.0
        for asked in batches:
            for r in asked.itertuples(index=False):
                page = last = r.page
                while page <= last:
                    url = r.request_url if page == r.page else numbered_url(r.request_url, page)
                    fetched = dt.datetime.now(dt.timezone.utc)
                    status, body, err = _fetch_one(transport, url, timeout)
                    landed = dt.datetime.now(dt.timezone.utc)
                    pages = announced_pages(body) if err is None else None
                    out.append((r.run_id, r.request_no, r.country_code, r.indicator_code, r.start_year, r.end_year,
                                r.per_page, page, url, fetched, landed, status, body, err, pages))
                    size += len(body or "")
                    if len(out) == BLOCK_ANSWERS or size >= BLOCK_CHARS:
                        yield block(out)
                        out, size = [], 0
                    owed += pause
                    if owed >= LEAST_WAIT:
                        time.sleep(owed)
                        owed = 0.0
                    if follow and pages:
                        last = pages
                    page += 1
        if out:
            yield block(out)

    return fetch


def numbered_url(url: str, page: int) -> str:
    """The address of another page of the same request."""
    return f"{re.sub(r'[?&]page=[0-9]+', '', url)}&page={page}"


def _ask(pages: DataFrame, transport: Transport, timeout: float, rate_per_second: float, parallelism: int,
         follow: bool) -> DataFrame:
    """Fetch a table of pages with ``parallelism`` tasks that share the rate budget.

    Each task asks for neighbouring addresses in their order, so that a source which keeps a series
    together, or caches it, reads it once.
    """
    if rate_per_second <= 0:
        raise ValueError("rate_per_second must be above zero")
    ship_by_value(sys.modules[__name__])
    fetcher = make_fetcher(transport, timeout, parallelism / rate_per_second, follow)
    in_order = pages.select(*ASKED).repartitionByRange(parallelism, "request_url", *PAGE_KEY).sortWithinPartitions("request_url", *PAGE_KEY)
    return in_order.mapInPandas(fetcher, PAGE_SCHEMA)


def api_fetch(requests: DataFrame, base_url: str, transport: Transport = urllib_transport, run_id: int = 0, per_page: int = 500,
              timeout: float = 10.0, rate_per_second: float = 2.0, parallelism: int = 4) -> DataFrame:
    """Fetch every page of every request from ``base_url``; one row per page answer.

    ``parallelism`` tasks share the rate budget, each pausing
    ``parallelism / rate_per_second`` seconds between calls. Every action on the result fetches
    again, so pass it to ``land`` and go on from there.
    """
    first = F.concat(F.lit(f"{base_url.rstrip('/')}/country/"), "country_code", F.lit("/indicator/"), "indicator_code",
                     F.lit("?format=json&date="), "start_year", F.lit(":"), "end_year", F.lit(f"&per_page={per_page}&page=1"))
    asked = requests.withColumns({"run_id": F.lit(run_id).cast("long"), "per_page": F.lit(per_page), "page": F.lit(1), "request_url": first})
    return _ask(asked, transport, timeout, rate_per_second, parallelism, follow=True)


def land(answers: DataFrame, folder: str, first_response_id: int = 1) -> DataFrame:
    """Write fetched answers to the new ``folder`` as landed pages, each with its own response id, and read them back."""
    numbered = answers.withColumn("response_id", F.lit(first_response_id) + F.monotonically_increasing_id())
    numbered.select(*schemas.API_RESPONSES.fieldNames()).write.parquet(folder)
    return answers.sparkSession.read.schema(schemas.API_RESPONSES).parquet(folder)


def _good(pages: DataFrame) -> DataFrame:
    """Pages with ``good``, whether their answer is whole, and ``announced``, the page count it names."""
    doc = F.try_parse_json("body")
    parts = F.try_variant_get(doc, "$", "array<variant>")
    good = F.col("http_status").between(200, 299) & (F.size(parts) >= 2)
    return pages.withColumns({"good": F.coalesce(good, F.lit(False)), "announced": F.try_variant_get(doc, "$[0].pages", "int")})


def failed_pages(pages: DataFrame) -> DataFrame:
    """Pages whose answer lost data: no status, a non-2xx status or an unreadable body."""
    return _good(pages).where(~F.col("good")).drop("good", "announced")


def _known(pages: DataFrame) -> DataFrame:
    """What each page's answer tells about the pages to ask for, without its body."""
    return _good(pages).select(*ASKED, "good", "announced")


def missing_pages(pages: DataFrame) -> DataFrame:
    """Pages to ask for: those that only failed, and those that a good page announces but nobody asked for."""
    return _missing(_known(pages))


def _missing(known: DataFrame) -> DataFrame:
    """``missing_pages`` from ``_known``, which is read once: the pages of a request are brought together."""
    others = F.struct(*[c for c in ASKED if c not in PAGE_KEY])
    by_page = known.groupBy(*PAGE_KEY).agg(F.bool_or("good").alias("good"), F.max(F.when(F.col("good"), F.col("announced"))).alias("announced"),
                                           F.min(others).alias("request"))
    requests = by_page.groupBy("run_id", "request_no").agg(
        F.max("announced").alias("last"), F.min("request").alias("request"), F.collect_list("page").alias("asked"),
        F.collect_list(F.when(~F.col("good"), F.struct("page", "request"))).alias("failed"))
    url = F.concat(F.regexp_replace("request.request_url", "[?&]page=[0-9]+", ""), F.lit("&page="))
    unasked = F.when(F.col("last") > 1, F.transform(F.array_except(F.sequence(F.lit(1), "last"), "asked"), lambda page: F.struct(
        page.alias("page"), F.col("request").withField("request_url", F.concat(url, page)).alias("request"))))
    return (requests.select("run_id", "request_no", F.explode(F.concat("failed", F.coalesce(unasked, F.array()))).alias("m"))
            .select("run_id", "request_no", "m.page", "m.request.*").select(*ASKED))


def fetch_with_retries(pages: DataFrame, work_dir: str, transport: Transport = urllib_transport, max_rounds: int = 3,
                       timeout: float = 10.0, rate_per_second: float = 2.0, parallelism: int = 4) -> DataFrame:
    """Complete a landed fetch in rounds until no page is missing or the limit is hit.

    Each round asks for the pages that failed and for those that a good page announces but that were
    never asked for, such as the later pages of a first page that has just succeeded. The list of these
    pages and their answers are written to ``work_dir``, so they are looked for and fetched once; so is what
    each answer tells about them, so a round parses only the answers of the round before. Returns
    one row for each (run, request, page) in the landing schema: the newest good answer, or the newest
    failure if there is none.
    """
    landed = newest_answers = pages.select(*schemas.API_RESPONSES.fieldNames())
    known = []
    for number in range(1, max_rounds + 1):
        known.append(f"{work_dir.rstrip('/')}/known-{number}")
        _known(newest_answers).write.parquet(known[-1])
        asked = f"{work_dir.rstrip('/')}/asked-{number}"
        _missing(pages.sparkSession.read.parquet(*known)).write.parquet(asked)
        missing = pages.sparkSession.read.parquet(asked)
        if missing.isEmpty():
            break
        next_id = landed.agg(F.coalesce(F.max("response_id"), F.lit(0)) + 1).first()[0]
        answers = _ask(missing, transport, timeout, rate_per_second, parallelism, follow=False)
        newest_answers = land(answers, f"{work_dir.rstrip('/')}/round-{number}", next_id)
        landed = landed.unionByName(newest_answers)
    newest = Window.partitionBy(*PAGE_KEY).orderBy(F.desc("good"), F.desc("fetched_at"), "response_id")
    return _good(landed).withColumn("_n", F.row_number().over(newest)).where("_n = 1").select(*landed.columns)
