"""What changed over time: each run against the runs before it, and every value an observation ever had.

Both jobs read whole landing histories. Keys are spread over the cluster and a key's own history is as
long as the number of its fetches, so one pass in time order per key is enough.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel import config
from yearpanel.functions import broadcast_if_small
from yearpanel.operators import pages

FACT_KEY = list(config.FACT_KEY)
#: What can become of an asked key from one run to the next; each asked key counts in exactly one part.
CHANGES = ("first_asked", "added", "revised", "withdrawn", "lost", "unchanged")


def asked_keys(responses: DataFrame) -> DataFrame:
    """(run_id, economy, indicator, year): what each run asked for, failed pages included."""
    requests = responses.select("run_id", "country_code", "indicator_code", "start_year", "end_year").distinct()
    # a range that ends before it starts asks for nothing
    years = F.when(F.col("start_year") <= F.col("end_year"), F.sequence("start_year", "end_year"))
    return requests.select("run_id", "country_code", "indicator_code", F.explode(years).alias("year"))


def run_values(responses: DataFrame) -> DataFrame:
    """Asked keys of each run with ``found`` (any record) and ``value`` (the first to arrive that is not null)."""
    records = pages.records_for_first_arrival(responses)
    arrival = F.when(F.col("value").isNotNull(), F.struct("extracted_at", "response_id", "pos", "value"))
    both = (asked_keys(responses).withColumns({"asked": F.lit(True), "arrival": F.lit(None)})
            .unionByName(records.select("run_id", *FACT_KEY, F.lit(False).alias("asked"), arrival.alias("arrival"))))
    return (both.groupBy("run_id", *FACT_KEY)
            .agg(F.bool_or("asked").alias("asked"), F.bool_or(~F.col("asked")).alias("found"), F.min("arrival")["value"].alias("value"))
            .where("asked").drop("asked"))


def run_change_report(responses: DataFrame) -> DataFrame:
    """Per run, how its data differs from what earlier runs got for the same keys.

    Every asked key is compared with the last earlier run that asked it too, by start time and not by
    landing order: first asked now, added (a value where there was none), revised, withdrawn (the
    source now says null), lost (the source says nothing or the page failed) or unchanged.
    """
    runs = responses.groupBy("run_id").agg(F.min("fetched_at").alias("started_at"))
    in_time = Window.partitionBy(*FACT_KEY).orderBy("started_at", "run_id")
    now, before = F.col("value"), F.col("before.value")
    change = (F.when(F.col("before").isNull(), "first_asked")
              .when(now.isNotNull() & before.isNull(), "added")
              .when(now.isNotNull() & (now != before), "revised")
              .when(now.isNull() & before.isNotNull(), F.when(F.col("found"), "withdrawn").otherwise("lost"))
              .otherwise("unchanged"))
    compared = (run_values(responses).join(broadcast_if_small(runs), "run_id")
                .withColumn("before", F.lag(F.struct("value")).over(in_time)).select("run_id", change.alias("change")))
    counts = compared.groupBy("run_id").agg(F.count("*").alias("asked"), *[F.count_if(F.col("change") == c).alias(c) for c in CHANGES])
    return runs.join(counts, "run_id", "left").fillna(0, ["asked", *CHANGES])


def observation_history(records: DataFrame) -> DataFrame:
    """Every value that an observation had, with the time from which and until which it held.

    A version starts at the fetch that first brought another value than the fetch before it; null is
    a value too, so withdrawn observations have a version of their own. The current version has no end.
    """
    key = Window.partitionBy(*FACT_KEY)
    arrival = key.orderBy("extracted_at", "response_id", "pos")
    in_time = key.orderBy("extracted_at")
    fetched = (records.select(*FACT_KEY, "value", "extracted_at", "response_id", "pos")
               .withColumn("last_fetch", F.lag("extracted_at").over(arrival))
               .where("last_fetch is null or last_fetch < extracted_at"))
    changed = (fetched.withColumn("before", F.lag(F.struct("value")).over(in_time))
               .where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value"))))
    return changed.select(*FACT_KEY, F.row_number().over(in_time).alias("version"), "value", F.col("extracted_at").alias("valid_from"),
                          F.lead("extracted_at").over(in_time).alias("valid_to"))


def page_news(responses: DataFrame) -> DataFrame:
    """Per page, how many versions of ``observation_history`` it started, and whether that history needs it (``kept``).

    A page that started none is needed only where another page brought the same observation at the same
    moment, since the order of the two then decides. All else can go without changing any version.
    """
    arrival = Window.partitionBy(*FACT_KEY).orderBy("extracted_at", "response_id", "pos")
    here = F.struct("extracted_at", "response_id")
    beside = [F.lag(here).over(arrival), F.lead(here).over(arrival)]
    contested = [F.coalesce((o["extracted_at"] == F.col("extracted_at")) & (o["response_id"] != F.col("response_id")), F.lit(False)) for o in beside]
    last_fetch = beside[0]["extracted_at"]
    records = pages.records_for_first_arrival(responses).select(
        "response_id", *FACT_KEY, "extracted_at", "pos", "value", (contested[0] | contested[1]).alias("contested"),
        (last_fetch.isNull() | (last_fetch < F.col("extracted_at"))).alias("new_fetch"))
    before = F.last(F.when(F.col("new_fetch"), F.struct("value")), ignorenulls=True).over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    news = (records.withColumn("before", before)
            .withColumn("starts", F.col("new_fetch") & (F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value"))))
            .groupBy("response_id").agg(F.count_if("starts").alias("new_versions"), F.bool_or("contested").alias("contested")))
    return (responses.select("response_id").distinct().join(news, "response_id", "left")
            .select("response_id", F.coalesce("new_versions", F.lit(0)).alias("new_versions"),
                    F.coalesce((F.col("new_versions") > 0) | F.col("contested"), F.lit(False)).alias("kept")))


def known_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The panel as it was known at ``moment``: one row per observation fetched by then, null values included."""
    at = F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc))
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*FACT_KEY, "value")
