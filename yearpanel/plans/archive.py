"""Keep the landing table small: pages that brought nothing new move to an archive, and the history stays whole."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.operators import history, pages
from yearpanel.plans.store import TableStore
from yearpanel.session import written_copy


def prune_landed_pages(store: TableStore) -> DataFrame:
    """Split ``api_responses`` of ``store`` into the pages that its history needs and ``archived_responses``.

    Returns ``page_news``: one row per page with the versions it started and whether it stayed. Both tables get
    one unchanged copy of each of their pages, written in one pass and published in one commit, so a failed run
    changes neither. Read the archive with ``store.read_all``: each run adds to it and rewrites nothing. Where
    every page is needed and none landed twice, nothing is written.
    """
    landed = store.read("api_responses")
    news = written_copy(history.page_news(landed), "page-news")
    found = news.agg(F.count_if("kept").alias("kept"), F.count_if(~F.col("kept")).alias("archived")).first()
    if landed.count() == found["kept"]:
        return news
    folder = f"{store.root}/api_responses/v-{uuid.uuid4().hex}"
    (pages.landed_pages(landed).join(news.select("response_id", "kept"), "response_id")
     .select(*pages.PAGE_COLUMNS, "kept").write.partitionBy("kept").parquet(folder))
    paths = {"api_responses": f"{folder}/kept=true" if found["kept"] else store.create_empty("api_responses")}
    if found["archived"]:
        paths["archived_responses"] = f"{folder}/kept=false"
    store.publish(paths, "prune landed pages")
    return news
