"""Publish economy profiles as JSON documents, one file for each economy.

A publication has a folder of its own and becomes current in one commit. So readers see all documents of
one publication, and publishing again replaces them without touching files that somebody may be reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel import schemas
from yearpanel.plans.store import TableStore

NAME = "economy_profiles"


def publish_profiles(store: TableStore, profiles: DataFrame) -> str:
    """Write each row of ``profiles`` to ``economy=CODE/part-....json`` in a new folder, make it current and return it."""
    folder = f"{store.root}/{NAME}/v-{uuid.uuid4().hex}"
    profiles.withColumn("economy", F.col("economy_code")).write.partitionBy("economy").json(folder)
    store.publish({NAME: folder}, "publish profiles")
    return folder


def read_profiles(store: TableStore) -> DataFrame:
    """The current documents, one row per economy. A null is a missing field; an empty text stays empty."""
    columns = schemas.ECONOMY_PROFILES.fieldNames()
    return store.spark.read.schema(schemas.ECONOMY_PROFILES).json(store.path(NAME), mode="FAILFAST").select(*columns)
