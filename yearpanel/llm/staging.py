"""Written intermediate tables: cut a plan's lineage where several later steps read one result."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yearpanel.session import new_work_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    The copy survives the loss of executors, and later steps neither recompute it nor see
    different rows if a task of it would have to run again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
