"""Versioned Parquet tables published through an append-only commit log.

A load writes each new table version to its own folder beside the old ones,
validates it, and only then publishes it by appending one commit file to
``<root>/_commits``. A commit may publish several tables at once, so a unit of
work (say, latest values together with year-over-year changes) becomes visible
in one step. Readers resolve every table to the path of its newest commit, so
they see either the version before or the version after a unit, never a mix.

A commit is a single small Parquet file written by one Spark job; the output
committer moves it into place on job commit, so a crash leaves either no
commit or a whole one. Existing Parquet tables can be attached as a version
without copying. One writer per store is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yearpanel import schemas
from yearpanel.sources.tables import table_path

COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_no", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])


class TableStore:
    """Named tables under ``root``, each resolved to its newest published version."""

    def __init__(self, spark: SparkSession, root: str, table_schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas.TABLES if table_schemas is None else table_schemas)
        self._log_rows: list | None = None

    # -- commit log -------------------------------------------------------------------

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
        except Exception as e:  # no commit written yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def _rows(self) -> list:
        """The commit log, read once and then kept in step by ``publish``.

        The log holds one small row per published table version, so it is
        read to the Spark driver; this store is its only writer.
        """
        if self._log_rows is None:
            self._log_rows = self.commits().select("commit_no", "table_name", "path", "note").collect()
        return self._log_rows

    def refresh(self) -> None:
        self._log_rows = None

    def current(self) -> dict[str, str]:
        """Table name to the path of its newest published version."""
        best: dict[str, tuple[int, str]] = {}
        for r in self._rows():
            if r["table_name"] not in best or r["commit_no"] > best[r["table_name"]][0]:
                best[r["table_name"]] = (r["commit_no"], r["path"])
        return {k: v[1] for k, v in best.items()}

    def notes(self) -> list[str]:
        return sorted({r["note"] for r in self._rows() if r["note"]})

    def last_commit_no(self) -> int:
        return max((r["commit_no"] for r in self._rows()), default=0)

    def publish(self, paths: dict[str, str], note: str = "") -> int:
        """Make the given versions current, all in one commit."""
        no = self.last_commit_no() + 1
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(no, name, path, now, note) for name, path in sorted(paths.items())]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.log_path))
        self._rows().extend(Row(commit_no=r[0], table_name=r[1], path=r[2], note=r[4]) for r in rows)
        return no

    # -- tables -----------------------------------------------------------------------

    def exists(self, name: str) -> bool:
        return name in self.current()

    def path(self, name: str) -> str:
        cur = self.current()
        if name not in cur:
            raise KeyError(f"table {name} has no published version")
        return cur[name]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))

    def read_all(self, name: str) -> DataFrame:
        """The rows of every published version of ``name`` together, for a table that each commit adds to."""
        paths = [r["path"] for r in self._rows() if r["table_name"] == name]
        return self.spark.read.schema(self.schemas[name]).parquet(*paths) if paths else self.spark.createDataFrame([], self.schemas[name])

    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new, unpublished version of ``name`` and return its path."""
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        df.select(*self.schemas[name].fieldNames()).write.mode("errorifexists").parquet(path)
        return path

    def read_path(self, name: str, path: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(path)

    def attach(self, tables: dict[str, str], note: str = "attach") -> int:
        """Publish existing Parquet folders or files as table versions, without copying."""
        return self.publish(tables, note)

    def create_empty(self, name: str) -> str:
        """Stage an empty version of ``name`` with its declared schema."""
        return self.stage(name, self.spark.createDataFrame([], self.schemas[name]))


def attach_panel(spark: SparkSession, root: str, base: str, names=schemas.STORED_TABLES) -> TableStore:
    """A new store whose stored tables start as the Parquet tables under ``base``, as far as they exist."""
    store = TableStore(spark, root)
    found = {n: table_path(base, n) for n in names if _is_there(spark, table_path(base, n))}
    if found:
        store.attach(found)
    return store


def _is_there(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def create_tables(store: TableStore, names=schemas.STORED_TABLES) -> DataFrame:
    """Make sure the stored tables exist: create missing ones empty, leave others alone.

    Returns one row per table: whether it existed before and its row count after.
    """
    before = store.current()
    missing = {n: store.create_empty(n) for n in names if n not in before}
    if missing:
        store.publish(missing, "create_tables")
    counts = None
    for n in names:
        c = store.read(n).agg(F.count("*").alias("row_count")).select(
            F.lit(n).alias("table_name"), F.lit(n in before).alias("existed"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts
