"""Repair of derived tables, and CSV reports that lose nothing. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from yearpanel import schemas
from yearpanel.plans.store import TableStore
from yearpanel.session import new_work_dir
from yearpanel.sources import csv_files, tables

T0, T1 = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
GDP = "NY.GDP.MKTP.CD"


def _fact(no, country, year, value, name="Aland"):
    value = None if value is None else Decimal(value)
    return no, country, name, GDP, "GDP", year, value, 2020, "2020s", None, T0, T0


def _store(spark, facts, latest, yoy, summary):
    store = TableStore(spark, f"{new_work_dir(spark, 'test-repair')}/store")
    rows = {"stored_indicators": facts, "stored_latest": latest, "stored_yoy": yoy, "stored_summary": summary}
    store.publish({n: store.stage(n, spark.createDataFrame(r, schemas.TABLES[n])) for n, r in rows.items()})
    return store


def test_csv_reports_read_back_equal(spark):
    texts = ["plain", "", None, " outer spaces ", "a,b", 'a "quoted" word', '"', '""', "back\\slash\\", '\\"x', "line\nbreak", "cr\rlf\r\n", "\n", "née 日本 \U0001f600",
             "#c", "\t", "NULL", "\\N", "\x00x", "\ufeffz", "x" * 100_000]
    rows = [(i, f"C {i % 3}", t, "X.Y", t, 2000 + i, [None, Decimal("0.00"), Decimal("-123456789012345678.90"), Decimal("0.05")][i % 4], 2000, t, t, T0, T0)
            for i, t in enumerate(texts)]
    facts = spark.createDataFrame(rows, schemas.STORED_INDICATORS).repartition(4)
    folder = f"{new_work_dir(spark, 'test-csv')}/reports"
    csv_files.write_facts(facts, folder)
    key = lambda r: r.year
    assert sorted(csv_files.read_facts(spark, folder).collect(), key=key) == sorted(facts.select(*csv_files.COLUMNS).collect(), key=key)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder).select("content").collect()
    assert len(files) == 3
    assert all(bytes(f.content).startswith((",".join(csv_files.COLUMNS) + "\n").encode()) for f in files)
    assert any(b"-123456789012345678.90" in f.content and b',"",' in f.content for f in files)


def test_csv_reports_hold_the_whole_table(spark):
    facts = tables.stored_indicators(spark, data_dir("sf0.01"))
    folder = f"{new_work_dir(spark, 'test-csv')}/reports"
    csv_files.write_facts(facts, folder)
    got = csv_files.read_facts(spark, folder)
    assert got.exceptAll(facts.select(*csv_files.COLUMNS)).count() == 0 and got.count() == facts.count()
    assert len(got.inputFiles()) == facts.agg(F.count_distinct("country_code")).first()[0]
