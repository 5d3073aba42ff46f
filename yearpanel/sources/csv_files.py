"""CSV reports of the stored facts: one file per economy, which spreadsheets and Spark read without loss.

A null is an empty field and an empty text is ``""``. Quotes inside a field are doubled; backslashes,
line breaks and outer spaces stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel import schemas

COLUMNS = ("country_code", "country_name", "indicator_code", "indicator_name", "year", "value", "period", "continent")
FORMAT = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Stands for a null while reading; Unicode keeps this code point out of texts.
NO_TEXT = "\uffff"


def write_facts(facts: DataFrame, folder: str) -> None:
    """Write ``facts`` to the new ``folder``, as ``economy=CODE/part-....csv`` with one file for each economy.

    Each economy is written by one task, row by row, so its size is limited by a disk and not by memory.
    """
    (facts.select(*COLUMNS, F.col("country_code").alias("economy")).repartition("economy")
     .write.partitionBy("economy").options(**FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=0).csv(folder))


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all files that ``write_facts`` wrote to ``folder``."""
    schema = schemas._struct(*[(c, schemas.STORED_INDICATORS[c].dataType) for c in COLUMNS])
    return (spark.read.schema(schema).options(**FORMAT, multiLine=True, lineSep="\n", maxCharsPerColumn=-1, nullValue=NO_TEXT, emptyValue="")
            .csv(folder).select(*COLUMNS))
