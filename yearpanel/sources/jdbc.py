"""Delivering stored tables to a relational database by upsert.

The table is written in parallel to a staging table with Spark's JDBC writer
(``batchsize`` rows per round trip, one connection per task), then merged
into the target with one set-based statement executed on the database, so
the database applies the whole delivery in a single transaction. The
statement is MySQL's ``INSERT ... ON DUPLICATE KEY UPDATE`` or standard
``MERGE``; both update only the given columns and never delete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert_statement(target: str, staging: str, columns: Sequence[str], keys: Sequence[str],
                     update_cols: Sequence[str], dialect: str = "mysql") -> str:
    cols = ", ".join(columns)
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in update_cols)
        return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in update_cols)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def _execute(df: DataFrame, url: str, properties: dict[str, str], statement: str) -> None:
    """Run one statement on the database from the Spark driver, in its own transaction."""
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        st.executeUpdate(statement)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def deliver(df: DataFrame, url: str, target: str, keys: Sequence[str], update_cols: Sequence[str],
            properties: dict[str, str], dialect: str = "mysql", batchsize: int = 10000,
            partitions: int | None = None) -> None:
    """Upsert ``df`` into ``target`` over JDBC through a staging table."""
    staging = f"{target}_staging"
    out = df.repartition(partitions) if partitions else df
    (out.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", staging)
     .option("truncate", "true").option("batchsize", batchsize).options(**properties).save())
    _execute(df, url, properties, upsert_statement(target, staging, df.columns, keys, update_cols, dialect))
