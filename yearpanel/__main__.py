"""Run one job from the command line.

    python -m yearpanel JOB FOLDER [--write PATH] [--show N] [--master URL]

FOLDER holds the panel's Parquet tables. With ``--write`` the result is
written as Parquet to PATH; otherwise the first N rows are shown. Under
``spark-submit`` the submitted session is used and ``--master`` is ignored.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from yearpanel.plans import jobs
from yearpanel.session import build_session


def available_jobs() -> dict:
    return {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction)
            if f.__module__ == jobs.__name__ and not n.startswith("_")
            and list(inspect.signature(f).parameters) == ["spark", "base"]}


def main(argv: list[str] | None = None) -> None:
    found = available_jobs()
    p = argparse.ArgumentParser(prog="yearpanel", description="Run one yearpanel job.")
    p.add_argument("job", choices=sorted(found))
    p.add_argument("folder", help="folder holding the panel's Parquet tables")
    p.add_argument("--write", help="write the result as Parquet to this path")
    p.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    p.add_argument("--master", default="local[*]")
    a = p.parse_args(argv)
    active = SparkSession.getActiveSession()
    spark = active if active is not None else build_session(a.master)
    df = found[a.job](spark, a.folder)
    if a.write:
        df.write.mode("errorifexists").parquet(a.write)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
