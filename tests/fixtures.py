"""Small made-up panels for tests; all names, codes and values are invented."""

from __future__ import annotations

import datetime as dt

from yearpanel import schemas

GDP, GROWTH, POP = "NY.GDP.MKTP.CD", "NY.GDP.MKTP.KD.ZG", "SP.POP.TOTL"
EXP, IMP = "NE.EXP.GNFS.ZS", "NE.IMP.GNFS.ZS"
T0 = dt.datetime(2025, 3, 1, 12, 0, 0)

# arrival, country, indicator, year, value
GOLDEN = [
    (1, "IND", GDP, 2010, 100.0),
    (2, "IND", GDP, 2010, 999.0),   # later duplicate loses
    (3, "IND", GDP, 2011, 110.0),
    (4, "IND", GDP, 2012, None),    # skipped, leaving a gap
    (5, "IND", GDP, 2013, 121.0),
    (6, "IND", GDP, 2023, 60.5),    # latest is not the largest
    (7, "IND", GROWTH, 2015, 0.0),
    (8, "IND", GROWTH, 2016, -2.0),  # zero base: no change row
    (9, "IND", GROWTH, 2020, 4.0),   # negative base
    (10, "IND", GROWTH, 2021, 8.0),
    (11, "IND", POP, 2023, 10.5),   # summary rounds to 11
    (12, "CHN", GDP, 2023, None),   # must not hide the next row
    (13, "CHN", GDP, 2023, 1.015),  # rounds to 1.01
    (14, "CHN", GROWTH, 2021, 0.125),  # rounds to 0.12
    (15, "CHN", EXP, 2023, 20.0),
    (16, "CHN", IMP, 2023, 17.5),
    (17, "FRA", EXP, 2022, 30.0),   # no continent
    (18, "FRA", IMP, 2022, 31.0),   # behind the table's latest year
]

NAMES = {"IND": "Indiland", "CHN": "Chinaria", "FRA": "Francovia"}


def golden_records(spark, rows=GOLDEN):
    data = [(a, 1, a, 1, 1, c, c[:2], NAMES.get(c, c), i, f"name of {i}", y, v, T0 + dt.timedelta(minutes=a))
            for a, c, i, y, v in rows]
    return spark.createDataFrame(data, schemas.RECORDS)


def empty(spark, name):
    return spark.createDataFrame([], schemas.TABLES[name])
