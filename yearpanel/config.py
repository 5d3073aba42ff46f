"""Default codes, labels and bins of the indicator panel.

These are parameters of the jobs; the defaults below are the values the stored
tables were built with and must stay as they are for results to agree.
"""

from __future__ import annotations

# The eight default indicator codes, each with the short column name used by the
# wide (one column per indicator) reports, in request order.
DEFAULT_INDICATORS: tuple[tuple[str, str], ...] = (
    ("NY.GDP.MKTP.CD", "gdp"),
    ("NY.GDP.PCAP.CD", "gdp_per_capita"),
    ("NY.GDP.MKTP.KD.ZG", "gdp_growth"),
    ("SP.POP.TOTL", "population"),
    ("FP.CPI.TOTL.ZG", "inflation"),
    ("SL.UEM.TOTL.ZS", "unemployment"),
    ("NE.EXP.GNFS.ZS", "exports"),
    ("NE.IMP.GNFS.ZS", "imports"),
)

GDP = "NY.GDP.MKTP.CD"
GDP_PER_CAPITA = "NY.GDP.PCAP.CD"
GDP_GROWTH = "NY.GDP.MKTP.KD.ZG"
POPULATION = "SP.POP.TOTL"
EXPORTS = "NE.EXP.GNFS.ZS"
IMPORTS = "NE.IMP.GNFS.ZS"

# The fixed economy-to-continent map (three-letter codes, compared exactly).
# Every other code, aggregates included, has no continent.
CONTINENTS: dict[str, str] = {
    "IND": "Asia",
    "CHN": "Asia",
    "JPN": "Asia",
    "USA": "North America",
    "BRA": "South America",
    "GBR": "Europe",
    "DEU": "Europe",
}

# Period bins: edges and labels. Bins are closed on the right and the first one
# is also closed on the left, so 2000..2010 is '2000s', 2011..2015 '2010-2015',
# 2016..2020 '2015-2020' and 2021..2025 '2020s'; other years get no label.
PERIOD_EDGES: tuple[int, ...] = (2000, 2010, 2015, 2020, 2025)
PERIOD_LABELS: tuple[str, ...] = ("2000s", "2010-2015", "2015-2020", "2020s")

# Default requested year range of one fetch.
DEFAULT_START_YEAR = 2010
DEFAULT_END_YEAR = 2023

# Load rule: observations before this year are rejected.
MIN_YEAR = 2000

# Storage limits of the fact table (characters) and of decimal(20,2) values.
MAX_LENGTHS: dict[str, int] = {
    "country_code": 3,
    "country_name": 100,
    "indicator_code": 50,
    "indicator_name": 255,
    "period": 20,
    "continent": 50,
}
VALUE_LIMIT = 1e18
YOY_LIMIT = 1e8

SERIES_KEY: tuple[str, str] = ("country_code", "indicator_code")
FACT_KEY: tuple[str, str, str] = ("country_code", "indicator_code", "year")
