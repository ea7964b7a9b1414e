"""Business rules as data: code mappings and the sales-region lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Long category names some brand rows send instead of the category code.
CATEGORY_CODE_FIXES = {"GROCERY": "GRCY", "BOOKS": "BKS", "TOYS": "TOY"}

# Misspelled product materials and their corrections (exact, case-sensitive).
MATERIAL_FIXES = {"Coton": "Cotton", "Alumium": "Aluminum", "Ruber": "Rubber"}

# Order-line channel codes and their reporting names (exact, case-sensitive).
CHANNEL_NAMES = {"web": "Website", "app": "Mobile"}

# Sales regions by country, then region name, then the state codes it covers.
SALES_REGIONS: dict[str, dict[str, list[str]]] = {
    "India": {
        "West": ["MH", "GJ", "RJ"],
        "South": ["KA", "TN", "TS", "AP", "KL"],
        "North": ["UP", "WB", "DL"],
    },
    "Australia": {"SouthEast": ["VIC"], "West": ["WA"], "East": ["NSW"], "NorthEast": ["QLD"]},
    "United Kingdom": {
        "England": ["ENG"], "Wales": ["WLS"], "Northern Ireland": ["NIR"], "Scotland": ["SCT"],
    },
    "United States": {"NorthEast": ["MA", "NJ", "NY"], "South": ["FL", "TX"], "West": ["CA"]},
    "United Arab Emirates": {"Abu Dhabi": ["AUH"], "Dubai": ["DU"], "Sharjah": ["SHJ"]},
    "Singapore": {"Singapore": ["SG"]},
    "Canada": {"West": ["BC", "AB"], "East": ["ON", "QC", "NS"], "Other": ["IL"]},
}

# Country spellings seen in customer feeds that mean a lookup country.
COUNTRY_ALIASES = {"United Arab Emirated": "United Arab Emirates"}

UNMAPPED_REGION = "other"

REGION_SCHEMA = T.StructType([
    T.StructField("country", T.StringType(), False),
    T.StructField("state", T.StringType(), False),
    T.StructField("region", T.StringType(), False),
])


def region_rows(
    regions: dict[str, dict[str, list[str]]] = SALES_REGIONS,
    aliases: dict[str, str] = COUNTRY_ALIASES,
) -> list[tuple[str, str, str]]:
    """Flatten country -> region -> states into (country, state, region) rows.

    Alias spellings get the rows of the country they stand for, so the
    lookup stays an exact equi-join.
    """
    rows = [
        (country, state, region)
        for country, by_region in regions.items()
        for region, states in by_region.items()
        for state in states
    ]
    for alias, country in aliases.items():
        rows += [(alias, s, r) for c, s, r in rows if c == country]
    return rows


def region_lookup(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(region_rows(), REGION_SCHEMA)
