"""The states sheet: one row per state or territory, every field as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.functions.text import parse_int

# Column names of the downloaded states CSV, in file order.
SHEET_COLUMNS = [
    "id", "name", "abbreviation", "country", "type", "sort", "status", "occupied",
    "notes", "fips_state", "assoc_press", "standard_federal_region", "census_region",
    "census_region_name", "census_division", "census_division_name", "circuit_court",
]

STATES_SCHEMA = (
    "state_id bigint, state_name string, state_abbr string, assoc_press string, "
    "census_region string, census_division string, circuit string"
)


def read_states_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the states CSV as the all-text sheet; empty fields stay ''.

    Spark's CSV reader turns empty fields into null, so they are filled back.
    """
    schema = ", ".join(f"`{c}` string" for c in SHEET_COLUMNS)
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", None)
        .schema(schema)
        .csv(path)
    )
    return df.fillna("", subset=SHEET_COLUMNS)


def load_states(sheet: DataFrame) -> DataFrame:
    """The stored states table: numeric id plus the six kept fields, copied exactly."""
    return sheet.select(
        parse_int(F.col("id"), "bigint").alias("state_id"),
        F.col("name").alias("state_name"),
        F.col("abbreviation").alias("state_abbr"),
        F.col("assoc_press"),
        F.col("census_region_name").alias("census_region"),
        F.col("census_division_name").alias("census_division"),
        F.col("circuit_court").alias("circuit"),
    )
