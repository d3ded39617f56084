"""Load the raw travel tables with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voyagelens import schemas


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def check_schema(df: DataFrame, expected, table: str) -> DataFrame:
    """Fail fast when a stored table lacks a declared column or stores it with another type."""
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``<location>/<name>.parquet`` and check it against the declared schema.

    The stored footer schema is compared (no data is scanned); the returned DataFrame projects
    exactly the declared columns, so later projections prune the Parquet scan.
    """
    expected = schemas.ALL_TABLES[name]
    path = os.path.join(location, f"{name}.parquet")
    return check_schema(spark.read.parquet(path), expected, name)


@dataclass(frozen=True)
class TravelTables:
    users: DataFrame
    sessions: DataFrame
    flights: DataFrame
    hotels: DataFrame
    # whether ``sessions`` holds every session once
    deduplicated: bool = False


def scan_tables(spark: SparkSession, location: str) -> TravelTables:
    """The four raw tables of one data set."""
    return TravelTables(**{name: read_table(spark, location, name) for name in schemas.RAW_TABLES})


def perk_catalog(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "perk_catalog")
