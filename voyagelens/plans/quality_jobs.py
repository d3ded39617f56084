"""Data-quality jobs and the validating loader."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelens import schemas
from voyagelens.config import Settings
from voyagelens.operators import cohort as C
from voyagelens.operators import quality as Q
from voyagelens.runtime import fresh_path
from voyagelens.sources.tables import read_table, scan_tables

DEFAULT = Settings()


def raw_column_null_counts(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return Q.raw_column_null_counts({name: read_table(spark, location, name) for name in schemas.RAW_TABLES})


def anomaly_audit(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    t = scan_tables(spark, location)
    sessions = C.deduplicate_sessions(t.sessions, ["session_id", "cancellation", "flight_booked", "hotel_booked"])
    return Q.anomaly_audit(sessions, t.flights, t.hotels)


def ingest_tables(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Validate and load the four raw tables into ``output``.

    Each table is read with its declared schema (a mismatch fails the load).  Exact repeats of
    a row are dropped; rows without a key are quarantined under ``output/quarantine/<table>``
    with a ``reject_reason``; the rest are written to ``output/<table>``.  Returns the load
    report ``(table_name, rows_read, rows_written, rows_rejected)``; repeats count in neither
    written nor rejected rows.

    Per table, the input is grouped once by all columns (a shuffle that also removes repeats);
    the grouped result is written as a staging table, and the clean table, the quarantine and
    the report are all derived from that staging table.
    """
    reports = []
    for name in schemas.RAW_TABLES:
        df = read_table(spark, location, name)
        key = schemas.TABLE_KEYS[name]
        staging = os.path.join(output, "_staging", name)
        df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).write.mode("overwrite").parquet(staging)
        grouped = spark.read.parquet(staging)
        keyed = F.col(key).isNotNull()
        grouped.where(keyed).drop("_copies").write.mode("overwrite").parquet(os.path.join(output, name))
        (grouped.where(~keyed).drop("_copies")
         .withColumn("reject_reason", F.lit(f"{key} is null"))
         .write.mode("overwrite").parquet(os.path.join(output, "quarantine", name)))
        reports.append(grouped.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
            F.count_if(keyed).alias("rows_written"),
            F.count_if(~keyed).alias("rows_rejected")))
    report = reduce(DataFrame.unionByName, reports)
    report_path = os.path.join(output, "_load_report")
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def ingest_travel_tables(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return ingest_tables(spark, location, fresh_path(spark, "ingested"))
