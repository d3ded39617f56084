"""A keyed table kept as the rows that each batch changes.

Every batch writes its changed rows to a folder of its own, and readers take the newest row of each key.
A batch that runs again after a failure adds the same rows once more, which changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def _folder(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch_id={batch_id}")


def has_batch(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether the rows of a batch are completely written."""
    return path_exists(spark, os.path.join(_folder(table, batch_id), "_SUCCESS"))


def write_changes(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store the new rows of all keys that a batch changes; later batches have larger ids."""
    rows.write.mode("append").parquet(_folder(table, batch_id))


def latest_rows(spark: SparkSession, table: str, key: str, schema: T.StructType) -> DataFrame:
    """The newest row of each key; no rows before the first batch.

    Each task first keeps its own newest row per key, so a key that changes in every batch costs little.
    """
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(table)
    return (rows.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*schema.fieldNames()), "batch_id").alias("row"))
            .select("row.*"))
