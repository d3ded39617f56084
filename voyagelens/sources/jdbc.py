"""Relational databases over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_database(spark: SparkSession, url: str, table: str, *, properties: dict | None = None,
                  date_columns: list[str] | None = None, partition_column: str | None = None,
                  lower_bound: int | None = None, upper_bound: int | None = None,
                  num_partitions: int | None = None, schema=None) -> DataFrame:
    """Load a table or a parenthesised query from a database.

    Connection options (user, password, driver, fetch size) come from the caller, never from
    code.  With ``partition_column`` and bounds the read is split into ``num_partitions``
    parallel range queries.  ``date_columns`` are parsed to dates when the database returns
    them as text.  Timestamps are read as wall-clock (zone-less) values.  With ``schema`` the
    result is cast to the declared column types and ordered like it.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions or 1))
    df = reader.load()
    df = df.toDF(*[c.lower() for c in df.columns])
    for c in date_columns or []:
        name = c.lower()
        if name in df.columns and dict(df.dtypes)[name] == "string":
            df = df.withColumn(name, F.to_date(name))
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def write_database(df: DataFrame, url: str, table: str, *, properties: dict | None = None,
                   mode: str = "overwrite") -> None:
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
