"""CSV export and import, and restartable snapshots of marts."""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Only these settings together keep every value: NULL is an empty field and an empty text a quoted one;
# edge spaces and carriage returns stay.
_CSV = {"header": True, "escape": '"', "encoding": "UTF-8", "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False, "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# What the reader takes for NULL in memory; it never stands in a file.
_NULL = "\u0000NULL\u0000"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """UTF-8 CSV with a header row in the new folder ``path``, from which :func:`read_csv` restores every value.

    Quotes are doubled, and text with commas, quotes or line breaks is quoted.  Times without a zone have as many
    digits after the second as they need, up to six.  ``single_file`` coalesces to one part file (only for small
    exports).
    """
    out = df.withColumns({name: df[name].cast("string") for name, kind in df.dtypes if kind == "timestamp_ntz"})
    out = out.coalesce(1) if single_file else out
    out.write.options(**_CSV, nullValue="", emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV with a header row using a declared schema (no inference pass).

    Quoted fields may span lines, so each file is read by one task; a folder written by
    :func:`write_csv` has one file per task that wrote it.  An unquoted empty field is NULL and a quoted
    empty field ``""`` is the empty string.  A field that does not fit its type is an error.
    """
    return (spark.read.schema(schema).options(**_CSV, enforceSchema=False, multiLine=True, mode="FAILFAST",
                                              nullValue=_NULL, emptyValue="").csv(path))


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when a file below ``paths`` is added, removed or written again.

    Reads names, sizes and times of the files, not their contents.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    state = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(F.count("file"), F.bit_xor("file")).first()
    return f"{state[0]}-{(state[1] or 0) & (1 << 64) - 1:016x}"


def complete_versions(spark: SparkSession, path: str) -> tuple[int, int]:
    """Highest number of a completely written version below ``path``, and of any version; 0 if none.

    A version is complete when the committer wrote its success marker.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    numbers = sorted((int(n) for n in names if n.isdigit()), reverse=True)
    complete = next((n for n in numbers if fs.exists(hadoop.Path(os.path.join(path, str(n), "_SUCCESS")))), 0)
    return complete, max(numbers, default=0)


def snapshot(spark: SparkSession, build: Callable[[], DataFrame], path: str, refresh: bool = False) -> DataFrame:
    """The newest complete version of the table below ``path``; builds and stores one if there is none.

    ``refresh`` builds a new version.  Each version has a folder of its own, which counts only from the moment
    its write is committed: readers keep the last complete version until then, also if a run stops midway.
    """
    complete, highest = complete_versions(spark, path)
    if refresh or not complete:
        complete = highest + 1
        build().write.mode("error").parquet(os.path.join(path, str(complete)))
    return spark.read.parquet(os.path.join(path, str(complete)))
