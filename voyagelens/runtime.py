"""Session, storage and planning helpers shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC wall-clock times, ANSI arithmetic, and adaptive execution so
# that joins whose build side turns out small become broadcasts at run time, skewed join partitions
# (one user may own a third of all sessions) are split, and small shuffle partitions are merged.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication keeps every key seen; RocksDB holds that state on local disk
    # rather than on the JVM heap, and uploads only changes at each checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


MIB = 1024 * 1024


def sizing_conf(input_bytes: int, split_bytes: int = 256 * MIB, broadcast_bytes: int = 64 * MIB) -> dict:
    """Settings sized for a run reading about ``input_bytes`` of Parquet.

    * Scan tasks read ``split_bytes`` each, and adaptive execution aims shuffle partitions at
      the same size, so every task's working set fits executor memory.
    * The initial shuffle partition count is the input size over the split size (the
      de-duplication shuffle moves nearly the whole sessions table); adaptive execution merges
      partitions that turn out smaller.  100 TB gives about 400,000 partitions.
    * A join partition counts as skewed above four times the median and one split, so a user
      holding a third of all sessions is cut into split-sized pieces.
    * Broadcasts stay below ``broadcast_bytes`` of measured size.
    """
    partitions = max(8, -(-int(input_bytes) // split_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(split_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }


def build_session(app_name: str = "voyagelens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``input_bytes`` (the size of the tables a run reads) adds :func:`sizing_conf`;
    ``shuffle_partitions`` and ``extra`` override single settings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if input_bytes:
        conf.update(sizing_conf(input_bytes))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, stream checkpoints and exports.

    It is the cluster's ``spark.checkpoint.dir``.  Only a single-machine (``local``) session
    without that setting gets a fresh temporary folder, which is then recorded in the setting
    so every later job of the session shares it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="voyagelens-")
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location below the work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stage(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    This cuts the lineage of a result that several later jobs reuse: a lost executor costs a
    re-read of Parquet, not a recomputation of every join before it, and readers get column
    pruning and filter pushdown on the staged table.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("error").option("compression", compression).parquet(path)
    return spark.read.parquet(path)


def one_row(df: DataFrame) -> dict:
    """Evaluate a global aggregate (exactly one row) and return it as a dict."""
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    return rows[0].asDict()
