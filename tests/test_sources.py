"""Sources and sinks: CSV round trip with awkward text, snapshot reuse and rebuild, and the
declared-schema check."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from voyagelens.config import Settings
from voyagelens.plans import storage_jobs
from voyagelens.sources.files import input_state, read_csv, snapshot, write_csv
from voyagelens.sources.tables import SchemaMismatch, read_table

SCHEMA = "user_id bigint, final_group string, perk string"


def test_csv_round_trip_keeps_awkward_text(spark):
    rows = [
        (1, "vip", "Free lounge access, priority boarding"),
        (2, "groups", 'Say "hello" to 10% off'),
        (3, "family_on_vacation", "line one\nline two"),
        (4, "weekend_tripper", "Ünïcödé – café"),
        (5, None, None),
        (6, "business_booker", ""),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "perks")
    write_csv(df, path, single_file=True)
    back = read_csv(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "user_id,final_group,perk"


def test_snapshot_is_built_once_and_rebuilt_on_request(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "mart")
    calls = []

    def build(n):
        def run():
            calls.append(n)
            return spark.range(n)
        return run

    assert snapshot(spark, build(3), path).count() == 3
    assert snapshot(spark, build(5), path).count() == 3
    assert snapshot(spark, build(5), path, refresh=True).count() == 5
    assert calls == [3, 5]


def test_snapshot_stays_whole_when_a_refresh_stops_midway(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "mart")
    assert snapshot(spark, lambda: spark.range(3), path).count() == 3

    def stops():
        return spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id"))

    with pytest.raises(Exception, match="stopped"):
        snapshot(spark, stops, path, refresh=True)
    # a version whose files are there, but whose write was never committed
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(os.path.join(path, "8"))
    assert snapshot(spark, stops, path).count() == 3
    assert snapshot(spark, lambda: spark.range(4), path, refresh=True).count() == 4


def test_stored_mart_follows_settings_and_input(spark, data_dir):
    location = tempfile.mkdtemp(prefix="tables-")
    for name in ("users", "sessions", "flights", "hotels"):
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).write.parquet(os.path.join(location, f"{name}.parquet"))
    built = []

    def mart(settings=Settings()):
        return storage_jobs.stored(spark, location, "test", settings, lambda: built.append(1) or spark.range(len(built))).count()

    assert [mart(), mart(), mart(Settings(corrected=True)), mart()] == [1, 1, 2, 1]
    before = input_state(spark, [location])
    spark.read.parquet(os.path.join(data_dir, "odd", "flights.parquet")).write.mode("append").parquet(os.path.join(location, "flights.parquet"))
    assert input_state(spark, [location]) != before
    assert [mart(), mart()] == [3, 3]


def test_csv_keeps_every_value(spark):
    texts = [None, "", " ", "  both edges  ", "\t", "a,b", '"', '""', "\\", "\\n", "a\nb", "a\r\nb", "\r", "\n", "#x", "NULL", "null", "Ünïcödé 漢字 🙂", "NaN"]
    times = ["2023-01-05 10:11:12.123456", "2023-03-26 02:30:00", "1969-12-31 23:59:59.999999", None]
    rows = [(t, i, times[i % 4], 0.1 + i / 3 if i % 5 else float("inf")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "t string, i int, at string, x double").select(
        "t", "i", F.col("at").cast("timestamp_ntz").alias("at"), "x", F.col("at").cast("date").alias("day"),
        (F.col("i") * F.lit("0.01").cast("decimal(12,2)")).cast("decimal(12,2)").alias("money"), (F.col("i") % 2 == 0).alias("even"), F.col("t").alias("last"))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "mart")
    write_csv(df, path)
    assert sorted(read_csv(spark, path, df.schema).collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_times_have_only_the_digits_they_need(spark):
    df = spark.sql("SELECT id, CAST(at AS timestamp_ntz) AS at FROM VALUES (1, '2023-01-05 10:11:12'), (2, '2023-01-05 10:11:12.5') AS v(id, at)")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "times")
    write_csv(df, path, single_file=True)
    assert sorted(r["value"] for r in spark.read.text(path).collect()) == ["1,2023-01-05 10:11:12", "2,2023-01-05 10:11:12.5", "id,at"]
    assert sorted(read_csv(spark, path, df.schema).collect()) == sorted(df.collect())


def test_declared_schema_is_enforced(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="schema-")
    users = read_table(spark, os.path.join(data_dir, "sf0.001"), "users")
    users.withColumn("user_id", users["user_id"].cast("string")).write.parquet(os.path.join(folder, "users.parquet"))
    with pytest.raises(SchemaMismatch, match="user_id is string"):
        read_table(spark, folder, "users")
    users.drop("home_airport").write.parquet(os.path.join(folder, "missing", "users.parquet"))
    with pytest.raises(SchemaMismatch, match="missing home_airport"):
        read_table(spark, os.path.join(folder, "missing"), "users")
