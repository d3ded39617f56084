"""The keyed table of changed rows: the newest row of each key counts, and a batch may be written twice."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from voyagelens.streaming.tables import has_batch, latest_rows, write_changes

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


@pytest.fixture
def table():
    return os.path.join(tempfile.mkdtemp(prefix="changes-"), "t")


def _state(spark, table):
    return sorted(map(tuple, latest_rows(spark, table, "k", SCHEMA).collect()))


def test_newest_row_of_each_key(spark, table):
    assert _state(spark, table) == []
    for batch, rows in enumerate([[(k, "a") for k in range(50)], [(5, "b"), (500, "new")], [], [(5, None), (6, "c")]]):
        write_changes(spark.createDataFrame(rows, SCHEMA), table, batch)
    want = {k: "a" for k in range(50)} | {500: "new", 5: None, 6: "c"}
    assert _state(spark, table) == sorted(want.items())


def test_a_batch_written_twice_changes_nothing(spark, table):
    for batch, rows in ((0, [(1, "a"), (2, "a")]), (1, [(1, "x"), (9, "y")]), (1, [(1, "x"), (9, "y")])):
        write_changes(spark.createDataFrame(rows, SCHEMA), table, batch)
    assert _state(spark, table) == [(1, "x"), (2, "a"), (9, "y")]
    assert has_batch(spark, table, 1) and not has_batch(spark, table, 2)
