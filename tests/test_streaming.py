"""Streaming jobs: files arrive in several batches, the query is stopped and restarted from its
checkpoint, and the final tables must equal a batch computation over all rows."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.compare import compare
from voyagelens.plans.oracles import reference_sql
from voyagelens.streaming import jobs as SJ

SQL = reference_sql()


@pytest.fixture(scope="module")
def arrival_files(data_dir):
    """The odd data set's sessions (copies and late rows included) cut into four files in
    arrival order."""
    table = pq.read_table(os.path.join(data_dir, "odd", "sessions.parquet"))
    folder = tempfile.mkdtemp(prefix="arrivals-")
    step = (table.num_rows + 3) // 4
    paths = []
    for i in range(4):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _run_in_two_stages(spark, arrival_files, runner):
    source = tempfile.mkdtemp(prefix="inbox-")
    root = tempfile.mkdtemp(prefix="stream-")
    table, checkpoint = SJ.layout(root)
    for path in arrival_files[:2]:
        shutil.copy(path, source)
    runner(spark, source, table, checkpoint, max_files_per_trigger=1)
    for path in arrival_files[2:]:
        shutil.copy(path, source)
    runner(spark, source, table, checkpoint, max_files_per_trigger=1)
    # a restart with nothing new must not change the result
    return runner(spark, source, table, checkpoint, max_files_per_trigger=1), source


@pytest.mark.parametrize("name,runner", [
    ("streaming_session_dedup", SJ.dedup_sessions_to_table),
    ("streaming_user_activity", SJ.user_activity_to_table),
    ("streaming_trip_status_upsert", SJ.trip_status_to_table),
    ("streaming_monthly_sessions", SJ.monthly_sessions_to_table),
])
def test_restarted_stream_equals_batch(spark, arrival_files, data_dir, name, runner):
    result, _ = _run_in_two_stages(spark, arrival_files, runner)
    problems = compare(result, os.path.join(data_dir, "odd"), SQL[name])
    assert not problems, problems


def test_late_copy_in_a_later_batch_is_not_appended_twice(spark, data_dir):
    import pyarrow as pa

    sessions = pq.read_table(os.path.join(data_dir, "odd", "sessions.parquet"))
    first = sessions.slice(0, 3)
    ids = first.column("session_id").to_pylist()
    source = tempfile.mkdtemp(prefix="inbox-")
    table, checkpoint = SJ.layout(tempfile.mkdtemp(prefix="stream-"))
    pq.write_table(first, os.path.join(source, "a.parquet"))
    SJ.dedup_sessions_to_table(spark, source, table, checkpoint)
    # the second file repeats the first rows and brings one late, new session
    late = sessions.filter(pa.compute.invert(pa.compute.is_in(sessions.column("session_id"),
                                                                 value_set=pa.array(ids)))).slice(0, 1)
    pq.write_table(pa.concat_tables([first, late]), os.path.join(source, "b.parquet"))
    result = SJ.dedup_sessions_to_table(spark, source, table, checkpoint)
    got = [r["session_id"] for r in result.collect()]
    assert sorted(got) == sorted(set(ids) | set(late.column("session_id").to_pylist()))
