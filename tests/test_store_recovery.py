"""Stores after a crash, a rerun or many batches, and jobs on small made-up logs."""

import base64
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crowdline.operators import sinks
from crowdline.operators.aggregates import latest_per_zone, minute_stats
from crowdline.plans import ordered, streams, zones
from crowdline.schemas import MESSAGE_SCHEMA
from crowdline.streaming import jobs
from tests.conftest import data_dir


def _folder():
    return tempfile.mkdtemp(prefix="run-")


@pytest.mark.parametrize("partition", [None, "date"])
def test_upsert_replayed_after_a_crash_loses_no_row(spark, monkeypatch, partition):
    target = os.path.join(_folder(), "t")
    schema = "k int, v string, date string"
    sinks.upsert(spark, spark.createDataFrame([(1, "a", "d1"), (2, "b", "d1"), (3, "c", "d2")], schema),
                 target, ("k",), partition)
    new = spark.createDataFrame([(2, "B", "d1"), (4, "D", "d1")], schema)
    replace = sinks._replace

    def crash(rows, path, column):
        # The old rows are gone and the new ones only half written.
        replace(rows.where("k = 4"), path, column)
        raise RuntimeError("lost the driver")

    monkeypatch.setattr(sinks, "_replace", crash)
    with pytest.raises(RuntimeError):
        sinks.upsert(spark, new, target, ("k",), partition)
    monkeypatch.setattr(sinks, "_replace", replace)
    sinks.upsert(spark, new, target, ("k",), partition)
    got = sorted((r.k, r.v, str(r.date)) for r in spark.read.parquet(target).collect())
    assert got == [(1, "a", "d1"), (2, "B", "d1"), (3, "c", "d2"), (4, "D", "d1")]
    assert os.listdir(os.path.dirname(target)) == ["t"]


def test_seeding_zones_twice_changes_nothing(spark):
    root, target = data_dir("odd"), f"{_folder()}/zones"
    once = sorted(map(repr, zones.seed_zones(spark, root, target).collect()))
    assert sorted(map(repr, zones.seed_zones(spark, root, target).collect())) == once
    assert len(once) == spark.read.parquet(f"{root}/zones.parquet").select("camera_id", "id_zone").distinct().count()


def test_minute_statistics_shuffle_once(spark):
    readings = spark.read.parquet(f"{data_dir('odd')}/readings.parquet")
    plan = minute_stats(readings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def _log(spark, rows):
    """A log of made-up messages: topic, offset and payload text."""
    root = _folder()
    at = dt.datetime(2024, 3, 4, 9, tzinfo=dt.timezone.utc)
    (spark.createDataFrame([(b"cam-0101", value, topic, 0, offset, at) for topic, offset, value in rows],
                           MESSAGE_SCHEMA).write.parquet(f"{root}/messages.parquet"))
    return root


def test_latest_entries_of_a_batch_replace_stored_ones(spark):
    root = data_dir("odd")
    merged = {(r.camera_id, r.id_zone): r for r in streams.merge_latest_state(spark, root).collect()}
    stored = {(r.camera_id, r.id_zone): r
              for r in latest_per_zone(spark.read.parquet(f"{root}/readings.parquet")).collect()}
    batch = {(r.camera_id, r.id_zone): r for r in jobs.latest_from_messages(ordered.valid(spark, root)).collect()}
    assert merged == stored | batch


def test_rows_join_the_stored_ones_of_their_minute(spark):
    store = f"{_folder()}/store"
    schema = "camera_id long, minute timestamp, n int"
    eight, nine = dt.datetime(2024, 3, 4, 8, 15), dt.datetime(2024, 3, 4, 9, 15)

    def touched(batch, *rows):
        return jobs._rows_of_touched_minutes(spark.createDataFrame(rows, schema), store, batch)

    assert touched(0).count() == 0
    assert touched(1, (101, eight, 1), (101, nine, 2), (None, eight, 3)).count() == 3
    late = touched(2, (101, eight, 4))
    assert sorted(r.n for r in late.collect()) == [1, 4]
    assert late.columns == ["camera_id", "minute", "n"]
    # Other hours are not read.
    assert "hour#" in late._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    # A replay of a batch stores its rows once.
    assert touched(2, (101, eight, 4)).count() == 2


def _log(spark, minutes):
    """A made-up log of one camera: a message for each of the minutes, in order."""
    rows = [(b"cam-0101", f"{{'time': '2024-03-04 08:{minute:02d}:00', 'zone_1': {i}}}".encode(), "zone-counts", 0, i,
             dt.datetime(2024, 3, 4, 8, minute)) for i, minute in enumerate(minutes)]
    root = _folder()
    columns = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    (spark.createDataFrame(rows, columns).select(*MESSAGE_SCHEMA.fieldNames())
     .write.parquet(f"{root}/messages.parquet"))
    return root


def test_runs_are_cut_once(spark, monkeypatch):
    root, cut = _log(spark, [1, 1, 2, 2, 3]), spark.sparkContext.accumulator(0)
    with_runs = jobs.win.with_runs

    def count(offset):
        cut.add(1)
        return offset

    monkeypatch.setattr(jobs.win, "with_runs", lambda valid: with_runs(valid).withColumn(
        "offset", F.udf(count, "long", useArrow=False)("offset")))
    stored = streams.stream_minute_runs(spark, root).collect()
    assert sorted((r.run_start, r.n_messages, r.total) for r in stored) == [(0, 2, 1), (2, 2, 5)]
    assert cut.value == 5


def test_messages_of_a_new_log_are_read_into_runs_once(spark, monkeypatch):
    root, read = _log(spark, [1, 1, 2, 2, 3]), spark.sparkContext.accumulator(0)
    unprocessed = jobs.unprocessed

    def count(offset):
        read.add(1)
        return True

    monkeypatch.setattr(jobs, "unprocessed", lambda messages, processed: unprocessed(messages, processed).where(
        F.udf(count, "boolean", useArrow=False)("offset")))
    assert streams.stream_minute_runs(spark, root).count() == 2
    assert read.value == 5


def test_a_partition_gets_few_files(spark):
    hours = [dt.datetime(2024, 3, day, 8, 15) for day in (4, 5)]
    rows = spark.createDataFrame([(i, hours[i % 2], i) for i in range(80)], "camera_id long, minute timestamp, n int")
    root = _folder()
    jobs._rows_of_touched_minutes(rows.repartition(8), f"{root}/store", 0)
    sinks.upsert(spark, rows.withColumn("date", F.to_date("minute")).repartition(8), f"{root}/table", ("camera_id",), "date")
    for written in ("store", "table"):
        assert sum(name.endswith(".parquet") for _, _, names in os.walk(f"{root}/{written}") for name in names) == 2
