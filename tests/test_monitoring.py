"""Stretches, weighted means and the comparison of stores, against plain replays."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from crowdline.plans import history, messages, monitoring
from tests.conftest import data_dir

START = datetime(2024, 3, 4, 8)


def points(spark, *rows):
    """(key, seconds after the start, count) rows."""
    return spark.createDataFrame([(k, START + timedelta(seconds=s), 1, c) for k, s, c in rows],
                                 "k int, time timestamp, n long, peak long")


def test_uptime_of_the_stored_log(spark):
    root = data_dir("odd")
    times = defaultdict(list)
    for r in messages.decode_messages(spark, root).where("error IS NULL AND camera_id IS NOT NULL").collect():
        times[r.camera_id].append(r.time)
    expected = []
    for camera, found in times.items():
        found.sort()
        start = before = None
        for time in found:
            gap = (time - before).total_seconds() if before else None
            if gap is None or gap > 60:
                start = time
                expected.append([camera, time, time, 0, gap])
            expected[-1][2], before = time, time
            expected[-1][3] += 1
        assert start
    assert sorted(map(list, monitoring.camera_uptime(spark, root).collect())) == sorted(expected)


def test_crowding_in_the_stored_log(spark):
    root = data_dir("odd")
    peaks = {}
    for r in messages.message_records(spark, root).where("camera_id IS NOT NULL AND id_zone IS NOT NULL").collect():
        key = (r.camera_id, r.id_zone, r.time)
        peaks[key] = max(peaks.get(key, 0), r["count"])
    expected, before = [], None
    for (camera, zone, time), peak in sorted(peaks.items()):
        if peak >= 10:
            if before and before[:2] == (camera, zone) and before[3] and (time - before[2]).total_seconds() <= 60:
                expected[-1][3:] = [time, expected[-1][4] + 1, max(expected[-1][5], peak)]
            else:
                expected.append([camera, zone, time, time, 1, peak])
        before = (camera, zone, time, peak >= 10)
    assert sorted(map(list, monitoring.crowding_episodes(spark, root).collect())) == expected


def test_weighted_means_by_hand(spark, tmp_path):
    # Ten people for 100 s, then none for 300 s, and two from 100 s before nine o'clock.
    rows = [("a", 1, START, 10, 1), ("b", 1, START + timedelta(seconds=100), 0, 1), ("b", 1, START + timedelta(seconds=100), 0, 1),
            ("c", 1, START + timedelta(seconds=3500), 1, 1), ("d", 1, START + timedelta(seconds=3500), 3, 1), ("e", 1, START, 5, None)]
    spark.createDataFrame(rows, "id_record string, camera_id long, time timestamp, client_count long, id_zone int") \
        .write.parquet(f"{tmp_path}/records.parquet")
    found = sorted(monitoring.time_weighted_occupancy(spark, str(tmp_path)).collect())
    assert [tuple(r)[2:] for r in found] == [
        (START, 500.0, 1200.0, 2.4), (START + timedelta(hours=1), 200.0, 400.0, 2.0)]


def test_lookup_by_id_skips_row_groups(spark, tmp_path):
    rows = spark.range(200_000).select(
        F.md5(F.col("id").cast("string")).alias("id_record"), F.lit(1).cast("long").alias("camera_id"),
        F.lit(None).cast("timestamp").alias("time"), F.col("id").alias("client_count"), F.lit(1).alias("id_zone"))
    history.store_by_id(rows, f"{tmp_path}/by-id")
    wanted = [r.id_record for r in rows.limit(25).collect()]
    found = history.read_records_by_id(spark, f"{tmp_path}/by-id", [*wanted, wanted[0], "unknown"])
    assert sorted(r.id_record for r in found.collect()) == sorted(wanted)
    # The files hold ranges of ids that do not overlap, so one file holds an id.
    one = history.read_records_by_id(spark, f"{tmp_path}/by-id", wanted[:1])
    ranges = (spark.read.parquet(f"{tmp_path}/by-id").groupBy(F.col("_metadata.file_path"))
              .agg(F.min("id_record").alias("low"), F.max("id_record").alias("high")).orderBy("low").collect())
    assert len(ranges) > 1
    assert all(a.high < b.low for a, b in zip(ranges, ranges[1:]))
    assert "PushedFilters" in one._jdf.queryExecution().toString() and "EqualTo(id_record" in one._jdf.queryExecution().toString()


def test_second_setup_changes_nothing(spark):
    root, database = data_dir("odd"), f"setup_{os.getpid()}"
    first = sorted(history.setup_warehouse(spark, root, database).collect(), key=str)
    assert sorted(history.setup_warehouse(spark, root, database).collect(), key=str) == first
    assert {r.table_name for r in first} == {"zones", "records", "stats"}
