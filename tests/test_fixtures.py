"""Golden cases: the seven-zone layout's boundaries and the late-data rules."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from crowdline.operators import spatial
from crowdline.operators.aggregates import minute_stats

# The seven zones of the main layout on a 2160 x 3840 frame (y grows downward).
SEVEN_ZONE_LAYOUT = {
    1: [(540, 985), (1620, 985), (2160, 1920), (1620, 2855), (540, 2855), (0, 1920)],
    2: [(0, 1920), (540, 985), (0, 0)],
    3: [(1620, 985), (2160, 1920), (2160, 0)],
    4: [(540, 985), (0, 0), (2160, 0), (1620, 985)],
    5: [(0, 1920), (0, 3840), (540, 2855)],
    6: [(2160, 1920), (1620, 2855), (2160, 3840)],
    7: [(1620, 2855), (540, 2855), (0, 3840), (2160, 3840)],
}


def _layout(spark, width, height):
    zones = spark.createDataFrame(
        [(1, z, f"zone_{z}", [{"x": x, "y": y} for x, y in pts]) for z, pts in SEVEN_ZONE_LAYOUT.items()],
        "camera_id long, id_zone int, name_zone string, polygon array<struct<x:int,y:int>>")
    cameras = spark.createDataFrame([(1, "cam-0001", width, height)], "camera_id long, code string, width int, height int")
    return zones, cameras


def _zones_of(spark, points, width=2160, height=3840):
    zones, cameras = _layout(spark, width, height)
    frames = spark.createDataFrame([(i, 1, dt.datetime(2024, 1, 3, 13, 15)) for i in range(len(points))],
                                   "frame_id long, camera_id long, time timestamp")
    dets = spark.createDataFrame([(i, 0, 0.9, float(x - 20), float(y - 100), float(x + 20), float(y))
                                  for i, (x, y) in enumerate(points)],
                                 "frame_id long, class_id int, confidence double, x1 double, y1 double, x2 double, y2 double")
    pairs = spatial.assign_zones(dets, frames, zones, cameras).collect()
    out = {i: set() for i in range(len(points))}
    for r in pairs:
        out[r.frame_id].add(r.id_zone)
    return [out[i] for i in range(len(points))]


def test_points_inside_one_zone_each(spark):
    points = [(1080, 1920), (100, 1000), (2060, 1000), (1080, 400), (100, 2900), (2060, 2900), (1080, 3500)]
    assert _zones_of(spark, points) == [{z} for z in range(1, 8)]


def test_boundary_points_count_in_every_touching_zone(spark):
    assert _zones_of(spark, [(1080, 985), (540, 985), (0, 1920)]) == [{1, 4}, {1, 2, 4}, {1, 2, 5}]


def test_clipping_to_the_frame(spark):
    assert _zones_of(spark, [(3000, 100)], width=4000) == [set()]
    assert _zones_of(spark, [(3000, 100)]) == [{3}]


def test_empty_frames_and_weak_detections_give_zeros(spark):
    zones, cameras = _layout(spark, 2160, 3840)
    frames = spark.createDataFrame([(0, 1, dt.datetime(2024, 1, 3, 13, 15)), (1, 1, dt.datetime(2024, 1, 3, 13, 15))],
                                   "frame_id long, camera_id long, time timestamp")
    # Confidence exactly 0.5 and a confident non-person are both left out.
    dets = spark.createDataFrame([(0, 0, 0.5, 1060.0, 1820.0, 1100.0, 1920.0), (0, 2, 0.99, 1060.0, 1820.0, 1100.0, 1920.0)],
                                 "frame_id long, class_id int, confidence double, x1 double, y1 double, x2 double, y2 double")
    wide = spatial.frame_occupancy(frames, dets, zones, cameras).collect()
    assert len(wide) == 2
    for r in wide:
        assert [r[f"zone_{n}"] for n in range(1, 8)] == [0] * 7
        assert all(r[f"zone_{n}"] is None for n in range(8, 13))


def test_seven_zone_minute(spark):
    # The ten readings of one minute: three count patterns, second 5 absent.
    patterns = {"a": [8, 6, 3, 3, 2, 1, 8], "b": [10, 6, 3, 4, 2, 2, 8], "c": [9, 6, 2, 4, 1, 2, 9]}
    seconds = {"a": [0, 3, 8], "b": [1, 4, 9, 10], "c": [2, 6, 7]}
    rows = [(1, s, dt.datetime(2024, 1, 3, 13, 15, s % 60) + dt.timedelta(minutes=s // 60), *patterns[p])
            for p, ss in seconds.items() for s in ss]
    readings = spark.createDataFrame(rows, "camera_id long, seq long, time timestamp, " +
                                     ", ".join(f"zone_{n} long" for n in range(1, 8)))
    got = {r.id_zone: (r.min, r.max, round(r.mean, 1), r.total) for r in minute_stats(readings).collect()}
    assert got == {1: (8, 10, 9.1, 91), 2: (6, 6, 6.0, 60), 3: (2, 3, 2.7, 27), 4: (3, 4, 3.7, 37),
                   5: (1, 2, 1.7, 17), 6: (1, 2, 1.7, 17), 7: (8, 9, 8.3, 83)}


# Five messages arriving in this order, one per micro-batch; the fourth is late.
LATE_TIMELINE = ["2024-01-03 13:15:58", "2024-01-03 13:16:01", "2024-01-03 13:16:02",
                 "2024-01-03 13:15:59", "2024-01-03 13:17:00"]


def _timeline_table():
    base = dt.datetime(2024, 1, 3, 13, 20, tzinfo=dt.timezone.utc)
    rows = [{"key": b"cam-0101", "value": f"{{'time': '{t}', 'zone_1': {i}}}".encode(), "topic": "zone-counts",
             "partition": 0, "offset": i, "timestamp": base + dt.timedelta(seconds=i)}
            for i, t in enumerate(LATE_TIMELINE)]
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC"))])
    return [pa.Table.from_pylist([r], schema) for r in rows]
