"""Occupancy jobs: detections and frames to zone counts, statistics and
producer messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.functions.payloads import encode_payload
from crowdline.plans.messages import _payload_sql
from crowdline.functions.times import minute_start
from crowdline.operators import spatial
from crowdline.operators.aggregates import long_stats
from crowdline.operators.joins import small_side
from crowdline.operators.sinks import null_safe_anti_join, publish_messages, write_parquet
from crowdline.schemas import TWELVE_ZONES
from crowdline.session import scratch_path
from crowdline.sources.tables import read_table


def _tables(spark: SparkSession, root: str, *names: str):
    return [read_table(spark, root, n) for n in names]


def person_detections(spark: SparkSession, root: str) -> DataFrame:
    """Confident person detections only."""
    return spatial.filter_detections(read_table(spark, root, "detections"))


def assign_zones(spark: SparkSession, root: str) -> DataFrame:
    """Each detection paired with every zone containing its anchor."""
    return spatial.assign_zones(*_tables(spark, root, "detections", "frames", "zones", "cameras"))


def frame_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """People per frame and zone in long form, zeros included."""
    frames, dets, zones, cameras = _tables(spark, root, "frames", "detections", "zones", "cameras")
    counts = spatial.frame_zone_counts(frames, dets, zones, cameras)
    return counts.select("frame_id", "camera_id", "id_zone", "count")


def frame_occupancy(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One wide reading per frame, written to the readings folder and read back."""
    frames, dets, zones, cameras = _tables(spark, root, "frames", "detections", "zones", "cameras")
    wide = spatial.frame_occupancy(frames, dets, zones, cameras)
    target = target or scratch_path(spark, "frame-readings")
    write_parquet(wide, target)
    return spark.read.parquet(target)


def occupancy_minute_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per camera, minute and zone statistics of per-frame counts."""
    frames, dets, zones, cameras = _tables(spark, root, "frames", "detections", "zones", "cameras")
    counts = spatial.frame_zone_counts(frames, dets, zones, cameras)
    return long_stats(counts.withColumn("time", minute_start("time")),
                      ("camera_id", "time", "id_zone"), "count")


def detection_checks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Quarantine detection rows that fail validation; clean rows apart."""
    dets, frames, cameras = _tables(spark, root, "detections", "frames", "cameras")
    target = target or scratch_path(spark, "detection-checks")
    write_parquet(spatial.detection_problems(dets, frames, cameras), f"{target}/quarantine")
    problems = spark.read.parquet(f"{target}/quarantine")
    # Flagged rows often hold nulls (no confidence, no box), so they are
    # matched null-safely when set apart from the clean rows.
    clean = null_safe_anti_join(dets, problems.select(*spatial.DETECTION_COLUMNS), spatial.DETECTION_COLUMNS)
    write_parquet(clean, f"{target}/clean")
    return problems


def occupancy_messages(wide: DataFrame, cameras: DataFrame) -> DataFrame:
    """Per-frame wide counts as producer messages keyed by camera code."""
    codes = small_side(cameras.select("camera_id", "code"))
    return wide.join(codes, "camera_id", "left").select(
        "frame_id", "camera_id", F.encode("code", "US-ASCII").alias("key"),
        encode_payload(F.col("time"), TWELVE_ZONES).alias("value"))


def publish_frame_occupancy(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Count people per frame and zone and publish one message per frame."""
    frames, dets, zones, cameras = _tables(spark, root, "frames", "detections", "zones", "cameras")
    out = occupancy_messages(spatial.frame_occupancy(frames, dets, zones, cameras), cameras)
    target = target or scratch_path(spark, "frame-messages")
    publish_messages(out, target, order=("frame_id",), by=("camera_id",))
    return spark.read.parquet(target).select("frame_id", "key", "value")


def people_heatmap(spark: SparkSession, root: str, cell: int = 120) -> DataFrame:
    """Where people stand in each camera's frame, and how many stand outside every
    zone, for drawing and correcting the zones."""
    return spatial.people_cells(*_tables(spark, root, "frames", "detections", "zones", "cameras"), cell=cell)


PERSON_DETECTIONS_SQL = "SELECT * FROM detections WHERE class_id = 0 AND confidence > 0.5"


# --- SQL (DuckDB dialect) for the occupancy results.  Zones are unnested
# into edges and joined with anchor points; a point is inside when it lies
# on an edge, or when an odd number of edges cross the ray towards +x.

def _anchors_sql(source: str) -> str:
    return f"""
SELECT row_number() OVER () AS rid, d.*, f.camera_id,
       CAST(ceil(least(greatest((d.x1 + d.x2) / 2, 0), c.width)) AS BIGINT) AS px,
       CAST(ceil(least(greatest(d.y2, 0), c.height)) AS BIGINT) AS py
FROM {source} d JOIN frames f ON f.frame_id = d.frame_id JOIN cameras c ON c.camera_id = f.camera_id
WHERE d.x1 IS NOT NULL AND d.y1 IS NOT NULL AND d.x2 IS NOT NULL AND d.y2 IS NOT NULL
"""


_EDGES_SQL = """
SELECT camera_id, id_zone, polygon[i].x::BIGINT AS ax, polygon[i].y::BIGINT AS ay,
       polygon[CASE WHEN i = len(polygon) THEN 1 ELSE i + 1 END].x::BIGINT AS bx,
       polygon[CASE WHEN i = len(polygon) THEN 1 ELSE i + 1 END].y::BIGINT AS by
FROM (SELECT DISTINCT camera_id, id_zone, polygon FROM zones WHERE polygon IS NOT NULL) z,
     generate_series(1, len(polygon)) t(i)
"""

_INSIDE_SQL = """
SELECT a.rid, e.id_zone
FROM a JOIN e ON a.camera_id = e.camera_id
GROUP BY a.rid, e.id_zone
HAVING bool_or((e.bx - e.ax) * (a.py - e.ay) - (e.by - e.ay) * (a.px - e.ax) = 0
               AND a.px BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
               AND a.py BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))
    OR sum(CASE WHEN (e.ay > a.py) <> (e.by > a.py)
                 AND a.px < e.ax + (a.py - e.ay) * (e.bx - e.ax) / (e.by - e.ay) THEN 1 ELSE 0 END) % 2 = 1
"""

ASSIGN_ZONES_SQL = f"""
WITH a AS ({_anchors_sql('detections')}), e AS ({_EDGES_SQL}), p AS ({_INSIDE_SQL})
SELECT a.frame_id, a.class_id, a.confidence, a.x1, a.y1, a.x2, a.y2, a.camera_id, p.id_zone
FROM a JOIN p ON p.rid = a.rid
"""

_COUNTED_SQL = """(SELECT DISTINCT * FROM detections WHERE class_id = 0 AND confidence > 0.5)"""

_LONG_COUNTS_SQL = f"""
WITH a AS ({_anchors_sql(_COUNTED_SQL)}), e AS ({_EDGES_SQL}), p AS ({_INSIDE_SQL}),
     zk AS (SELECT DISTINCT camera_id, id_zone FROM zones),
     hit AS (SELECT a.frame_id, p.id_zone, a.rid FROM a JOIN p ON p.rid = a.rid)
SELECT f.frame_id, f.camera_id, f.time, zk.id_zone, count(hit.rid) AS count
FROM frames f JOIN zk ON zk.camera_id = f.camera_id
LEFT JOIN hit ON hit.frame_id = f.frame_id AND hit.id_zone = zk.id_zone
GROUP BY f.frame_id, f.camera_id, f.time, zk.id_zone
"""

FRAME_ZONE_COUNTS_SQL = f"SELECT frame_id, camera_id, id_zone, count FROM ({_LONG_COUNTS_SQL}) l"

FRAME_OCCUPANCY_SQL = f"""
SELECT f.frame_id, f.camera_id, f.time,
       {", ".join(f"max(CASE WHEN l.id_zone = {n} THEN l.count END) AS zone_{n}" for n in range(1, 13))}
FROM frames f LEFT JOIN ({_LONG_COUNTS_SQL}) l ON l.frame_id = f.frame_id
GROUP BY f.frame_id, f.camera_id, f.time
"""

OCCUPANCY_MINUTE_STATS_SQL = f"""
SELECT camera_id, date_trunc('minute', time) AS time, id_zone,
       min(count)::DOUBLE AS min, max(count)::DOUBLE AS max, avg(count)::DOUBLE AS mean, sum(count)::DOUBLE AS total
FROM ({_LONG_COUNTS_SQL}) l
GROUP BY camera_id, date_trunc('minute', time), id_zone
"""

DETECTION_CHECKS_SQL = """
WITH m AS (SELECT frame_id, class_id, confidence, x1, y1, x2, y2, count(*) AS copies
           FROM detections GROUP BY ALL),
     k AS (SELECT f.frame_id, c.width, c.height FROM frames f LEFT JOIN cameras c ON c.camera_id = f.camera_id),
     r AS (SELECT m.*, list_sort(list_filter([
              CASE WHEN k.frame_id IS NULL THEN 'unknown_frame' END,
              CASE WHEN m.x1 IS NULL OR m.y1 IS NULL OR m.x2 IS NULL OR m.y2 IS NULL THEN 'no_box' END,
              CASE WHEN k.frame_id IS NOT NULL AND m.x1 IS NOT NULL AND m.y1 IS NOT NULL AND m.x2 IS NOT NULL
                        AND m.y2 IS NOT NULL AND (m.x1 < 0 OR m.y1 < 0 OR m.x2 > k.width OR m.y2 > k.height)
                   THEN 'outside_frame' END,
              CASE WHEN m.confidence IS NULL THEN 'no_confidence' END,
              CASE WHEN m.copies > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS reasons
           FROM m LEFT JOIN k ON k.frame_id = m.frame_id)
SELECT * FROM r WHERE len(reasons) > 0
"""

PUBLISH_FRAME_OCCUPANCY_SQL = f"""
SELECT o.frame_id, encode(c.code) AS key, encode({_payload_sql(12, "o.")}) AS value
FROM ({FRAME_OCCUPANCY_SQL}) o LEFT JOIN cameras c ON c.camera_id = o.camera_id
"""

PEOPLE_HEATMAP_SQL = f"""
WITH a AS ({_anchors_sql(_COUNTED_SQL)}), e AS ({_EDGES_SQL}), p AS ({_INSIDE_SQL})
SELECT camera_id, (px // 120)::INTEGER AS cell_x, (py // 120)::INTEGER AS cell_y, count(*) AS n_people,
       count(*) FILTER (WHERE rid NOT IN (SELECT rid FROM p)) AS n_unzoned
FROM a GROUP BY ALL
"""
