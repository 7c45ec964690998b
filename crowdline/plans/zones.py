"""Jobs over the zone dimension and frame times: seeding, validation,
lookup keys and time rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.functions.times import epoch_seconds, utc_text
from crowdline.functions.zones import entity_key, zone_id_from_name
from crowdline.operators.joins import small_side
from crowdline.operators.sinks import upsert, write_parquet
from crowdline.session import scratch_path
from crowdline.sources.tables import read_table

ZONE_KEY = ("camera_id", "id_zone")


def distinct_zones(zones: DataFrame) -> DataFrame:
    """One row per ``(camera_id, id_zone)``; repeated loads left copies."""
    return zones.dropDuplicates(list(ZONE_KEY))


def seed_zones(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the zone dimension into the zones table by key (created on the
    first run), so a rerun leaves one row per camera and zone."""
    target = target or scratch_path(spark, "zones")
    rows = distinct_zones(read_table(spark, root, "zones"))
    upsert(spark, rows, target, ZONE_KEY)
    return spark.read.parquet(target)


def zone_name_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's id parsed from its name, and whether it agrees."""
    z = distinct_zones(read_table(spark, root, "zones"))
    parsed = zone_id_from_name(F.col("name_zone"))
    return z.select("camera_id", "id_zone", "name_zone", parsed.alias("parsed_id"),
                    F.coalesce(parsed == F.col("id_zone"), F.lit(False)).alias("matches"))


def zone_problems(zones: DataFrame, cameras: DataFrame) -> DataFrame:
    """Zones failing a check, with the sorted list of failed checks."""
    cams = small_side(cameras.select("camera_id", "width", "height"))
    z = distinct_zones(zones).join(cams, "camera_id", "left")
    p = F.col("polygon")
    outside = F.exists(p, lambda v: (v["x"] < 0) | (v["y"] < 0) | (v["x"] > F.col("width"))
                       | (v["y"] > F.col("height")))
    parsed = zone_id_from_name(F.col("name_zone"))
    checks = [
        F.when(p.isNull(), F.lit("null_polygon")),
        F.when(p.isNotNull() & (F.size(F.array_distinct(p)) < 3), F.lit("few_vertices")),
        F.when(F.col("width").isNull(), F.lit("unknown_camera")),
        F.when(F.col("width").isNotNull() & F.coalesce(outside, F.lit(False)), F.lit("outside_frame")),
        F.when(~F.coalesce(parsed == F.col("id_zone"), F.lit(False)), F.lit("name_mismatch")),
    ]
    reasons = F.array_sort(F.filter(F.array(*checks), lambda c: c.isNotNull()))
    return (z.select("camera_id", "id_zone", "name_zone", reasons.alias("reasons"))
             .where(F.size("reasons") > 0))


def zone_checks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Quarantine zones that fail validation, apart from the seeded ones."""
    target = target or scratch_path(spark, "zone-quarantine")
    write_parquet(zone_problems(read_table(spark, root, "zones"), read_table(spark, root, "cameras")), target)
    return spark.read.parquet(target)


def zone_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """The keyed store's lookup key ``zone:<camera>:<zone>`` per zone."""
    z = distinct_zones(read_table(spark, root, "zones"))
    return z.select(entity_key("zone", "camera_id", "id_zone").alias("key"),
                    "camera_id", "id_zone", "name_zone")


def format_frame_times(spark: SparkSession, root: str) -> DataFrame:
    """Frame times as wire-format text and epoch seconds, fractions dropped."""
    f = read_table(spark, root, "frames")
    return f.select("frame_id", utc_text("time").alias("time_text"), epoch_seconds("time").alias("epoch_s"))


SEED_ZONES_SQL = "SELECT DISTINCT * FROM zones"

ZONE_NAME_IDS_SQL = r"""
SELECT camera_id, id_zone, name_zone, parsed_id, COALESCE(parsed_id = id_zone, false) AS matches
FROM (SELECT DISTINCT camera_id, id_zone, name_zone,
             TRY_CAST(NULLIF(regexp_extract(name_zone, '^\s*(?i)zone_?([0-9]+)\s*$', 1), '') AS INTEGER) AS parsed_id
      FROM zones) z
"""

ZONE_LOOKUP_KEYS_SQL = """
SELECT DISTINCT 'zone:' || camera_id || ':' || id_zone AS key, camera_id, id_zone, name_zone FROM zones
"""

FORMAT_FRAME_TIMES_SQL = """
SELECT frame_id, strftime(time, '%Y-%m-%d %H:%M:%S') AS time_text,
       CAST(floor(epoch_us(time) / 1000000) AS BIGINT) AS epoch_s
FROM frames
"""

ZONE_CHECKS_SQL = r"""
WITH z AS (SELECT DISTINCT * FROM zones),
     r AS (SELECT z.camera_id, z.id_zone, z.name_zone, list_sort(list_filter([
              CASE WHEN z.polygon IS NULL THEN 'null_polygon' END,
              CASE WHEN z.polygon IS NOT NULL AND len(list_distinct(z.polygon)) < 3 THEN 'few_vertices' END,
              CASE WHEN c.camera_id IS NULL THEN 'unknown_camera' END,
              CASE WHEN c.camera_id IS NOT NULL AND list_bool_or(list_transform(z.polygon,
                   lambda v: v.x < 0 OR v.y < 0 OR v.x > c.width OR v.y > c.height)) THEN 'outside_frame' END,
              CASE WHEN NOT COALESCE(TRY_CAST(NULLIF(regexp_extract(z.name_zone, '^\s*(?i)zone_?([0-9]+)\s*$', 1), '')
                   AS INTEGER) = z.id_zone, false) THEN 'name_mismatch' END], lambda x: x IS NOT NULL)) AS reasons
           FROM z LEFT JOIN cameras c ON c.camera_id = z.camera_id)
SELECT * FROM r WHERE len(reasons) > 0
"""
