"""Jobs over the wide ``readings`` table: statistics, reshaping, labels and
current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.functions.times import minute_start, utc_date, utc_text
from crowdline.functions.zones import camera_code
from crowdline.operators import aggregates as agg
from crowdline.operators.reshape import select_zones, unpivot_zones
from crowdline.schemas import SEVEN_ZONES
from crowdline.sources.tables import read_table


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def minute_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per camera, minute and zone: lowest, highest, mean and total count."""
    return agg.minute_stats(_readings(spark, root))


def wide_minute_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row per camera and minute with every zone's min, max, total, avg."""
    return agg.windowed_wide_stats(_readings(spark, root), duration=60)


def instant_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per camera, exact reading second and zone."""
    return agg.instant_stats(_readings(spark, root))


def window_stats(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """Per camera, tumbling window of ``seconds`` and zone."""
    return agg.window_stats(_readings(spark, root), duration=seconds)


def hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly occupancy per camera and zone."""
    return window_stats(spark, root, 3600)


def wide_stats(spark: SparkSession, root: str) -> DataFrame:
    """One wide summary row per camera over all its readings."""
    return agg.camera_wide_stats(_readings(spark, root))


def camera_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    """The per-camera summary in long form, one row per camera and zone."""
    return agg.camera_zone_stats(_readings(spark, root))


def unpivot_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings in long form: one row per reading row and zone."""
    return unpivot_zones(_readings(spark, root), SEVEN_ZONES)


def select_zones_job(spark: SparkSession, root: str, zones=("zone_1", "zone_3", "zone_7")) -> DataFrame:
    """Time and the requested zone columns; an unknown zone column fails."""
    return select_zones(_readings(spark, root), zones)


def latest_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """Batch current state: the last reading to arrive per camera and zone."""
    return agg.latest_per_zone(_readings(spark, root))


def archive_labels(spark: SparkSession, root: str) -> DataFrame:
    """The archive's batch label and folder for each camera-minute."""
    r = _readings(spark, root).where(F.col("time").isNotNull())
    grouped = (r.withColumn("minute", minute_start("time"))
                .groupBy("camera_id", "minute")
                .agg(F.count_distinct("seq").alias("n_readings")))
    return grouped.select(
        "camera_id", "minute",
        F.concat(F.lit("data_"), utc_text("minute", "yyyy-MM-dd_HH-mm-ss"), F.lit(".json")).alias("name"),
        F.concat(camera_code("camera_id"), F.lit("/"),
                 F.date_format(utc_date("minute"), "yyyy-MM-dd")).alias("folder"),
        "n_readings")


# --- The same results in SQL (DuckDB dialect), for checking the jobs. ---

_ZONE_CASE = ("CASE z.id_zone WHEN 1 THEN zone_1 WHEN 2 THEN zone_2 WHEN 3 THEN zone_3 "
              "WHEN 4 THEN zone_4 WHEN 5 THEN zone_5 WHEN 6 THEN zone_6 ELSE zone_7 END")
_ZONE_IDS = "(VALUES (1), (2), (3), (4), (5), (6), (7)) z(id_zone)"


def _long_stats_sql(time_expr: str) -> str:
    return f"""
SELECT camera_id, {time_expr} AS time, z.id_zone::INTEGER AS id_zone,
       min(v)::DOUBLE AS min, max(v)::DOUBLE AS max, avg(v)::DOUBLE AS mean, sum(v)::DOUBLE AS total
FROM (SELECT DISTINCT * FROM readings WHERE time IS NOT NULL) r
CROSS JOIN {_ZONE_IDS}
CROSS JOIN LATERAL (SELECT CAST({_ZONE_CASE} AS DOUBLE) AS v) x
GROUP BY camera_id, {time_expr}, z.id_zone
"""


MINUTE_STATS_SQL = _long_stats_sql("date_trunc('minute', r.time)")
INSTANT_STATS_SQL = _long_stats_sql("r.time")
HOURLY_STATS_SQL = _long_stats_sql("date_trunc('hour', r.time)")


def _wide_sql(keys: str, group: str, where: str) -> str:
    cols = ", ".join(
        f"min(zone_{n}) AS zone_{n}_min, max(zone_{n}) AS zone_{n}_max, "
        f"sum(zone_{n})::BIGINT AS zone_{n}_total, avg(zone_{n})::DOUBLE AS zone_{n}_avg"
        for n in range(1, 8))
    return f"SELECT {keys}, {cols} FROM (SELECT DISTINCT * FROM readings {where}) r GROUP BY {group}"


WIDE_MINUTE_STATS_SQL = _wide_sql("camera_id, date_trunc('minute', time) AS time",
                                  "camera_id, date_trunc('minute', time)", "WHERE time IS NOT NULL")
WIDE_STATS_SQL = _wide_sql("camera_id", "camera_id", "")

CAMERA_ZONE_STATS_SQL = f"""
SELECT camera_id, z.id_zone::INTEGER AS id_zone,
       min(v)::DOUBLE AS min, max(v)::DOUBLE AS max, avg(v)::DOUBLE AS mean, sum(v)::DOUBLE AS total
FROM (SELECT DISTINCT * FROM readings) r
CROSS JOIN {_ZONE_IDS}
CROSS JOIN LATERAL (SELECT CAST({_ZONE_CASE} AS DOUBLE) AS v) x
GROUP BY camera_id, z.id_zone
"""

UNPIVOT_READINGS_SQL = f"""
SELECT camera_id, seq, time, z.id_zone::INTEGER AS id_zone, CAST({_ZONE_CASE} AS DOUBLE) AS value
FROM readings CROSS JOIN {_ZONE_IDS}
"""

SELECT_ZONES_SQL = "SELECT camera_id, seq, time, zone_1, zone_3, zone_7 FROM readings"

LATEST_PER_ZONE_SQL = f"""
SELECT 'record:' || camera_id || ':' || id_zone AS key, camera_id, id_zone, time, count, seq
FROM (
  SELECT camera_id, z.id_zone::INTEGER AS id_zone, time, ({_ZONE_CASE})::BIGINT AS count, seq,
         row_number() OVER (PARTITION BY camera_id, z.id_zone ORDER BY seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM readings) r CROSS JOIN {_ZONE_IDS}
  WHERE time IS NOT NULL AND ({_ZONE_CASE}) IS NOT NULL
) t WHERE rn = 1
"""

ARCHIVE_LABELS_SQL = """
SELECT camera_id, date_trunc('minute', time) AS minute,
       'data_' || strftime(date_trunc('minute', time), '%Y-%m-%d_%H-%M-%S') || '.json' AS name,
       'cam-' || (CASE WHEN length(camera_id::VARCHAR) < 4 THEN lpad(camera_id::VARCHAR, 4, '0') ELSE camera_id::VARCHAR END) || '/' || strftime(time, '%Y-%m-%d') AS folder,
       count(DISTINCT seq) AS n_readings
FROM readings WHERE time IS NOT NULL
GROUP BY camera_id, date_trunc('minute', time), strftime(time, '%Y-%m-%d')
"""


def zone_occupancy_share(spark: SparkSession, root: str) -> DataFrame:
    """Per camera, minute and zone: the zone's share of all people counted
    by the camera in that minute, for comparing busy areas across cameras.

    ``share`` is the zone's total over the camera-minute's total across its
    zones; null when that total is zero or unknown.  The window spans one
    camera-minute (seven rows), so it needs no large task.
    """
    from pyspark.sql import Window
    stats = agg.minute_stats(_readings(spark, root))
    w = Window.partitionBy("camera_id", "time")
    camera_total = F.sum("total").over(w)
    return stats.select("camera_id", "time", "id_zone", "total", camera_total.alias("camera_total"),
                        F.when(camera_total > 0, F.col("total") / camera_total).alias("share"))


ZONE_OCCUPANCY_SHARE_SQL = f"""
SELECT camera_id, time, id_zone, total, sum(total) OVER (PARTITION BY camera_id, time) AS camera_total,
       CASE WHEN sum(total) OVER (PARTITION BY camera_id, time) > 0
            THEN total / sum(total) OVER (PARTITION BY camera_id, time) END AS share
FROM ({MINUTE_STATS_SQL}) s
"""


def peak_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Per camera and UTC day, the busiest minute: the one with the highest
    count summed over all zones (the earliest such minute on a tie).

    Minutes are summed wide-first; the ranking window spans one camera-day
    of minute rows (at most 1,440), so no task holds more than that.
    """
    from pyspark.sql import Window
    wide = agg.windowed_wide_stats(_readings(spark, root), duration=60)
    people = sum(F.coalesce(F.col(f"{z}_total"), F.lit(0)) for z in SEVEN_ZONES)
    minutes = wide.select("camera_id", "time", utc_date("time").alias("day"), people.alias("people"))
    w = Window.partitionBy("camera_id", "day").orderBy(F.col("people").desc(), F.col("time").asc())
    ranked = minutes.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).select("camera_id", "day", F.col("time").alias("minute"), "people")


PEAK_MINUTES_SQL = """
SELECT camera_id, day, minute, people FROM (
  SELECT camera_id, CAST(minute AS DATE) AS day, minute, people,
         row_number() OVER (PARTITION BY camera_id, CAST(minute AS DATE) ORDER BY people DESC, minute) AS rn
  FROM (SELECT camera_id, date_trunc('minute', time) AS minute,
               (coalesce(sum(zone_1), 0) + coalesce(sum(zone_2), 0) + coalesce(sum(zone_3), 0)
                + coalesce(sum(zone_4), 0) + coalesce(sum(zone_5), 0) + coalesce(sum(zone_6), 0)
                + coalesce(sum(zone_7), 0))::BIGINT AS people
        FROM (SELECT DISTINCT * FROM readings WHERE time IS NOT NULL) r
        GROUP BY camera_id, date_trunc('minute', time)) m) t
WHERE rn = 1
"""
