"""Streaming jobs run over the stored tables: each reads its source table
as a stream (all files available now), writes its sinks under a fresh
folder of the checkpoint root, and returns the sink read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.operators import aggregates as agg
from crowdline.operators.messages import decode_messages, dedupe_messages, valid_messages
from crowdline.operators.sinks import merge_by_key, path_exists, write_parquet
from crowdline.plans.archive import ARCHIVE_MINUTE_STATS_SQL, archive_stats, read_stats, write_stats
from crowdline.schemas import LATEST_SCHEMA, MESSAGE_SCHEMA, RECORDS_SCHEMA, TWELVE_ZONES
from crowdline.session import scratch_path
from crowdline.sources.archive import parse_archive_files
from crowdline.sources.tables import read_table
from crowdline.streaming import jobs
from crowdline.streaming.sources import message_stream, table_stream
from crowdline.streaming.state import batch_ids

STATS_COLUMNS = ("camera_id", "time", "id_zone", "min", "max", "mean", "total")


RUN_DOCUMENTS = "camera_id long, run_start long, minute timestamp, n_messages long, name string, document string"
RUN_STATS = ("camera_id long, run_start long, id_zone int, minute timestamp, n_messages long, "
             "min double, max double, mean double, total double")
MINUTE_DOCUMENTS = "camera_id long, minute timestamp, name string, document string, n_readings long"
ZONE_COUNTS = "camera_id long, id_zone int, time timestamp, count long"
FRAME_READINGS = "frame_id long, camera_id long, time timestamp, " + ", ".join(f"{z} long" for z in TWELVE_ZONES)
FRAME_MESSAGES = "frame_id long, key binary, value binary"


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """A sink's rows; none if its stream had no input."""
    empty = spark.createDataFrame([], schema)
    # Columns that partition the sink's folders are not among its rows' own.
    return (spark.read.schema(empty.schema).parquet(path).select(*empty.columns)
            if path_exists(spark, path) else empty)


def _dirs(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name)


def message_scan(spark: SparkSession, root: str) -> DataFrame:
    """The log read as a stream from the earliest offset, stored unchanged."""
    base = _dirs(spark, "message-scan")
    jobs.run_to_end(jobs.scan_messages(message_stream(spark, root), f"{base}/log", f"{base}/checkpoint"))
    return _stored(spark, f"{base}/log", MESSAGE_SCHEMA)


def history_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log into the history table, one fact row per zone key."""
    base = _dirs(spark, "history-ingest")
    jobs.run_to_end(jobs.ingest_history(message_stream(spark, root), f"{base}/records",
                                        f"{base}/quarantine", f"{base}/checkpoint"))
    return _stored(spark, f"{base}/records", RECORDS_SCHEMA)


def legacy_history_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the legacy topic into two history rows per message."""
    base = _dirs(spark, "legacy-ingest")
    jobs.run_to_end(jobs.ingest_legacy(message_stream(spark, root), f"{base}/records",
                                       f"{base}/report", f"{base}/checkpoint"))
    return _stored(spark, f"{base}/records", RECORDS_SCHEMA)


def export_zone_counts(spark: SparkSession, root: str, jdbc: dict | None = None) -> DataFrame:
    """Stream the legacy topic into (camera, zone, time, count) rows."""
    base = _dirs(spark, "zone-counts-export")
    jobs.run_to_end(jobs.ingest_legacy(message_stream(spark, root), f"{base}/rows", f"{base}/report",
                                       f"{base}/checkpoint", export=True, jdbc=jdbc))
    if jdbc:
        return spark.read.jdbc(jdbc["url"], jdbc["table"], properties=jdbc.get("properties") or {})
    return _stored(spark, f"{base}/rows", ZONE_COUNTS)


def _latest_state(spark: SparkSession, folder: str) -> DataFrame:
    ids = batch_ids(spark, folder)
    return _stored(spark, f"{folder}/batch={ids[-1] if ids else 0}", LATEST_SCHEMA)


def stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each camera-zone's count from the last message to arrive."""
    base = _dirs(spark, "latest")
    jobs.run_to_end(jobs.keep_latest(message_stream(spark, root), f"{base}/state", f"{base}/checkpoint"))
    return _latest_state(spark, f"{base}/state")


def merge_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Merge the latest entries of a message batch into a stored state."""
    target = _dirs(spark, "latest-merge")
    store = agg.latest_per_zone(read_table(spark, root, "readings"))
    write_parquet(store, f"{target}/v=0")
    batch = jobs.latest_from_messages(valid_messages(decode_messages(
        dedupe_messages(read_table(spark, root, "messages")))))
    merged = merge_by_key(spark.read.parquet(f"{target}/v=0"), batch, ("camera_id", "id_zone"))
    write_parquet(merged, f"{target}/v=1")
    return spark.read.parquet(f"{target}/v=1")


def stream_minute_stats(spark: SparkSession, root: str, lateness_s: int = 0) -> DataFrame:
    """Tumbling minute statistics from the log, upserted as minutes close."""
    base = _dirs(spark, "minute-stats-stream")
    jobs.run_to_end(jobs.minute_stats_stream(message_stream(spark, root), f"{base}/stats",
                                             f"{base}/state", f"{base}/checkpoint", lateness_s))
    if not path_exists(spark, f"{base}/stats"):
        return spark.createDataFrame([], "camera_id bigint, time timestamp, id_zone int, "
                                         "min double, max double, mean double, total double")
    return read_stats(spark, f"{base}/stats")


def stream_minute_runs(spark: SparkSession, root: str) -> DataFrame:
    """Minute runs emitted once the next run of the camera has begun."""
    base = _dirs(spark, "minute-runs-stream")
    jobs.run_to_end(jobs.minute_runs_stream(message_stream(spark, root), f"{base}/runs",
                                            f"{base}/state", f"{base}/checkpoint"))
    return _stored(spark, f"{base}/runs", RUN_STATS)


def minute_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """The main consumer: minute runs archived as JSON files with their
    statistics upserted; the result lists every archived run, the last one of
    each camera included."""
    base = _dirs(spark, "minute-batch")
    jobs.run_to_end(jobs.minute_runs_stream(
        message_stream(spark, root), f"{base}/runs", f"{base}/state", f"{base}/checkpoint",
        archive=f"{base}/archive", stats=f"{base}/stats", index=f"{base}/index"))
    jobs.store_open_runs(spark, f"{base}/runs", f"{base}/state", f"{base}/archive", f"{base}/stats", f"{base}/index")
    return _stored(spark, f"{base}/index", RUN_DOCUMENTS)


def archive_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Archive the log as one JSON document per camera and minute."""
    base = _dirs(spark, "archive")
    jobs.run_to_end(jobs.archive_stream(message_stream(spark, root), f"{base}/files", f"{base}/messages",
                                        f"{base}/index", f"{base}/checkpoint"))
    return _stored(spark, f"{base}/index", MINUTE_DOCUMENTS)


def _frame_job(spark: SparkSession, root: str, publish: bool) -> DataFrame:
    base = _dirs(spark, "frame-stream")
    frames = table_stream(spark, root, "frames")
    dets, zones, cameras = (read_table(spark, root, n) for n in ("detections", "zones", "cameras"))
    jobs.run_to_end(jobs.frame_occupancy_stream(frames, dets, zones, cameras, f"{base}/out",
                                                f"{base}/checkpoint", publish=publish))
    return _stored(spark, f"{base}/out", FRAME_MESSAGES if publish else FRAME_READINGS)


def stream_frame_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Frames read as a stream, counted per zone, appended as wide readings."""
    return _frame_job(spark, root, False)


def stream_publish_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Frames read as a stream, counted and published one message each."""
    return _frame_job(spark, root, True)


def upsert_stats(spark: SparkSession, root: str) -> DataFrame:
    """Fill the stats table from the archive, then upsert the readings'
    minute statistics into it by key (rewriting only touched dates)."""
    target = _dirs(spark, "stats")
    files = read_table(spark, root, "archive_files")
    write_stats(spark, archive_stats(parse_archive_files(files).where(F.col("time").isNotNull())), target)
    write_stats(spark, agg.minute_stats(read_table(spark, root, "readings")), target)
    return read_stats(spark, target)


UPSERT_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings WHERE time IS NOT NULL),
     fresh AS (
       SELECT camera_id, date_trunc('minute', time) AS time, z.id_zone::INTEGER AS id_zone,
              min(v)::DOUBLE AS min, max(v)::DOUBLE AS max, avg(v)::DOUBLE AS mean, sum(v)::DOUBLE AS total
       FROM r CROSS JOIN (VALUES (1), (2), (3), (4), (5), (6), (7)) z(id_zone)
       CROSS JOIN LATERAL (SELECT CAST(CASE z.id_zone WHEN 1 THEN zone_1 WHEN 2 THEN zone_2 WHEN 3 THEN zone_3
              WHEN 4 THEN zone_4 WHEN 5 THEN zone_5 WHEN 6 THEN zone_6 ELSE zone_7 END AS DOUBLE) AS v) l
       GROUP BY camera_id, date_trunc('minute', r.time), z.id_zone),
     archived AS ({archive})
SELECT * FROM fresh
UNION ALL
SELECT a.* FROM archived a
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.camera_id = a.camera_id AND f.time = a.time AND f.id_zone = a.id_zone)
"""

UPSERT_STATS_SQL = UPSERT_STATS_SQL.replace("{archive}", ARCHIVE_MINUTE_STATS_SQL)
