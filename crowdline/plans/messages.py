"""Jobs over the raw ``messages`` log: dedupe, decode, quarantine, reshape
and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.operators import messages as msg
from crowdline.operators.aggregates import distinct_readings
from crowdline.operators.sinks import publish_messages, write_parquet
from crowdline.schemas import MESSAGE_KEY, SEVEN_ZONES
from crowdline.session import scratch_path
from crowdline.sources.tables import read_table


def decoded(spark: SparkSession, root: str, keep=()) -> DataFrame:
    """Each distinct message decoded once."""
    return msg.decode_messages(msg.dedupe_messages(read_table(spark, root, "messages")), keep=keep)


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each message once, as stored."""
    return msg.dedupe_messages(read_table(spark, root, "messages"))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Camera, event time and counts per message, or the reason it is bad."""
    return decoded(spark, root)


def bad_messages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the quarantine of undecodable messages and read it back."""
    bad = msg.bad_messages(msg.dedupe_messages(read_table(spark, root, "messages")))
    target = target or scratch_path(spark, "quarantine")
    write_parquet(bad, target)
    return spark.read.parquet(target)


def message_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid message and zone key, with the zone's id."""
    return msg.message_records(decoded(spark, root))


def record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Replay-stable record ids for every fact row of the message log."""
    recs = msg.with_record_ids(msg.message_records(decoded(spark, root)))
    return recs.select(*MESSAGE_KEY, "zone", "id_record")


def message_readings(spark: SparkSession, root: str, zones=SEVEN_ZONES) -> DataFrame:
    """Valid main-topic messages as wide readings for ``zones``."""
    return msg.wide_messages(decoded(spark, root), zones)


def _publish(spark: SparkSession, root: str, base64: bool, target: str | None) -> DataFrame:
    readings = distinct_readings(read_table(spark, root, "readings")).where(F.col("time").isNotNull())
    out = msg.encode_readings(readings, SEVEN_ZONES, base64=base64, keep=("seq", "camera_id"))
    target = target or scratch_path(spark, "published")
    publish_messages(out, target, order=("seq",), by=("camera_id",))
    return spark.read.parquet(target).select("seq", "key", "value")


def publish_readings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export readings as wire-format messages keyed by camera code."""
    return _publish(spark, root, False, target)


def publish_readings_base64(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export readings as base64-wrapped messages (legacy producer format)."""
    return _publish(spark, root, True, target)


def _payload_sql(zones: int, table: str = "") -> str:
    """SQL text of the wire payload for zone columns zone_1 .. zone_<zones>."""
    q = "'"
    parts = [f"{q}{q}{q}time{q}{q}: {q}{q}{q} || strftime({table}time, '%Y-%m-%d %H:%M:%S') || {q}{q}{q}{q}"]
    parts += [f"{q}{q}{q}zone_{n}{q}{q}: {q} || {table}zone_{n}" for n in range(1, zones + 1)]
    return "'{' || concat_ws(', ', " + ", ".join(parts) + ") || '}'"


PUBLISH_READINGS_SQL = f"""
SELECT seq, encode('cam-' || (CASE WHEN length(camera_id::VARCHAR) < 4 THEN lpad(camera_id::VARCHAR, 4, '0') ELSE camera_id::VARCHAR END)) AS key, encode({_payload_sql(7)}) AS value
FROM (SELECT DISTINCT * FROM readings WHERE time IS NOT NULL) r
"""

PUBLISH_READINGS_BASE64_SQL = f"""
SELECT seq, encode('cam-' || (CASE WHEN length(camera_id::VARCHAR) < 4 THEN lpad(camera_id::VARCHAR, 4, '0') ELSE camera_id::VARCHAR END)) AS key,
       encode(to_base64(encode({_payload_sql(7)}))) AS value
FROM (SELECT DISTINCT * FROM readings WHERE time IS NOT NULL) r
"""
