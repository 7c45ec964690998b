"""Message-log jobs: exactly-once dedupe, decoding, quarantine and reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdline.functions.keys import record_id
from crowdline.functions.payloads import decode_text, encode_payload, read_text
from crowdline.functions.zones import camera_id_from_code, zone_id_from_key
from crowdline.schemas import MESSAGE_KEY, SEVEN_ZONES

# The legacy topic carries base64-wrapped payloads with keys zone1, zone2.
LEGACY_TOPIC = "zone-counts-v0"
MAIN_TOPIC = "zone-counts"
LEGACY_KEYS = {"zone1": 1, "zone2": 2}


def spread_messages(messages: DataFrame) -> DataFrame:
    """Deal messages out by their id, which no camera can skew.

    A log compresses so well that one task reads millions of messages.  Jobs
    that sort, cache or gather decoded messages spread them first, so that no
    task holds all of those.
    """
    return messages.repartition(*MESSAGE_KEY)


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies dropped.

    A redelivered copy repeats the whole stored row, so a distinct over all
    columns keeps one row per message id.  Copies are few, so they are looked
    for once the messages are spread, not in the tasks that read the log.
    """
    return spread_messages(messages).distinct()


def decode_messages(messages: DataFrame, legacy_topic: str = LEGACY_TOPIC,
                    keep=()) -> DataFrame:
    """Decode each message into ``camera_id, time, counts, error``.

    Bad payloads are kept as rows with a reason in ``error`` and null time
    and counts; nothing is evaluated and the job never fails on content.
    ``keep`` names extra envelope columns to carry along (e.g. ``value``).
    """
    envelope = messages.select(*MESSAGE_KEY, *[k for k in keep if k != "value"], "value",
                               camera_id_from_code(F.try_validate_utf8("key")).alias("camera_id"))
    staged = read_text(envelope, "value", F.col("topic") == F.lit(legacy_topic))
    if "value" not in keep:
        staged = staged.drop("value")
    return decode_text(staged).select(*MESSAGE_KEY, *keep, "camera_id", "time", "counts", "error")


def valid_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull())


def bad_messages(messages: DataFrame, legacy_topic: str = LEGACY_TOPIC) -> DataFrame:
    """Every undecodable message with its raw bytes and the reason."""
    decoded = decode_messages(messages, legacy_topic, keep=("value",))
    return decoded.where(F.col("error").isNotNull()).select(
        *MESSAGE_KEY, "camera_id", "value", "error")


def message_records(decoded: DataFrame) -> DataFrame:
    """Long form: one row per valid message and counts key."""
    return (valid_messages(decoded)
            .select(*MESSAGE_KEY, "camera_id", "time", F.explode("counts").alias("zone", "count"))
            .select(*MESSAGE_KEY, "zone", "camera_id", "time",
                    zone_id_from_key(F.col("zone")).alias("id_zone"), "count"))


def with_record_ids(records: DataFrame, part: str = "zone") -> DataFrame:
    """Add ``id_record``: a UUID-layout id derived from the message id and
    the zone, so replays and repartitioned reruns give the same ids."""
    return records.withColumn("id_record", record_id(*MESSAGE_KEY, part))


def history_rows(decoded: DataFrame) -> DataFrame:
    """Fact rows for the history table, one per valid message and zone key."""
    recs = with_record_ids(message_records(decoded))
    return recs.select("id_record", "camera_id", "time",
                       F.col("count").alias("client_count"), "id_zone")


def wide_messages(decoded: DataFrame, zones=SEVEN_ZONES, topic: str | None = MAIN_TOPIC) -> DataFrame:
    """Valid messages as wide readings for a zone list; other keys dropped."""
    rows = valid_messages(decoded)
    if topic is not None:
        rows = rows.where(F.col("topic") == topic)
    return rows.select(*MESSAGE_KEY, "camera_id", "time",
                       *[F.try_element_at("counts", F.lit(z)).alias(z) for z in zones])


def legacy_fan_out(decoded: DataFrame, keys=LEGACY_KEYS, topic: str = LEGACY_TOPIC):
    """Split legacy-topic messages into fact rows for the named keys and a
    report of the messages lacking any of them: ``(rows, missing)``."""
    rows = valid_messages(decoded).where(F.col("topic") == topic)
    has_all = F.lit(True)
    for k in keys:
        has_all = has_all & F.map_contains_key("counts", F.lit(k))
    pairs = [F.struct(F.lit(i).cast("int").alias("id_zone"),
                      F.try_element_at("counts", F.lit(k)).alias("count"),
                      F.lit(k).alias("zone")) for k, i in keys.items()]
    complete = rows.where(has_all).select(*MESSAGE_KEY, "camera_id", "time", F.inline(F.array(*pairs)))
    missing = rows.where(~has_all).select(
        *MESSAGE_KEY, "camera_id", "time",
        F.array_sort(F.filter(F.array(*[F.lit(k) for k in keys]),
                              lambda k: ~F.map_contains_key(F.col("counts"), k))).alias("missing"))
    return complete, missing


def encode_readings(readings: DataFrame, zones=SEVEN_ZONES, base64: bool = False,
                    key=None, keep=("seq",)) -> DataFrame:
    """Readings as messages: ``key`` bytes and a payload ``value``."""
    from crowdline.functions.zones import camera_code
    key_col = camera_code("camera_id") if key is None else key
    return readings.select(*keep, F.encode(key_col, "US-ASCII").alias("key"),
                           encode_payload(F.col("time"), zones, base64).alias("value"))


def pack_json_batches(decoded: DataFrame) -> DataFrame:
    """One JSON array document per camera and minute of valid messages, in
    offset order, labelled with the minute's archive name."""
    from crowdline.functions.times import minute_start
    from crowdline.operators.windows import archive_name, documents
    rows = valid_messages(decoded).withColumn("minute", minute_start("time"))
    docs = documents(rows, ("camera_id", "minute"))
    return docs.withColumn("name", archive_name(F.col("minute")))
