"""From pictures to statistics: detect people in camera pictures, count them per
zone, publish the counts and fill every store from the messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.functions.times import minute_start, utc_date
from crowdline.operators import inference
from crowdline.operators import windows as win
from crowdline.operators.messages import MAIN_TOPIC, decode_messages, history_rows, valid_messages
from crowdline.operators.sinks import append_records, publish_messages, write_documents, write_parquet
from crowdline.plans.archive import read_stats, write_stats
from crowdline.plans.occupancy import occupancy_messages
from crowdline.session import scratch_path
from crowdline.sources.tables import read_table
from crowdline.streaming import jobs
from crowdline.streaming.sources import table_stream

DETECTIONS = "frame_id long, class_id int, confidence double, x1 double, y1 double, x2 double, y2 double"


def _scanned(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Scan all pictures once, list the broken ones, and read the scan back."""
    scanned = inference.scan_pictures(read_table(spark, root, "video_frames"), read_table(spark, root, "detector"))
    with inference.few_pictures_at_once(spark):
        write_parquet(scanned, f"{target}/scanned")
    scanned = spark.read.schema(scanned.schema).parquet(f"{target}/scanned")
    write_parquet(inference.broken_pictures(scanned), f"{target}/broken")
    return scanned


def detect_objects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Boxes with class and confidence for every picture, as a detections table;
    pictures that cannot be read are listed beside it."""
    target = target or scratch_path(spark, "detections")
    boxes = inference.scanned_detections(_scanned(spark, root, target), read_table(spark, root, "cameras"))
    write_parquet(boxes, f"{target}/detections")
    return spark.read.schema(DETECTIONS).parquet(f"{target}/detections")


def stream_detect_objects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The same for pictures as they arrive, appended to the detections table."""
    target = target or scratch_path(spark, "detections-stream")
    jobs.run_to_end(jobs.detection_stream(
        table_stream(spark, root, "video_frames"), read_table(spark, root, "detector"),
        read_table(spark, root, "cameras"), f"{target}/detections", f"{target}/broken", f"{target}/checkpoint"))
    return jobs.stored_batches(spark, f"{target}/detections", DETECTIONS)


def frames_to_readings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One wide reading per picture: the people its zones hold."""
    target = target or scratch_path(spark, "picture-readings")
    zones, cameras = read_table(spark, root, "zones"), read_table(spark, root, "cameras")
    readings = inference.picture_readings(_scanned(spark, root, target), zones, cameras)
    write_parquet(readings, f"{target}/readings")
    return spark.read.schema(readings.schema).parquet(f"{target}/readings")


def frames_to_messages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Count people in every picture and publish one message per reading."""
    target = target or scratch_path(spark, "picture-messages")
    readings = frames_to_readings(spark, root, target)
    messages = occupancy_messages(readings, read_table(spark, root, "cameras"))
    publish_messages(messages, f"{target}/messages", order=("frame_id",), by=("camera_id",))
    return spark.read.schema(messages.schema).parquet(f"{target}/messages").select("frame_id", "key", "value")


def video_to_statistics(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The whole system in one run; the result is the statistics table.

    Below ``target`` it leaves the published ``messages``, the history in
    ``records``, the ``archive`` of one file per camera and minute, the ``latest``
    count of each zone, the ``stats`` and the list of ``broken`` pictures.
    """
    target = target or scratch_path(spark, "video")
    frames_to_messages(spark, root, target)
    # The log as a broker hands it over: frame ids rise with each camera's time.
    log = spark.read.parquet(f"{target}/messages").select(
        "key", "value", F.lit(MAIN_TOPIC).alias("topic"), F.lit(0).alias("partition"), F.col("frame_id").alias("offset"))
    decoded = decode_messages(log).checkpoint()
    valid = valid_messages(decoded).withColumn("minute", minute_start("time"))
    append_records(history_rows(decoded).withColumn("date", utc_date("time")), f"{target}/records")
    write_documents(jobs.minute_files(valid), f"{target}/archive")
    write_parquet(jobs.latest_from_messages(valid), f"{target}/latest")
    write_stats(spark, win.window_zone_stats(valid), f"{target}/stats")
    return read_stats(spark, f"{target}/stats")
