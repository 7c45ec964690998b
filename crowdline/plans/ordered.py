"""Batch jobs for the arrival-order rules of the message log: minute runs,
the stream's late messages and its closed-window statistics, and the
minute archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.functions.times import minute_start
from crowdline.operators import windows as win
from crowdline.operators.messages import valid_messages
from crowdline.plans.messages import decoded
from crowdline.schemas import MESSAGE_KEY


def valid(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid messages with their arrival timestamp, decoded once.

    The order rules read their input several times (rows, then block
    summaries joined back), so the decoded messages are checkpointed to the
    shared checkpoint folder: later branches scan them instead of decoding
    the log again, and the lineage stays short if an executor is lost.
    """
    rows = valid_messages(decoded(spark, root, keep=("timestamp",)))
    return rows.select(*MESSAGE_KEY, "timestamp", "camera_id", "time", "counts").checkpoint()


def _runs(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages with their run; checkpointed, since run sizes and
    per-zone statistics both read it."""
    return win.with_runs(valid(spark, root)).select(
        *MESSAGE_KEY, "camera_id", "run_start", "minute", "time", "counts").checkpoint()


def minute_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per camera, runs of messages sharing a minute in offset order, with
    per-zone statistics."""
    return win.run_stats(_runs(spark, root))


def open_runs(runs: DataFrame) -> DataFrame:
    """Each camera's last run (still open on a stream)."""
    last = runs.groupBy("camera_id").agg(F.max("run_start").alias("run_start"))
    return runs.join(last, ["camera_id", "run_start"], "left_semi")


def closed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that a later run has closed: all but each camera's last."""
    runs = _runs(spark, root)
    last = runs.groupBy("camera_id").agg(F.max("run_start").alias("run_start"))
    return win.run_stats(runs.join(last, ["camera_id", "run_start"], "left_anti"))


def late_messages(spark: SparkSession, root: str, lateness_s: int = 0) -> DataFrame:
    """Messages the minute-statistics stream drops as late, with the
    watermark each one missed."""
    needed = valid(spark, root).select(*MESSAGE_KEY, "timestamp", "camera_id", "time")
    rows = win.apply_lateness(needed, lateness_s)
    return rows.where("late").select(*MESSAGE_KEY, "camera_id", "time", "watermark")


def stream_rule_minute_stats(spark: SparkSession, root: str, lateness_s: int = 0) -> DataFrame:
    """The stream's result as one batch: late messages dropped, and only
    minutes that the final watermark has closed."""
    v = valid(spark, root)
    max_time = v.agg(F.max("time")).first()[0]
    kept = win.apply_lateness(v, lateness_s).where(~F.col("late"))
    if max_time is None:
        return win.window_zone_stats(kept.limit(0))
    return win.window_zone_stats(win.closed(kept, max_time, lateness_s))


def archive_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON array document per camera and minute of valid messages."""
    v = valid(spark, root).withColumn("minute", minute_start("time"))
    docs = win.documents(v, ("camera_id", "minute"))
    return docs.select("camera_id", "minute", win.archive_name(F.col("minute")).alias("name"),
                       "document", F.col("n").alias("n_readings"))


def run_documents(spark: SparkSession, root: str) -> DataFrame:
    """One archive document per minute run."""
    runs = win.with_runs(valid(spark, root))
    docs = win.documents(runs, ("camera_id", "run_start", "minute"))
    return docs.select("camera_id", "run_start", "minute", F.col("n").alias("n_messages"),
                       win.archive_name(F.col("minute")).alias("name"), "document")
