"""Reports on the feeds and on crowds: stretches of time, outages and weighted
means, and an audit of what the consumers stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.functions.times import MICROS_PER_SECOND, minute_start
from crowdline.operators.messages import message_records, valid_messages
from crowdline.operators.ordered import event_stretches, next_time
from crowdline.operators.reshape import unpivot_zones
from crowdline.plans.history import distinct_records
from crowdline.plans.messages import decoded
from crowdline.schemas import SEVEN_ZONES
from crowdline.sources.archive import parse_archive_files
from crowdline.sources.tables import read_table

HOUR_S = 3600


def camera_uptime(spark: SparkSession, root: str, gap_s: int = 60) -> DataFrame:
    """Per camera, each unbroken stretch of messages by event time, and the outage
    before it."""
    messages = valid_messages(decoded(spark, root)).where(F.col("camera_id").isNotNull())
    seconds = messages.groupBy("camera_id", "time").agg(F.count("*").alias("n"), F.lit(None).cast("long").alias("peak"))
    return event_stretches(seconds, ["camera_id"], gap_s).select(
        "camera_id", "start_time", "end_time", F.col("n").alias("n_messages"), "gap_s")


def crowding_episodes(spark: SparkSession, root: str, limit: int = 10, gap_s: int = 60) -> DataFrame:
    """Per camera and zone, each unbroken stretch of time with ``limit`` people or
    more.  Of counts that share a time, the highest stands."""
    counts = message_records(decoded(spark, root)).where(F.col("camera_id").isNotNull() & F.col("id_zone").isNotNull())
    times = counts.groupBy("camera_id", "id_zone", "time").agg(
        F.max("count").alias("peak"), F.lit(1).cast("long").alias("n"))
    return event_stretches(times, ["camera_id", "id_zone"], gap_s, on=F.col("peak") >= limit).select(
        "camera_id", "id_zone", "start_time", "end_time", F.col("n").alias("n_times"), "peak")


def time_weighted_occupancy(spark: SparkSession, root: str, hold_s: int = 300) -> DataFrame:
    """People per zone and hour, weighted by time.

    A count holds until the zone's next one, but for ``hold_s`` seconds at most;
    after that the zone is unknown.
    """
    records = distinct_records(read_table(spark, root, "records")).where(F.col("id_zone").isNotNull())
    times = records.groupBy("camera_id", "id_zone", "time").agg(F.avg("client_count").alias("people"))
    start = F.unix_micros("time")
    end = F.least(start + hold_s * MICROS_PER_SECOND, F.unix_micros("next_time"))
    spans = next_time(times, ["camera_id", "id_zone"]).select(
        "camera_id", "id_zone", "people", start.alias("start"), end.alias("end"))
    # A span that crosses into further hours is split where they begin.
    step = HOUR_S * MICROS_PER_SECOND
    hour = F.explode(F.sequence(F.col("start") - F.pmod("start", F.lit(step)), F.col("end") - 1, F.lit(step)))
    parts = spans.where("end > start").withColumn("hour", hour)
    seconds = (F.least("end", F.col("hour") + step) - F.greatest("start", "hour")) / MICROS_PER_SECOND
    return (parts.withColumn("s", seconds).groupBy("camera_id", "id_zone", "hour")
            .agg(F.sum("s").alias("known_s"), F.sum(F.col("s") * F.col("people")).alias("person_s"))
            .select("camera_id", "id_zone", F.timestamp_micros("hour").alias("hour"), "known_s", "person_s",
                    (F.col("person_s") / F.col("known_s")).alias("mean_people")))


def reconcile_stores(spark: SparkSession, root: str) -> DataFrame:
    """Compare message log, history and archive per camera, minute and zone.

    The three sources are tagged, put together and aggregated once, so a group that
    only one of them has needs no outer join.
    """
    log = message_records(decoded(spark, root)).select("camera_id", "time", "id_zone", F.col("count").alias("value"))
    history = distinct_records(read_table(spark, root, "records")).select(
        "camera_id", "time", "id_zone", F.col("client_count").alias("value"))
    archive = unpivot_zones(parse_archive_files(read_table(spark, root, "archive_files")), SEVEN_ZONES,
                            ids=("camera_id", "time")).withColumn("value", F.col("value").cast("long"))
    sources = {"log": log, "history": history, "archive": archive}
    tagged = None
    for name, rows in sources.items():
        rows = rows.withColumn("source", F.lit(name))
        tagged = tagged.unionByName(rows) if tagged else rows
    counts = tagged.dropna(subset=["camera_id", "time", "id_zone", "value"]).groupBy(
        "camera_id", minute_start("time").alias("minute"), "id_zone")

    def of(name: str) -> F.Column:
        return F.when(F.col("source") == name, F.col("value"))

    found = counts.agg(*(column for name in sources for column in (
        F.count(of(name)).alias(f"{name}_n"), F.coalesce(F.sum(of(name)), F.lit(0)).alias(f"{name}_total"))))
    agree = F.lit(True)
    for measure in ("n", "total"):
        agree = agree & (F.col(f"log_{measure}") == F.col(f"history_{measure}")) \
            & (F.col(f"log_{measure}") == F.col(f"archive_{measure}"))
    return found.withColumn("agree", agree)


TIME_WEIGHTED_OCCUPANCY_SQL = """
WITH t AS (SELECT camera_id, id_zone, time, avg(client_count) AS people
           FROM (SELECT DISTINCT * FROM records) r WHERE id_zone IS NOT NULL GROUP BY ALL),
     s AS (SELECT *, least(time + INTERVAL 300 SECOND,
                  coalesce(lead(time) OVER (PARTITION BY camera_id, id_zone ORDER BY time), time + INTERVAL 300 SECOND)) AS until
           FROM t),
     h AS (SELECT *, unnest([date_trunc('hour', time), date_trunc('hour', time) + INTERVAL 1 HOUR]) AS hour FROM s),
     p AS (SELECT *, epoch_us(least(until, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(time, hour)) AS us FROM h)
SELECT camera_id, id_zone, hour, sum(us) / 1e6 AS known_s, sum(us * people) / 1e6 AS person_s,
       sum(us * people) / sum(us) AS mean_people
FROM p WHERE us > 0 GROUP BY ALL
"""
