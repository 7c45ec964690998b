"""Statistics of zone counts: per window, per exact time, per camera and
latest state.

All of them aggregate the wide readings first and only then turn the result
long, so the aggregation sees one row per reading rather than one per reading
and zone.  Grouped aggregates run as partial (map-side) plus final hash
aggregates, so a camera holding a large share of the rows still leaves only
one partial row per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdline.functions.times import SECONDS_PER_DAY, floor_time, utc_date
from crowdline.functions.zones import entity_key
from crowdline.operators.reshape import unpivot_stats
from crowdline.schemas import SEVEN_ZONES, zone_number


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per ``seq``: rows repeated with the same seq are copies."""
    return readings.dropDuplicates(["seq"])


def gathered_readings(readings: DataFrame, keys) -> DataFrame:
    """As ``distinct_readings``, with the rows of each group of ``keys`` in one
    partition, so that statistics by those keys need no further shuffle.
    Copies of a reading are whole-row equal, so they share their group."""
    return readings.repartition(*keys).dropDuplicates([*keys, "seq"])


def wide_stats(df: DataFrame, zones=SEVEN_ZONES, by=()) -> DataFrame:
    """Min, max, total and avg of each zone column, in that order, per group.

    With no keys the result is one row, all null for empty input.
    """
    exprs = []
    for z in zones:
        exprs += [F.min(z).alias(f"{z}_min"), F.max(z).alias(f"{z}_max"),
                  F.sum(z).alias(f"{z}_total"), F.avg(z).alias(f"{z}_avg")]
    return df.groupBy(*by).agg(*exprs)


def window_seconds(duration) -> int:
    """Window length in seconds from an int or text such as '1 minute'."""
    if isinstance(duration, int):
        seconds = duration
    else:
        amount, _, unit = str(duration).strip().partition(" ")
        unit = unit.rstrip("s") or "second"
        scale = {"second": 1, "minute": 60, "hour": 3600, "day": SECONDS_PER_DAY}[unit]
        seconds = int(amount) * scale
    if seconds <= 0 or SECONDS_PER_DAY % seconds:
        raise ValueError(f"window of {seconds}s does not divide a day")
    return seconds


def windowed_wide_stats(readings: DataFrame, zones=SEVEN_ZONES, by=("camera_id",),
                        duration=60) -> DataFrame:
    """Wide statistics per group and tumbling window; ``time`` is the start."""
    timed = readings.where(F.col("time").isNotNull()).withColumn("time", floor_time("time", window_seconds(duration)))
    return wide_stats(gathered_readings(timed, (*by, "time")), zones, by=(*by, "time"))


def window_stats(readings: DataFrame, zones=SEVEN_ZONES, by=("camera_id",),
                 duration=60) -> DataFrame:
    """Long statistics per group, window and zone (the ``stats`` layout)."""
    wide = windowed_wide_stats(readings, zones, by, duration)
    return unpivot_stats(wide, zones, by=(*by, "time"))


def minute_stats(readings: DataFrame, zones=SEVEN_ZONES, by=("camera_id",)) -> DataFrame:
    """Min, max, mean and total per group, minute and zone; ``time`` is the
    minute start.  Readings count once per seq, null times are left out,
    and a late reading counts in its own minute."""
    return window_stats(readings, zones, by, 60)


def instant_stats(readings: DataFrame, zones=SEVEN_ZONES, by=("camera_id",)) -> DataFrame:
    """As ``minute_stats`` but grouped by the exact reading time."""
    timed = gathered_readings(readings.where(F.col("time").isNotNull()), (*by, "time"))
    wide = wide_stats(timed, zones, by=(*by, "time"))
    return unpivot_stats(wide, zones, by=(*by, "time"))


def camera_wide_stats(readings: DataFrame, zones=SEVEN_ZONES, by=("camera_id",)) -> DataFrame:
    """One wide summary row per group over all its readings (time unused)."""
    return wide_stats(distinct_readings(readings), zones, by=by)


def camera_zone_stats(readings: DataFrame, zones=SEVEN_ZONES, by=("camera_id",)) -> DataFrame:
    return unpivot_stats(camera_wide_stats(readings, zones, by), zones, by=by)


def daily_stats(long_rows: DataFrame, by=("camera_id",), value: str = "value",
                with_count: str | None = None) -> DataFrame:
    """Highest, mean and total per group, UTC day and zone over long rows."""
    aggs = [F.max(value).cast("double").alias("max"), F.avg(value).alias("mean"),
            F.sum(value).cast("double").alias("total")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias(with_count))
    return (long_rows.withColumn("day", utc_date("time"))
            .groupBy(*by, "day", "id_zone").agg(*aggs))


def long_stats(long_rows: DataFrame, keys, value: str = "value") -> DataFrame:
    """Min, max, mean and total of ``value`` per key over long rows."""
    v = F.col(value)
    return long_rows.groupBy(*keys).agg(
        F.min(v).cast("double").alias("min"), F.max(v).cast("double").alias("max"),
        F.avg(v).alias("mean"), F.sum(v).cast("double").alias("total"))


def latest_per_zone(readings: DataFrame, zones=SEVEN_ZONES, by=("camera_id",),
                    order: str = "seq", prefix: str = "record") -> DataFrame:
    """The count from the last reading to arrive for each group and zone.

    Among readings with a time and a count for the zone, the highest
    ``order`` wins, even when its time is older.  One wide aggregate per
    group computes every zone's winner at once (``max_by`` takes partial
    aggregates), then the winners turn long.
    """
    aggs = []
    for z in zones:
        rank = F.when(F.col(z).isNotNull() & F.col("time").isNotNull(), F.col(order))
        aggs += [F.max(rank).alias(f"{z}__seq"), F.max_by("time", rank).alias(f"{z}__time"),
                 F.max_by(z, rank).alias(f"{z}__count")]
    wide = readings.groupBy(*by).agg(*aggs)
    rows = [F.struct(F.lit(zone_number(z)).alias("id_zone"), F.col(f"{z}__time").alias("time"),
                     F.col(f"{z}__count").cast("long").alias("count"),
                     F.col(f"{z}__seq").cast("long").alias("seq")) for z in zones]
    long = wide.select(*by, F.inline(F.array(*rows))).where(F.col("seq").isNotNull())
    return long.select(entity_key(prefix, *by, "id_zone").alias("key"), *by,
                       "id_zone", "time", "count", "seq")


def order_stats(df: DataFrame, keys=("camera_id", "time", "id_zone")) -> DataFrame:
    """Order a report by its key, as a grouped report is read."""
    return df.orderBy(*keys)
