"""Joins: foreign-key checks and size-checked broadcasts of dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions at or below this many rows are broadcast; larger ones join by
# shuffle (adaptive execution can still broadcast them at run time).
BROADCAST_MAX_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the side turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def zone_keys(zones: DataFrame) -> DataFrame:
    """Distinct ``(camera_id, id_zone)`` of the zone dimension."""
    return zones.select("camera_id", "id_zone").distinct()


def check_zone_references(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Flag each record whose non-null zone its camera lacks (``orphan``).

    A null ``id_zone`` is accepted, as a foreign key allows.  The zone keys
    are a left-outer lookup on ``(camera_id, id_zone)``.
    """
    keys = small_side(zone_keys(zones).withColumn("_known", F.lit(True)))
    joined = records.join(keys, ["camera_id", "id_zone"], "left")
    return joined.select(*records.columns,
                         (F.col("id_zone").isNotNull() & F.col("_known").isNull()).alias("orphan"))
