"""Projections and reshaping between the wide and long forms of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdline.schemas import SEVEN_ZONES, zone_number


def select_zones(df: DataFrame, zones, keep=("camera_id", "seq", "time")) -> DataFrame:
    """Keep the identifying columns and the named zone columns.

    Naming a zone column the input lacks is an error, raised before any row
    is read.
    """
    missing = [z for z in zones if z not in df.columns]
    if missing:
        raise ValueError(f"unknown zone columns: {', '.join(missing)}")
    return df.select(*[c for c in keep if c in df.columns], *zones)


def unpivot_zones(df: DataFrame, zones=SEVEN_ZONES, ids=("camera_id", "seq", "time")) -> DataFrame:
    """Wide to long: one row per input row and zone column, nulls kept.

    ``id_zone`` is the zone column's number and ``value`` the count as a
    double.  A generator in the same stage as the scan, so no shuffle.
    """
    pairs = [F.struct(F.lit(zone_number(z)).alias("id_zone"),
                      F.col(z).cast("double").alias("value")) for z in zones]
    return df.select(*ids, F.inline(F.array(*pairs)))


def unpivot_stats(wide: DataFrame, zones=SEVEN_ZONES, by=("camera_id", "time"),
                  measures=("min", "max", "mean", "total")) -> DataFrame:
    """Turn a wide statistics row into one row per zone; ``avg`` becomes ``mean``."""
    source = {"min": "min", "max": "max", "mean": "avg", "total": "total"}
    rows = [F.struct(F.lit(zone_number(z)).alias("id_zone"),
                     *[F.col(f"{z}_{source[m]}").cast("double").alias(m) for m in measures])
            for z in zones]
    return wide.select(*by, F.inline(F.array(*rows)))
