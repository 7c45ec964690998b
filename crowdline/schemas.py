"""Schemas and zone lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven zone columns of the main camera layout.
SEVEN_ZONES = tuple(f"zone_{n}" for n in range(1, 8))
# Widest camera layout: the wide per-frame readings carry twelve zone columns.
TWELVE_ZONES = tuple(f"zone_{n}" for n in range(1, 13))

STATS_SCHEMA = T.StructType([
    T.StructField("camera_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("id_zone", T.IntegerType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
])
STATS_KEY = ("camera_id", "time", "id_zone")

RECORDS_SCHEMA = T.StructType([
    T.StructField("id_record", T.StringType()),
    T.StructField("camera_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("client_count", T.LongType()),
    T.StructField("id_zone", T.IntegerType()),
])

LATEST_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("camera_id", T.LongType()),
    T.StructField("id_zone", T.IntegerType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("count", T.LongType()),
    T.StructField("seq", T.LongType()),
])

POLYGON_TYPE = T.ArrayType(T.StructType([
    T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())]))

ZONES_SCHEMA = T.StructType([
    T.StructField("camera_id", T.LongType()),
    T.StructField("id_zone", T.IntegerType()),
    T.StructField("name_zone", T.StringType()),
    T.StructField("polygon", POLYGON_TYPE),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
MESSAGE_KEY = ("topic", "partition", "offset")


def wide_reading_schema(zones=SEVEN_ZONES) -> T.StructType:
    return T.StructType(
        [T.StructField("camera_id", T.LongType()), T.StructField("seq", T.LongType()),
         T.StructField("time", T.TimestampType())]
        + [T.StructField(z, T.LongType()) for z in zones])


def zone_number(name: str) -> int:
    """The id of a zone column named ``zone_N`` (the whole number N)."""
    prefix, _, digits = name.partition("_")
    if prefix != "zone" or not digits.isdigit():
        raise ValueError(f"not a zone column: {name!r}")
    return int(digits)
