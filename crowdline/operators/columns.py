"""DataFrame-level column jobs: each applies one of the shared expressions to
a table or stream and returns the DataFrame with the column replaced or
added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdline.functions.keys import random_record_id, record_id
from crowdline.functions.times import minute_start, normalize_time, parse_utc, utc_text
from crowdline.functions.zones import entity_key as entity_key_column
from crowdline.functions.zones import zone_id_from_key
from crowdline.operators.windows import archive_name as archive_name_column

__all__ = ["normalize_time", "parse_time", "format_time", "cast_counts", "extract_zone_id",
           "minute_key", "archive_name", "entity_key", "add_record_id"]


def parse_time(df: DataFrame, pattern: str = "yyyy-MM-dd HH:mm:ss", column: str = "time",
               strict: bool = True) -> DataFrame:
    """Parse text times in one exact, zero-padded pattern as UTC.

    With ``strict`` a value that does not match fails the job; otherwise it
    becomes null.
    """
    parsed = parse_utc(F.col(column), pattern)
    if strict:
        parsed = F.when(F.col(column).isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit(f"time does not match {pattern}: "), F.col(column))))
    return df.withColumn(column, parsed)


def format_time(df: DataFrame, pattern: str = "yyyy-MM-dd HH:mm:ss", column: str = "time",
                target: str = "time_text") -> DataFrame:
    """Render a timestamp (or epoch seconds) as UTC text to the second."""
    c = F.col(column)
    if dict(df.dtypes)[column] in ("bigint", "int", "double"):
        c = F.timestamp_seconds(F.floor(c))
    return df.withColumn(target, utc_text(c, pattern))


def cast_counts(df: DataFrame, column: str = "value") -> DataFrame:
    """Make counts numeric; text that is not a number becomes null."""
    return df.withColumn(column, F.col(column).try_cast("double"))


def extract_zone_id(df: DataFrame, column: str = "zone", target: str = "id_zone",
                    drop: bool = True) -> DataFrame:
    """Replace a zone name (zone_12, zone2) by its whole-number id."""
    out = df.withColumn(target, zone_id_from_key(F.col(column)))
    return out.drop(column) if drop and column != target else out


def minute_key(df: DataFrame, column: str = "time", target: str = "minute") -> DataFrame:
    """The minute a reading belongs to (date included, UTC)."""
    return df.withColumn(target, minute_start(column))


def archive_name(df: DataFrame, column: str = "minute", target: str = "name") -> DataFrame:
    """The path-safe batch label ``data_<yyyy-MM-dd_HH-mm-ss>.json``."""
    return df.withColumn(target, archive_name_column(F.col(column)))


def entity_key(df: DataFrame, prefix: str, parts=("camera_id", "id_zone"), target: str = "key") -> DataFrame:
    """The keyed store's lookup key, such as ``record:101:3``."""
    return df.withColumn(target, entity_key_column(prefix, *parts))


def add_record_id(df: DataFrame, parts=("topic", "partition", "offset", "zone"),
                  deterministic: bool = True, target: str = "id_record") -> DataFrame:
    """Give each fact row a unique id: derived from ``parts`` (the same on
    every replay), or a fresh random UUID."""
    return df.withColumn(target, record_id(*parts) if deterministic else random_record_id())
