"""Batch scans of the stored tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("cameras", "zones", "frames", "detections", "messages", "readings",
          "records", "archive_files", "detector", "video_frames")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``<root>/<name>.parquet``.

    Projections and filters applied afterwards reach the Parquet scan, so
    callers select only the columns they need.
    """
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, table: str, jdbc: dict | None = None) -> DataFrame:
    """Read a whole warehouse table: a catalog table, or a JDBC table when
    ``jdbc`` holds the connection options (url, user, ...)."""
    if jdbc is not None:
        return spark.read.format("jdbc").options(dbtable=table, **jdbc).load()
    return spark.table(table)
