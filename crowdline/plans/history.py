"""Jobs over the history fact table ``records``: cleaning, layout,
statistics, range reads and warehouse loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.functions.keys import record_id
from crowdline.functions.times import minute_start, utc_date
from crowdline.operators import aggregates as agg
from crowdline.operators.joins import check_zone_references
from crowdline.operators.reshape import unpivot_zones
from crowdline.operators.sinks import (
    append_records,
    cluster_records,
    create_tables,
    null_safe_anti_join,
    path_exists,
    write_parquet,
)
from crowdline.plans.zones import distinct_zones
from crowdline.schemas import RECORDS_SCHEMA
from crowdline.session import scratch_path
from crowdline.sources.archive import parse_archive_files
from crowdline.sources.tables import read_table, scan_table

RECORD_COLUMNS = [f.name for f in RECORDS_SCHEMA.fields]


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "records")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``id_record``: rows sharing an id are replayed copies."""
    return records.dropDuplicates(["id_record"])


def minute_stats_of(records: DataFrame) -> DataFrame:
    r = distinct_records(records).where(F.col("id_zone").isNotNull())
    return agg.long_stats(r.withColumn("time", minute_start("time")),
                          ("camera_id", "time", "id_zone"), "client_count")


def history_minute_stats(spark: SparkSession, root: str) -> DataFrame:
    """Minute statistics per camera and zone from the long fact table."""
    return minute_stats_of(_records(spark, root))


def history_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per camera, UTC day and zone: highest, mean, total and row count."""
    r = distinct_records(_records(spark, root)).where(F.col("id_zone").isNotNull())
    return agg.daily_stats(r, value="client_count", with_count="n_rows")


def dedupe_records(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rewrite the history without replayed copies and read it back."""
    target = target or scratch_path(spark, "history")
    clean = distinct_records(_records(spark, root)).withColumn("date", utc_date("time"))
    write_parquet(cluster_records(clean), target, partition_by=("date",))
    return spark.read.parquet(target).select(*RECORD_COLUMNS)


def zone_reference_check(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split records into accepted rows and orphans, written apart as the
    partitions of one table."""
    target = target or scratch_path(spark, "zone-references")
    checked = check_zone_references(_records(spark, root), read_table(spark, root, "zones"))
    write_parquet(checked, target, partition_by=("orphan",))
    return spark.read.schema(checked.schema).parquet(target).select(*RECORD_COLUMNS, "orphan")


def cluster_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the history partitioned by date and clustered by time."""
    target = target or scratch_path(spark, "history")
    rows = _records(spark, root).withColumn("date", utc_date("time"))
    write_parquet(cluster_records(rows), target, partition_by=("date",))
    return spark.read.parquet(target).select(*RECORD_COLUMNS, "date")


def read_history_range(spark: SparkSession, path: str, camera_id: int, start, end) -> DataFrame:
    """Rows of one camera with ``start <= time < end`` from the clustered
    history folder.  The date filter prunes partitions; the time filter is
    pushed to the Parquet reader, which skips row groups by min/max."""
    start_ts, end_ts = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    first_day, last_day = utc_date(start_ts), utc_date(end_ts)
    return (spark.read.parquet(path)
            .where(F.col("date").between(first_day, last_day))
            .where((F.col("camera_id") == camera_id) & (F.col("time") >= start_ts) & (F.col("time") < end_ts))
            .select(*RECORD_COLUMNS))


def history_range(spark: SparkSession, root: str, camera_id: int = 101,
                  start: str = "2024-03-04 09:15:00+00:00", end: str = "2024-03-04 10:45:00+00:00",
                  target: str | None = None) -> DataFrame:
    """Read one camera's range from the clustered history at ``target``, which
    is laid out first if it is absent."""
    target = target or scratch_path(spark, "history")
    if not path_exists(spark, target):
        cluster_history(spark, root, target)
    return read_history_range(spark, target, camera_id, start, end)


def insert_rows(df: DataFrame, table: str) -> None:
    """Insert rows into a catalog table, matching columns by name."""
    spark = df.sparkSession
    columns = spark.table(table).columns
    df.select(*columns).write.insertInto(table)


def load_warehouse_history(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Create the warehouse's tables if absent, load the records into its
    history table and scan that back."""
    database = database or f"occupancy_{uuid.uuid4().hex[:12]}"
    create_tables(spark, database, scratch_path(spark, "warehouse"))
    rows = _records(spark, root).withColumn("date", utc_date("time"))
    insert_rows(cluster_records(rows), f"{database}.records")
    return scan_table(spark, f"{database}.records").select(*RECORD_COLUMNS)


def setup_warehouse(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """First run of a new installation: create the tables, load zones and history,
    fill the statistics, and report what each table holds per camera.

    Only what is absent is created, and only empty tables are loaded.  So a second
    run changes nothing, and a run after a crash loads what is missing.
    """
    database = database or f"occupancy_{uuid.uuid4().hex[:12]}"
    create_tables(spark, database, scratch_path(spark, "warehouse"))
    records = _records(spark, root).withColumn("date", utc_date("time"))
    loads = {
        "zones": lambda: distinct_zones(read_table(spark, root, "zones")),
        "records": lambda: cluster_records(records),
        # The statistics come from the stored history.
        "stats": lambda: minute_stats_of(scan_table(spark, f"{database}.records")).withColumn("date", utc_date("time")),
    }
    for table, rows in loads.items():
        if scan_table(spark, f"{database}.{table}").isEmpty():
            insert_rows(rows(), f"{database}.{table}")
    report = None
    for table in loads:
        rows = scan_table(spark, f"{database}.{table}")
        time = F.col("time") if "time" in rows.columns else F.lit(None).cast("timestamp")
        held = rows.groupBy(F.lit(table).alias("table_name"), "camera_id").agg(
            F.count("*").alias("n_rows"), F.min(time).alias("first_time"), F.max(time).alias("last_time"))
        report = report.unionByName(held) if report else held
    return report


def store_by_id(records: DataFrame, path: str) -> None:
    """Write the history sorted by record id and zone.  Each row group then holds a
    narrow range of ids, and a Bloom filter of them."""
    rows = cluster_records(records, ("id_record", "id_zone"), partition_col=None)
    (rows.write.option("parquet.bloom.filter.enabled#id_record", "true")
     .option("parquet.bloom.filter.adaptive.enabled#id_record", "true").parquet(path))


def read_records_by_id(spark: SparkSession, path: str, ids: list[str]) -> DataFrame:
    """The rows with one of a few ids.  The ids reach the Parquet reader, which
    skips all row groups that cannot hold them."""
    # The reader looks up ten values one by one, and only the range of longer lists.
    ids = sorted(set(ids))
    wanted = F.lit(False)
    for start in range(0, len(ids), 10):
        wanted = wanted | F.col("id_record").isin(ids[start:start + 10])
    return spark.read.schema(RECORDS_SCHEMA).parquet(path).where(wanted)


def find_records(spark: SparkSession, root: str, ids: list[str] | None = None, target: str | None = None) -> DataFrame:
    """Look up history rows by record id, by default the lowest id of each camera.
    The store at ``target`` is laid out first if it is absent."""
    target = target or scratch_path(spark, "records-by-id")
    if not path_exists(spark, target):
        store_by_id(_records(spark, root), target)
    if ids is None:
        lowest = _records(spark, root).groupBy("camera_id").agg(F.min("id_record").alias("id"))
        ids = [row.id for row in lowest.collect()]
    return read_records_by_id(spark, target, ids)


def lost_records(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Fact rows for the archived readings of every camera-minute that the history
    lacks altogether.  Their ids come from the reading's file, place and zone, so
    equal readings stay apart and a rerun gives the same ids."""
    minute = ("camera_id", "minute")
    timed = readings.where(F.col("time").isNotNull()).withColumn("minute", minute_start("time"))
    present = records.select("camera_id", minute_start("time").alias("minute")).distinct()
    lost = null_safe_anti_join(timed, present, minute)
    rows = unpivot_zones(lost, ids=("path", "idx", "camera_id", "time")).where(F.col("value").isNotNull())
    return rows.select(record_id(F.lit("archive"), "path", "idx", "id_zone").alias("id_record"), "camera_id", "time",
                       F.col("value").cast("long").alias("client_count"), "id_zone")


def backfill_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Restore from the archive what the history at ``target`` missed, and return
    the rows added.  A history that is absent is filled from ``records`` first."""
    target = target or scratch_path(spark, "history")
    if not path_exists(spark, target):
        cluster_history(spark, root, target)
    # Of times that name only a day, the minute is unknown.
    readings = parse_archive_files(read_table(spark, root, "archive_files"), exact_time=True)
    # Written first, since the rows come from the table that they are added to.
    restored = scratch_path(spark, "restored")
    write_parquet(lost_records(readings, spark.read.parquet(target)), restored)
    added = spark.read.schema(RECORDS_SCHEMA).parquet(restored)
    append_records(added.withColumn("date", utc_date("time")), target)
    return added


HISTORY_MINUTE_STATS_SQL = """
SELECT camera_id, date_trunc('minute', time) AS time, id_zone,
       min(client_count)::DOUBLE AS min, max(client_count)::DOUBLE AS max,
       avg(client_count)::DOUBLE AS mean, sum(client_count)::DOUBLE AS total
FROM (SELECT DISTINCT * FROM records) r WHERE id_zone IS NOT NULL
GROUP BY camera_id, date_trunc('minute', time), id_zone
"""

HISTORY_DAILY_STATS_SQL = """
SELECT camera_id, CAST(time AS DATE) AS day, id_zone,
       max(client_count)::DOUBLE AS max, avg(client_count)::DOUBLE AS mean,
       sum(client_count)::DOUBLE AS total, count(DISTINCT id_record) AS n_rows
FROM (SELECT DISTINCT * FROM records) r WHERE id_zone IS NOT NULL
GROUP BY camera_id, CAST(time AS DATE), id_zone
"""

DEDUPE_RECORDS_SQL = "SELECT DISTINCT * FROM records"

CHECK_ZONE_REFERENCES_SQL = """
SELECT r.*, (r.id_zone IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM zones z WHERE z.camera_id = r.camera_id AND z.id_zone = r.id_zone)) AS orphan
FROM records r
"""

CLUSTER_HISTORY_SQL = "SELECT *, CAST(time AS DATE) AS date FROM records"

HISTORY_RANGE_SQL = """
SELECT * FROM records
WHERE camera_id = 101 AND time >= TIMESTAMPTZ '2024-03-04 09:15:00+00' AND time < TIMESTAMPTZ '2024-03-04 10:45:00+00'
"""

LOAD_WAREHOUSE_HISTORY_SQL = "SELECT * FROM records"

FIND_RECORDS_SQL = """
SELECT * FROM records WHERE id_record IN (SELECT min(id_record) FROM records GROUP BY camera_id)
"""

SETUP_WAREHOUSE_SQL = f"""
SELECT 'zones' AS table_name, camera_id, count(DISTINCT id_zone) AS n_rows, NULL::TIMESTAMPTZ AS first_time,
       NULL::TIMESTAMPTZ AS last_time FROM zones GROUP BY camera_id
UNION ALL
SELECT 'records', camera_id, count(*), min(time), max(time) FROM records GROUP BY camera_id
UNION ALL
SELECT 'stats', camera_id, count(*), min(time), max(time) FROM ({HISTORY_MINUTE_STATS_SQL}) s GROUP BY camera_id
"""
