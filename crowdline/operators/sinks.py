"""Sinks: table writes, keyed upserts, message folders and per-partition
writers to external stores.

Plain Parquet has no transactional merge, so keyed upserts rewrite only the
partitions the new rows touch: old rows of those partitions that the new
rows do not replace, plus the new rows, are written to a folder beside the
table and then put in its place with a dynamic partition overwrite.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.session import file_system, remove_folder

log = logging.getLogger(__name__)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, on whatever file system holds it."""
    hpath, fs = file_system(spark, path)
    return fs.exists(hpath)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by=(), sort_by=()) -> None:
    w = df
    if sort_by:
        w = w.sortWithinPartitions(*partition_by, *sort_by)
    writer = w.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and its zone, record and statistics tables if
    absent, as Parquet tables under ``location``.  The schemas are the ones
    the jobs write, so DDL and writers cannot disagree."""
    from crowdline.schemas import RECORDS_SCHEMA, STATS_SCHEMA, ZONES_SCHEMA

    def cols(schema):
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.zones ({cols(ZONES_SCHEMA)}) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.records ({cols(RECORDS_SCHEMA)}, `date` date) "
              "USING parquet PARTITIONED BY (`date`)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.stats ({cols(STATS_SCHEMA)}, `date` date) "
              "USING parquet PARTITIONED BY (`date`)")


def publish_messages(df: DataFrame, target, order=("seq",), by=("key",)) -> None:
    """Publish messages (``key``, ``value`` and any extra columns).

    ``target`` is a folder that a file stream or batch scan reads as a
    topic, or a dict with ``servers`` and ``topic`` for a broker (Spark's
    Kafka sink; the connector must be on the classpath).  A broker stores
    messages as they are sent, so one task sends all of a key's messages, in
    order.  In a folder, files are range-partitioned by ``by`` then ``order``,
    and a key holding many rows spans several tasks.
    """
    cols = [*by, *order]
    if isinstance(target, dict):
        (df.repartition(*by).sortWithinPartitions(*cols).select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", target["servers"]).option("topic", target["topic"]).save())
        return
    df.repartitionByRange(*cols).sortWithinPartitions(*cols).write.mode("append").parquet(target)


def cluster_records(df: DataFrame, keys=("time",), partition_col: str | None = "date") -> DataFrame:
    """Lay rows out by a sort key so that range reads skip files.

    Range partitioning gives each task a contiguous key range (so the files
    of one date cover non-overlapping time ranges), and rows are sorted
    within each file, which makes Parquet min/max statistics selective.
    """
    lead = [partition_col] if partition_col else []
    return df.repartitionByRange(*lead, *keys).sortWithinPartitions(*lead, *keys)


def append_records(df: DataFrame, path: str, batch_id: int | None = None, in_ranges: bool = False) -> None:
    """Append fact rows to the history folder, partitioned by ``date`` and
    clustered by time; duplicates stay.  With ``in_ranges``, each partition of
    ``df`` already holds a range of time of its own.

    The rows of a stream's batch get a folder of their own (``batch=<id>``),
    so a replayed batch replaces its rows instead of repeating them.
    """
    rows = df.sortWithinPartitions("date", "time") if in_ranges else cluster_records(df)
    # Record ids are random hex digits: only a codec that packs digits shortens them.
    writer = rows.write.option("compression", "zstd").partitionBy("date")
    if batch_id is None:
        writer.mode("append").parquet(path)
    else:
        writer.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _replace(rows: DataFrame, path: str, partition_col: str | None) -> None:
    """Replace the table, or the partitions that ``rows`` touch.  A partition's
    rows are brought together first, so that it gets few files."""
    if partition_col:
        rows = rows.hint("rebalance", partition_col)
    writer = rows.write.mode("overwrite")
    if partition_col:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
    writer.parquet(path)


def upsert(spark: SparkSession, new: DataFrame, path: str, keys, partition_col: str | None = None) -> None:
    """Write ``new`` into the Parquet table at ``path`` by ``keys``.

    A key already present is replaced in all columns; other stored rows stay.
    The incoming rows must have unique keys, so a replay writes the same
    table.  With ``partition_col``, only partitions that ``new`` touches are
    read and rewritten.

    The merged rows are written in full to ``<path>-pending`` before the table
    changes.  If a crash cuts the change short, the next upsert repeats it from
    there first, so no stored row is lost.
    """
    keys = list(keys)
    pending = f"{path.rstrip('/')}-pending"
    if path_exists(spark, f"{pending}/_SUCCESS"):
        _replace(spark.read.schema(new.schema).parquet(pending), path, partition_col)
    new = new.checkpoint()
    if not path_exists(spark, path):
        _replace(new, path, partition_col)
        return
    # The stored table has the incoming rows' schema; reading with it also
    # works when earlier writes were empty and left no data files.
    old = spark.read.schema(new.schema).parquet(path)
    if partition_col:
        # The partitions one write touches are few (the dates of a batch), so
        # they are listed and filtered on, which prunes the scan statically.
        touched = [r[0] for r in new.select(partition_col).distinct().collect()]
        old = old.where(F.col(partition_col).isin(touched))
    kept = null_safe_anti_join(old, new.select(*keys), keys)
    merged = kept.unionByName(new.select(*old.columns))
    merged.write.mode("overwrite").parquet(pending)
    _replace(spark.read.schema(new.schema).parquet(pending), path, partition_col)
    remove_folder(spark, pending)


def null_safe_anti_join(old: DataFrame, new_keys: DataFrame, keys) -> DataFrame:
    """Rows of ``old`` whose key is absent from ``new_keys``; null key parts
    match each other, so a null camera is a key like any other."""
    renamed = new_keys.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_new_{k}"))
        cond = c if cond is None else cond & c
    return old.join(renamed, cond, "left_anti")


def merge_by_key(store: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Keyed merge as a plan: batch rows replace stored rows with the same key."""
    keys = list(keys)
    return null_safe_anti_join(store, batch.select(*keys), keys).unionByName(batch.select(*store.columns))


def merge_newer(store: DataFrame, batch: DataFrame, keys, order: str = "seq") -> DataFrame:
    """Keyed merge in which the row with the higher ``order`` wins, so the
    result does not depend on the order batches arrive in; merging the same
    batch again changes nothing.  Each key holds at most one stored and one
    incoming row, so the window groups are tiny."""
    from pyspark.sql import Window
    both = store.unionByName(batch.select(*store.columns))
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return both.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def write_partitions(df: DataFrame, connect, write_row, close=None) -> int:
    """Write rows from the executors to an external store.

    ``connect()`` opens one connection per partition; ``write_row(conn,
    row)`` writes one row.  A failed row is logged and the partition goes on.
    Returns the number of failed rows, summed with an accumulator.  Tasks can
    be retried, so the store should be keyed (a retried write replaces).
    """
    failures = df.sparkSession.sparkContext.accumulator(0)

    def run(rows):
        conn = connect()
        try:
            for row in rows:
                try:
                    write_row(conn, row)
                except Exception as exc:  # keep writing the rest of the partition
                    log.warning("failed to write %s: %s", row, exc)
                    failures.add(1)
        finally:
            if close is not None:
                close(conn)
            elif hasattr(conn, "close"):
                conn.close()

    df.foreachPartition(run)
    return failures.value


def write_documents(df: DataFrame, root: str, path_col: str = "relpath", body_col: str = "document") -> None:
    """Write each row's text to its own file ``<root>/<relpath>``.

    Files are written from the executors, each task opening the target file
    system once; an existing file is replaced, so a replayed batch writes
    the same files.
    """
    def run(rows):
        import pyarrow.fs as pafs
        # Arrow knows Hadoop's s3a file system by the plain name.
        fs, base = pafs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
        for row in rows:
            target = f"{base.rstrip('/')}/{row[path_col]}"
            fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
            with fs.open_output_stream(target) as out:
                out.write(row[body_col].encode("utf-8"))

    df.select(path_col, body_col).foreachPartition(run)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a relational table.  Each partition is written in one
    transaction, so rows that share a partition commit together."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def append_jdbc_counts(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append ``(camera_id, id_zone, time, count)`` rows to a relational
    table, keeping each message's rows in one partition so they commit in
    one transaction."""
    keys = [c for c in ("topic", "partition", "offset") if c in df.columns]
    rows = df.repartition(*keys) if keys else df
    append_jdbc(rows.select("camera_id", "id_zone", "time", "count"), url, table, properties)
