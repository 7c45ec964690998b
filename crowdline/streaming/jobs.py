"""Streaming jobs.  Each takes a streaming DataFrame and sink locations and
returns the started ``StreamingQuery``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdline.functions.times import minute_start, utc_date, utc_text
from crowdline.functions.zones import camera_code, zone_id_from_key
from crowdline.operators import messages as msg
from crowdline.operators import inference, spatial
from crowdline.operators import windows as win
from crowdline.operators.joins import small_side
from crowdline.operators.sinks import (
    append_jdbc_counts,
    append_records,
    merge_newer,
    path_exists,
    upsert,
    write_documents,
)
from crowdline.schemas import LATEST_SCHEMA, MESSAGE_KEY, STATS_KEY
from crowdline.streaming.processed import PROCESSED_SCHEMA, unprocessed, with_messages
from crowdline.streaming.state import batch_ids, read_state, write_state

COUNTS_TYPE = T.MapType(T.StringType(), T.LongType())
OPEN_MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("camera_id", T.LongType()),
    T.StructField("time", T.TimestampType()), T.StructField("counts", COUNTS_TYPE)])
# Messages whose history rows one task sorts and writes to a file.
MESSAGES_PER_FILE = 200_000
MAX_SCHEMA = T.StructType([T.StructField("max_time", T.TimestampType())])


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool = True,
           name: str | None = None):
    def process_rows(df, batch_id):
        if not df.isEmpty():
            process(df, batch_id)

    writer = stream.writeStream.foreachBatch(process_rows).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _start_once(messages: DataFrame, process, checkpoint: str, available_now: bool = True):
    """Start a job that processes each message once, however late it or a copy
    of it arrives.  The offsets processed are kept beside the checkpoint."""
    folder = f"{checkpoint}-processed"

    def once(df, batch_id):
        processed = read_state(df.sparkSession, folder, batch_id, PROCESSED_SCHEMA)
        new = unprocessed(df, processed)
        # To a job that has processed nothing yet, every message is new.
        if processed.isEmpty() or not new.select("offset").isEmpty():
            process(new, batch_id)
        write_state(with_messages(processed, df), folder, batch_id)

    return _start(messages, once, checkpoint, available_now)


def _not_stored(rows: DataFrame, path: str, batch_id: int, keys, date: str | None = None) -> DataFrame:
    """Rows whose key no earlier batch has stored.  With ``date``, only the dates
    that the rows touch are looked through."""
    if not batch_id or not path_exists(rows.sparkSession, path):
        return rows
    schema = T.StructType([*rows.schema.fields, T.StructField("batch", T.IntegerType())])
    stored = rows.sparkSession.read.schema(schema).parquet(path).where(F.col("batch") < batch_id)
    if date:
        stored = stored.where(F.col(date).isin([r[0] for r in rows.select(date).distinct().collect()]))
    return rows.join(stored.select(*keys), list(keys), "left_anti")


def _rows_of_touched_minutes(rows: DataFrame, store: str, batch_id: int) -> DataFrame:
    """Store a batch's rows (with ``camera_id`` and ``minute``), and return all
    stored rows of the camera-minutes among them.  The store is divided by hour,
    so only the hours that the batch touches are read."""
    spark = rows.sparkSession
    # An hour's rows are brought together first, so that tasks don't each write a file for every hour.
    (rows.withColumn("hour", F.date_format("minute", "yyyy-MM-dd-HH")).hint("rebalance", "hour")
     .write.mode("overwrite").partitionBy("hour").parquet(f"{store}/batch={batch_id}"))
    # A batch without a valid row leaves no file that tells its columns.
    schema = T.StructType([*rows.schema.fields, T.StructField("hour", T.StringType())])
    touched = (spark.read.schema(schema).parquet(f"{store}/batch={batch_id}")
               .select(F.col("camera_id").alias("camera"), F.col("minute").alias("at"), "hour").distinct())
    hours = [r[0] for r in touched.select("hour").distinct().collect()]
    stored = (spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])).parquet(store)
              .where((F.col("batch") <= batch_id) & F.col("hour").isin(hours)))
    same = F.col("camera_id").eqNullSafe(F.col("camera")) & (F.col("minute") == F.col("at"))
    return stored.join(touched.drop("hour"), same, "left_semi").select(*rows.columns)


def scan_messages(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Copy the log, unchanged, to a Parquet folder (exactly-once file sink)."""
    writer = (stream.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_history(stream: DataFrame, records: str, quarantine: str, checkpoint: str,
                   available_now: bool = True):
    """Decode messages and append one fact row per zone key to the history.

    Each micro-batch writes its own folder (``batch=<id>``, date-partitioned
    inside), so a replayed batch replaces its rows instead of repeating them;
    undecodable messages go to the quarantine with their reason.  Record ids come
    from the message, so a copy that arrives in a later batch is known by its ids.
    """
    def process(df, batch_id):
        dec = msg.decode_messages(msg.dedupe_messages(df), keep=("value",)).persist()
        # Messages are laid out by time before they become several rows each.
        valid = msg.valid_messages(dec)
        by_time = valid.repartitionByRange(valid.count() // MESSAGES_PER_FILE + 1, "time")
        rows = msg.history_rows(by_time).withColumn("date", utc_date("time"))
        new = _not_stored(rows, records, batch_id, ("id_record",), "date")
        append_records(new, records, batch_id, in_ranges=new is rows)
        bad = dec.where(F.col("error").isNotNull()).select(*MESSAGE_KEY, "camera_id", "value", "error")
        (_not_stored(bad, quarantine, batch_id, MESSAGE_KEY)
         .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        dec.unpersist()

    return _start(stream, process, checkpoint, available_now)


def ingest_legacy(stream: DataFrame, records: str, report: str, checkpoint: str,
                  export: bool = False, jdbc: dict | None = None, available_now: bool = True):
    """Legacy two-zone topic: two fact rows per message (zone1, zone2).

    With ``export`` the rows are ``(camera_id, id_zone, time, count)`` for a
    relational table (appended over JDBC when ``jdbc`` holds ``url`` and
    ``table``); otherwise history rows with replay-stable ids.  Messages
    lacking a named key are reported.
    """
    def process(df, batch_id):
        dec = msg.decode_messages(df.where(F.col("topic") == msg.LEGACY_TOPIC)).persist()
        rows, missing = msg.legacy_fan_out(dec)
        if export:
            out = rows.select("camera_id", "id_zone", "time", "count")
        else:
            out = msg.with_record_ids(rows, "id_zone").select(
                "id_record", "camera_id", "time", F.col("count").alias("client_count"), "id_zone")
        if export and jdbc:
            append_jdbc_counts(rows, jdbc["url"], jdbc["table"], jdbc.get("properties"))
        else:
            out.write.mode("overwrite").parquet(f"{records}/batch={batch_id}")
        missing.write.mode("overwrite").parquet(f"{report}/batch={batch_id}")
        dec.unpersist()

    return _start_once(stream, process, checkpoint, available_now)


def latest_from_messages(valid: DataFrame) -> DataFrame:
    """Per camera and zone key: the count of the highest-offset message."""
    rows = (valid.where(F.col("camera_id").isNotNull())
            .select("camera_id", "offset", "time", F.explode("counts").alias("zone", "count"))
            .withColumn("id_zone", zone_id_from_key(F.col("zone"))))
    latest = rows.groupBy("camera_id", "id_zone").agg(
        F.max_by("time", "offset").alias("time"), F.max_by("count", "offset").alias("count"),
        F.max("offset").alias("seq"))
    return latest.select(F.concat_ws(":", F.lit("record"), F.col("camera_id").cast("string"),
                                     F.col("id_zone").cast("string")).alias("key"),
                         "camera_id", "id_zone", "time", "count", "seq")


def keep_latest(stream: DataFrame, state: str, checkpoint: str, available_now: bool = True):
    """Keep each camera-zone's last value: every batch overwrites the stored
    entry of the keys it carries with its own latest row, unless the stored
    one arrived later (higher offset), and leaves the other keys alone.  Copies
    of a message change nothing."""
    def process(df, batch_id):
        valid = msg.valid_messages(msg.decode_messages(df))
        batch = latest_from_messages(valid)
        store = read_state(df.sparkSession, state, batch_id, LATEST_SCHEMA)
        write_state(merge_newer(store, batch, ("camera_id", "id_zone")), state, batch_id)

    return _start(stream, process, checkpoint, available_now)


def _stats_table_upsert(spark, stats: DataFrame, target: str) -> None:
    upsert(spark, stats.withColumn("date", utc_date("time")), target, STATS_KEY, "date")


def minute_stats_stream(stream: DataFrame, stats: str, state: str, checkpoint: str,
                        lateness_s: int = 0, available_now: bool = True):
    """Tumbling one-minute statistics per camera and zone key.

    The watermark follows every message: a message is dropped when its
    minute ended at or before the largest earlier event time less the
    lateness, whatever the micro-batch boundaries.  Kept messages of open
    minutes are the state, each once; a minute is emitted (upserted into the
    stats table) once the watermark passes its end.  A copy that arrives after
    that is late like any other message.
    """
    def process(df, batch_id):
        spark = df.sparkSession
        prev = read_state(spark, f"{state}/max", batch_id, MAX_SCHEMA).first()
        prev_max = prev[0] if prev else None
        valid = msg.valid_messages(msg.decode_messages(msg.spread_messages(df), keep=("timestamp",))).persist()
        rows = win.apply_lateness(valid, lateness_s, initial_max=prev_max)
        kept = rows.where(~F.col("late")).select(*[f.name for f in OPEN_MESSAGE_SCHEMA.fields])
        batch_max = valid.agg(F.max("time")).first()[0]
        new_max = max([t for t in (prev_max, batch_max) if t is not None], default=None)
        pending = (msg.spread_messages(read_state(spark, f"{state}/open", batch_id, OPEN_MESSAGE_SCHEMA).unionByName(kept))
                   .dropDuplicates(list(MESSAGE_KEY)).withColumn("minute", minute_start("time")).persist())
        if new_max is not None:
            done = win.closed(pending, new_max, lateness_s)
            _stats_table_upsert(spark, win.window_zone_stats(done), stats)
            remaining = pending.where(~win.is_closed(new_max, lateness_s))
        else:
            remaining = pending
        write_state(remaining.select(*[f.name for f in OPEN_MESSAGE_SCHEMA.fields]), f"{state}/open", batch_id)
        write_state(spark.createDataFrame([(new_max,)], MAX_SCHEMA), f"{state}/max", batch_id)
        pending.unpersist()
        valid.unpersist()

    return _start(stream, process, checkpoint, available_now)


def _split_runs(runs: DataFrame):
    # One row per camera.
    last = small_side(runs.groupBy("camera_id").agg(F.max("run_start").alias("run_start")))
    closed = runs.join(last, ["camera_id", "run_start"], "left_anti")
    still_open = runs.join(last, ["camera_id", "run_start"], "left_semi")
    return closed, still_open


def _run_file(df: DataFrame) -> DataFrame:
    return df.withColumn("relpath", F.concat(
        F.lit("occupancy/"), camera_code("camera_id"), F.lit("/"),
        F.date_format(utc_date("minute"), "yyyy-MM-dd"), F.lit("/data_"),
        utc_text("minute", "yyyy-MM-dd_HH-mm-ss"), F.lit("_"),
        F.lpad(F.col("run_start").cast("string"), 12, "0"), F.lit(".json")))


def _store_runs(rows: DataFrame, runs: str, archive: str | None, stats: str | None, index: str | None) -> None:
    """Upsert the statistics of runs; with an archive, also write a file per run
    and let each camera-minute's latest run stand in the stats table."""
    spark = rows.sparkSession
    new = win.run_stats(rows).withColumn("date", utc_date("minute")).persist()
    upsert(spark, new, runs, ("camera_id", "run_start", "id_zone"), "date")
    if archive:
        docs = _run_file(win.documents(rows, ("camera_id", "run_start", "minute"))).persist()
        write_documents(docs, archive)
        entries = docs.select("camera_id", "run_start", "minute", F.col("n").alias("n_messages"),
                              win.archive_name(F.col("minute")).alias("name"), "document")
        upsert(spark, entries.withColumn("date", utc_date("minute")), index, ("camera_id", "run_start"), "date")
        # A run may arrive after a later one of its minute, so all are compared.
        minutes = new.select("date", "camera_id", "minute").distinct()
        latest = (spark.read.schema(new.schema).parquet(runs).join(minutes, ["date", "camera_id", "minute"], "left_semi")
                  .groupBy("camera_id", "minute", "id_zone")
                  .agg(F.max_by(F.struct("min", "max", "mean", "total"), "run_start").alias("s")))
        _stats_table_upsert(spark, latest.select(
            "camera_id", F.col("minute").alias("time"), "id_zone", "s.*"), stats)
        docs.unpersist()
    new.unpersist()


def minute_runs_stream(stream: DataFrame, runs: str, state: str, checkpoint: str,
                       archive: str | None = None, stats: str | None = None,
                       index: str | None = None, available_now: bool = True):
    """Cut each camera's messages into minute runs in arrival order.

    The open run of each camera (its messages) is the state; a run is
    emitted once the next run of its camera begins.  Messages that arrive after
    later ones, with offsets below the open run, form runs of their own.  Emitted run statistics
    are upserted by (camera_id, run_start, id_zone), never by minute.  With
    ``archive``, ``stats`` and ``index`` the job is the main consumer: each
    run is also archived as its own JSON file, listed in the index, and the
    stats table holds the latest run of each camera-minute.
    """
    def process(df, batch_id):
        spark = df.sparkSession
        valid = (msg.valid_messages(msg.decode_messages(df)).where(F.col("camera_id").isNotNull())
                 .select(*[f.name for f in OPEN_MESSAGE_SCHEMA.fields]))
        opened = read_state(spark, state, batch_id, OPEN_MESSAGE_SCHEMA)
        # One row per camera.
        first = opened.groupBy("camera_id").agg(F.min("offset").alias("first_offset"))
        valid = valid.join(first, "camera_id", "left").withColumn(
            "late", F.coalesce(F.col("offset") < F.col("first_offset"), F.lit(False))).drop("first_offset").persist()
        pending = opened.unionByName(valid.where(~F.col("late")).drop("late"))
        # Runs are cut once, and then read for every output.
        cut = win.with_runs(pending).persist()
        late = win.with_runs(valid.where("late").drop("late")).persist()
        closed, still_open = _split_runs(cut)
        _store_runs(closed.unionByName(late), runs, archive, stats, index)
        write_state(still_open.select(*[f.name for f in OPEN_MESSAGE_SCHEMA.fields]), state, batch_id)
        for kept in (cut, late, valid):
            kept.unpersist()

    return _start_once(stream, process, checkpoint, available_now)


def store_open_runs(spark: SparkSession, runs: str, state: str, archive: str, stats: str, index: str) -> None:
    """Store each camera's open run when the main consumer stops.  After a
    restart, the longer run replaces it under the same key and file name."""
    ids = batch_ids(spark, state)
    if ids:
        pending = spark.read.schema(OPEN_MESSAGE_SCHEMA).parquet(f"{state}/batch={ids[-1]}")
        _store_runs(win.with_runs(pending), runs, archive, stats, index)


def minute_files(rows: DataFrame) -> DataFrame:
    """One JSON array document per camera and minute, with its archive path."""
    return win.documents(rows, ("camera_id", "minute")).withColumn("relpath", F.concat(
        F.lit("occupancy/"), F.coalesce(camera_code("camera_id"), F.lit("cam-unknown")), F.lit("/"),
        F.date_format(utc_date("minute"), "yyyy-MM-dd"), F.lit("/"), win.archive_name(F.col("minute"))))


def archive_stream(stream: DataFrame, archive: str, messages_store: str, index: str,
                   checkpoint: str, available_now: bool = True):
    """Archive valid messages as one JSON array per camera and minute.

    Each batch stores its messages, then rebuilds the document of every
    camera-minute it touched from all stored messages of that minute, so a
    message arriving later lands in the right file.
    """
    def process(df, batch_id):
        spark = df.sparkSession
        valid = (msg.valid_messages(msg.decode_messages(msg.spread_messages(df)))
                 .select(*[f.name for f in OPEN_MESSAGE_SCHEMA.fields])
                 .withColumn("minute", minute_start("time")))
        # One shuffle brings a document's messages together, copies included.
        minute = ("camera_id", "minute")
        rows = _rows_of_touched_minutes(valid, messages_store, batch_id).repartition(*minute)
        docs = minute_files(rows.dropDuplicates([*minute, *MESSAGE_KEY])).persist()
        write_documents(docs, archive)
        upsert(spark, docs.select("camera_id", "minute", win.archive_name(F.col("minute")).alias("name"),
                                  "document", F.col("n").alias("n_readings"), "relpath",
                                  utc_date("minute").alias("date")),
               index, ("camera_id", "minute"), "date")
        docs.unpersist()

    return _start(stream, process, checkpoint, available_now)


def frame_occupancy_stream(frames: DataFrame, dets: DataFrame, zones: DataFrame, cameras: DataFrame,
                           target: str, checkpoint: str, publish: bool = False,
                           available_now: bool = True):
    """Count people per zone for frames as they arrive (detections, zones
    and cameras are fixed lookups) and append wide readings, or with
    ``publish`` one message per frame.  A frame never spans two batches, so
    frames without counted detections still get zeros."""
    from crowdline.plans.occupancy import occupancy_messages

    def process(df, batch_id):
        # Only detections of the batch's own frames are shuffled.
        arrived = small_side(df.select("frame_id").distinct())
        wide = spatial.frame_occupancy(df, dets.join(arrived, "frame_id", "left_semi"), zones, cameras)
        if publish:
            out = occupancy_messages(wide, cameras)
            out = out.repartitionByRange("camera_id", "frame_id").sortWithinPartitions("camera_id", "frame_id")
            out.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        else:
            wide.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return _start(frames, process, checkpoint, available_now)


def detection_stream(frames: DataFrame, detector: DataFrame, cameras: DataFrame, detections: str, broken: str,
                     checkpoint: str, available_now: bool = True):
    """Detect objects in pictures as they arrive.  Each batch appends its boxes to
    the detections and lists its broken pictures."""
    def process(df, batch_id):
        with inference.few_pictures_at_once(df.sparkSession):
            scanned = inference.scan_pictures(df, detector).checkpoint()
        boxes = inference.scanned_detections(scanned, cameras)
        boxes.write.mode("overwrite").parquet(f"{detections}/batch={batch_id}")
        inference.broken_pictures(scanned).write.mode("overwrite").parquet(f"{broken}/batch={batch_id}")

    return _start(frames, process, checkpoint, available_now)


def stored_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that a stream's batches have written below ``path``, if any."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def refresh_stats(files: DataFrame, stats: str, store: str, checkpoint: str, available_now: bool = True):
    """Catch-up job over archive files: each run takes only files not seen
    before (the checkpoint remembers them), recomputes every camera-minute a
    new file touches from the readings of all files seen so far, and
    replaces those minutes in the stats table.

    ``files`` is a stream of ``(path, modified, content)`` rows, one per
    file.  Parsed readings of every file are kept in ``store`` (one folder
    per batch, divided by hour) so old files are not parsed again.
    """
    from crowdline.plans.archive import archive_stats
    from crowdline.sources.archive import parse_archive_files

    def process(df, batch_id):
        readings = (parse_archive_files(df).where(F.col("time").isNotNull())
                    .withColumn("minute", minute_start("time")))
        rows = _rows_of_touched_minutes(readings, store, batch_id)
        _stats_table_upsert(df.sparkSession, archive_stats(rows.drop("minute")), stats)

    return _start(files, process, checkpoint, available_now)


def archive_file_stream(spark, folder: str, max_files: int | None = None) -> DataFrame:
    """Archive files under ``folder`` as a stream of whole files."""
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.json"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("content"))
