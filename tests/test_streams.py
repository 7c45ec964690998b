import os
import tempfile

import pyarrow.parquet as pq

from crowdline.operators import messages as msg
from crowdline.plans import ordered, streams
from crowdline.streaming import jobs
from tests.conftest import data_dir


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_stream_minute_stats_equals_batch_rule(spark):
    root = data_dir("odd")
    for lateness in (0, 45):
        stream = streams.stream_minute_stats(spark, root, lateness)
        batch = ordered.stream_rule_minute_stats(spark, root, lateness)
        assert _rows(stream, streams.STATS_COLUMNS) == _rows(batch, streams.STATS_COLUMNS)


def test_stream_minute_runs_are_closed_batch_runs(spark):
    root = data_dir("odd")
    cols = ["camera_id", "run_start", "id_zone", "minute", "n_messages", "min", "max", "mean", "total"]
    assert _rows(streams.stream_minute_runs(spark, root), cols) == _rows(ordered.closed_runs(spark, root), cols)


def test_archive_documents_match_batch(spark):
    import json
    root = data_dir("odd")
    stream = {(r.camera_id, r.minute): r for r in streams.archive_by_minute(spark, root).collect()}
    batch = {(r.camera_id, r.minute): r for r in ordered.archive_documents(spark, root).collect()}
    assert stream.keys() == batch.keys()
    for k, r in batch.items():
        doc = json.loads(r.document)
        assert json.loads(stream[k].document) == doc
        assert len(doc) == r.n_readings == stream[k].n_readings
        assert all(list(item)[0] == "time" for item in doc)


def test_history_ingest_matches_records_job(spark):
    root = data_dir("odd")
    stream = streams.history_ingest(spark, root)
    batch = msg.history_rows(msg.decode_messages(msg.dedupe_messages(spark.read.parquet(f"{root}/messages.parquet"))))
    assert _rows(stream) == _rows(batch, stream.columns)


def _split_log(root, folder):
    """Write the log as two files, by arrival time, to stream them in turn."""
    t = pq.read_table(f"{root}/messages.parquet").sort_by("timestamp")
    half = t.num_rows // 2
    os.makedirs(folder, exist_ok=True)
    return [(t.slice(0, half), f"{folder}/part-0.parquet"), (t.slice(half), f"{folder}/part-1.parquet")]


def test_latest_stream_equals_batch(spark):
    root = data_dir("odd")
    stream = streams.stream_latest(spark, root)
    batch = jobs.latest_from_messages(ordered.valid(spark, root))
    assert _rows(stream, batch.columns) == _rows(batch)


def test_tables_of_one_file_several_files_and_none_are_read(spark):
    root = data_dir("odd")
    base = tempfile.mkdtemp(prefix="run-")
    log = spark.read.parquet(f"{root}/messages.parquet")
    log.repartition(3).write.parquet(f"{base}/many/messages.parquet")
    log.limit(0).write.parquet(f"{base}/none/messages.parquet")
    assert _rows(streams.history_ingest(spark, f"{base}/many")) == _rows(streams.history_ingest(spark, root))
    for job in (streams.message_scan, streams.history_ingest, streams.archive_by_minute, streams.stream_latest,
                streams.stream_minute_stats, streams.stream_minute_runs, streams.minute_batch_job):
        assert job(spark, f"{base}/none").count() == 0


def test_main_consumer_archives_every_run(spark):
    root = data_dir("odd")
    runs = {(r.camera_id, r.run_start, r.minute, r.n_messages) for r in ordered.minute_runs(spark, root).collect()}
    stored = {(r.camera_id, r.run_start, r.minute, r.n_messages) for r in streams.minute_batch_job(spark, root).collect()}
    assert stored == runs
