"""Jobs share out what a well-compressed log holds, so that no task's memory or
reading grows with all of it."""

import datetime as dt
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crowdline.plans import streams
from crowdline.schemas import MESSAGE_SCHEMA
from crowdline.streaming import jobs

START = dt.datetime(2024, 3, 4, 9, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def log(spark):
    """Made-up messages of one camera, one every 20 seconds, the last one twice."""
    root = tempfile.mkdtemp(prefix="run-")
    rows = []
    for offset in [*range(60), 59]:
        at = START + dt.timedelta(seconds=20 * offset)
        rows.append((b"cam-0101", f"{{'time': '{at:%Y-%m-%d %H:%M:%S}', 'zone_1': {offset}, 'zone_2': 1}}".encode(),
                     "zone-counts", 0, offset, at))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/messages.parquet")
    return root


def decoded_plans(monkeypatch):
    """The plans of the messages that jobs decode from now on."""
    plans, decode = [], jobs.msg.decode_messages

    def noted(messages, *args, **kwargs):
        plans.append(messages._jdf.queryExecution().executedPlan().toString())
        return decode(messages, *args, **kwargs)

    monkeypatch.setattr(jobs.msg, "decode_messages", noted)
    return plans


def test_archived_messages_are_spread_before_they_are_decoded(spark, log, monkeypatch):
    plans = decoded_plans(monkeypatch)
    documents = streams.archive_by_minute(spark, log).collect()
    assert [plan.count("hashpartitioning(topic") for plan in plans] == [1]
    assert len(documents) == 20 and {d.n_readings for d in documents} == {3}


def test_messages_of_minute_statistics_are_spread_before_they_are_decoded(spark, log, monkeypatch):
    plans = decoded_plans(monkeypatch)
    stats = streams.stream_minute_stats(spark, log).where("id_zone = 1").orderBy("time").collect()
    assert [plan.count("hashpartitioning(topic") for plan in plans] == [1]
    assert [row.total for row in stats] == [9 * n + 3 for n in range(19)]


def test_history_is_laid_out_before_messages_become_several_rows(spark, log, monkeypatch):
    monkeypatch.setattr(jobs, "MESSAGES_PER_FILE", 20)
    base = tempfile.mkdtemp(prefix="run-")
    jobs.run_to_end(jobs.ingest_history(streams.message_stream(spark, log), f"{base}/records",
                                        f"{base}/quarantine", f"{base}/checkpoint"))
    records = spark.read.parquet(f"{base}/records")
    assert records.count() == records.select("id_record").distinct().count() == 120
    files = (records.groupBy(F.input_file_name().alias("file"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last")).orderBy("first").collect())
    assert len(files) > 1
    assert all(a.last < b.first for a, b in zip(files, files[1:]))
    codecs = {pq.ParquetFile(f.file.removeprefix("file://")).metadata.row_group(0).column(0).compression for f in files}
    assert codecs == {"ZSTD"}
