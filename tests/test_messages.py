import base64

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crowdline.functions.zones import zone_id_from_name
from crowdline.operators import messages as msg
from crowdline.plans import messages as jobs
from tests.conftest import data_dir
from tests.plain_decoder import decode


def _stored_messages(root):
    t = pq.read_table(f"{root}/messages.parquet").to_pylist()
    seen = {}
    for r in t:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_decode_matches_brute_force(spark, name):
    root = data_dir(name)
    ref = _stored_messages(root)
    dec = jobs.decode_messages(spark, root).withColumn("keys", F.map_keys("counts"))
    got = {(r.topic, r.partition, r.offset): r for r in dec.collect()}
    assert set(got) == set(ref)
    for key, row in ref.items():
        expect = decode(row["topic"], row["value"])
        out = got[key]
        if expect is None:
            assert out.error is not None and out.time is None and out.counts is None, (key, row["value"])
        else:
            assert out.error is None, (key, row["value"], out.error)
            assert out.time.replace(tzinfo=None) == expect[0]
            assert dict(out.counts) == expect[1]
            assert out["keys"] == list(expect[1])


def test_bad_messages_partition_the_log(spark):
    root = data_dir("odd")
    dec = jobs.decode_messages(spark, root)
    bad = jobs.bad_messages(spark, root)
    valid_keys = {(r.topic, r.partition, r.offset) for r in dec.where("error IS NULL").collect()}
    bad_rows = bad.collect()
    bad_keys = {(r.topic, r.partition, r.offset) for r in bad_rows}
    assert not valid_keys & bad_keys
    assert len(valid_keys) + len(bad_keys) == dec.count()
    assert all(r.error for r in bad_rows)


def _envelope(spark, rows):
    return spark.createDataFrame(
        [(k, v, t, 0, i, None) for i, (k, v, t) in enumerate(rows)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_decoder_rejects_bad_payloads_without_evaluating(spark):
    # Payloads below are made up for the test, including broken ones.
    good = b"{'time': '2024-01-03 13:15:48', 'zone_1': 8, \"zone_12\": 0}"
    cases = [
        (b"cam-0101", good, "zone-counts"),
        (b"cam-0101", b"1+1", "zone-counts"),
        (b"cam-0101", b"{'time': '2024-01-03 13:15:48', 'zone_1': __import__('os')}", "zone-counts"),
        (b"cam-0101", b"{'time': '2024-01-03 13:15:48', 'zone_1': None}", "zone-counts"),
        (b"cam-0101", b"{'time': '2024-01-03 13:15:48', 'zone_1': True}", "zone-counts"),
        (b"cam-0101", b"{'time': '2024-01-03 13:15:48', 'zone_1': 2.5}", "zone-counts"),
        (b"cam-0101", b"{'time': '2024-01-03 13:15:48', 'zone_1': -1}", "zone-counts"),
        (b"cam-0101", b"{'time': '2024-01-03 13:15:48', 'zone_1': 1, 'zone_1': 2}", "zone-counts"),
        (b"cam-0101", b"{'zone_1': 1}", "zone-counts"),
        (b"cam-0101", b"{'time': '2024-02-30 13:15:48', 'zone_1': 1}", "zone-counts"),
        (b"cam-0101", b"{'time': '2024-01-03 13:15:48', 'zone_1': 1", "zone-counts"),
        (b"cam-0101", b"\xff\xfe{'time': '2024-01-03 13:15:48'}", "zone-counts"),
        (b"cam-0101", b"", "zone-counts"),
        (None, None, "zone-counts"),
        (b"cam-0119", b"not base64!", "zone-counts-v0"),
        (b"cam-0119", base64.b64encode(b"{'time': '2024-01-02-11-18-35', 'zone1': 22, 'zone2': 17}"),
         "zone-counts-v0"),
        (b"garbage", good, "zone-counts"),
    ]
    out = sorted(msg.decode_messages(_envelope(spark, cases)).collect(), key=lambda r: r.offset)
    errors = [r.error for r in out]
    assert errors[0] is None and dict(out[0].counts) == {"zone_1": 8, "zone_12": 0}
    assert out[0].camera_id == 101
    assert all(e is not None for e in errors[1:15]), errors
    assert errors[15] is None and dict(out[15].counts) == {"zone1": 22, "zone2": 17}
    assert out[15].time.strftime("%Y-%m-%d %H:%M:%S") == "2024-01-02 11:18:35"
    assert errors[16] is None and out[16].camera_id is None


def test_publish_round_trips_through_decode(spark):
    root = data_dir("odd")
    pub = jobs.publish_readings(spark, root)
    env = pub.select(F.col("key"), F.col("value"), F.lit("zone-counts").alias("topic"),
                     F.lit(0).alias("partition"), F.col("seq").alias("offset"),
                     F.lit(None).cast("timestamp").alias("timestamp"))
    dec = msg.decode_messages(env)
    assert dec.where("error IS NOT NULL").count() == 0
    readings = {r.seq: r for r in spark.read.parquet(f"{root}/readings.parquet").collect()}
    for r in dec.collect():
        src = readings[r.offset]
        assert r.time == src.time
        expect = {f"zone_{n}": src[f"zone_{n}"] for n in range(1, 8) if src[f"zone_{n}"] is not None}
        assert dict(r.counts) == expect
    b64 = {r.seq: r.value for r in jobs.publish_readings_base64(spark, root).collect()}
    plain = {r.seq: r.value for r in pub.collect()}
    assert b64.keys() == plain.keys()
    assert all(base64.b64decode(b64[k]) == plain[k] for k in plain)


def test_record_ids_stable_and_unique(spark):
    root = data_dir("odd")
    a = jobs.record_ids(spark, root)
    b = jobs.record_ids(spark, root)
    ids = [r.id_record for r in a.collect()]
    assert len(ids) == len(set(ids))
    assert all(len(i) == 36 and i.count("-") == 4 for i in ids)
    assert sorted(a.collect()) == sorted(b.repartition(3).collect())


def _valid_stored_messages(root):
    out = {}
    for key, row in _stored_messages(root).items():
        d = decode(row["topic"], row["value"])
        if d is not None:
            out[key] = (row, d)
    return out


def test_message_records_and_readings_match_brute_force(spark):
    import re
    root = data_dir("odd")
    ref = _valid_stored_messages(root)
    expect_records = sorted(
        (k[0], k[1], k[2], zone, cnt, int(m.group(1)) if (m := re.fullmatch(r"zone_?([0-9]+)", zone)) else None)
        for k, (row, (time, counts)) in ref.items() for zone, cnt in counts.items())
    got_records = sorted((r.topic, r.partition, r.offset, r.zone, r["count"], r.id_zone)
                         for r in jobs.message_records(spark, root).collect())
    assert got_records == expect_records
    expect_wide = sorted(
        (k[0], k[1], k[2], *[counts.get(f"zone_{n}") for n in range(1, 8)])
        for k, (row, (time, counts)) in ref.items() if k[0] == "zone-counts")
    got_wide = sorted((r.topic, r.partition, r.offset, *[r[f"zone_{n}"] for n in range(1, 8)])
                      for r in jobs.message_readings(spark, root).collect())
    assert got_wide == expect_wide


def test_very_long_payloads_and_trailing_newlines(spark):
    # Made-up payloads: 20,000 keys, the same cut short, and a time that ends in a newline.
    pairs = ", ".join(f"'zone_{i}': {i}" for i in range(1, 20_001))
    whole = "{'time': '2024-03-04 08:15:48', " + pairs + "}"
    rows = [(i, value.encode()) for i, value in enumerate(
        [whole, whole[:-1], "{'time': '2024-03-04 08:15:48\n', 'zone_1': 1}"])]
    log = spark.createDataFrame(rows, "offset long, value binary").selectExpr(
        "CAST('cam-0101' AS BINARY) AS key", "value", "'zone-counts' AS topic", "0 AS partition", "offset",
        "timestamp_seconds(0) AS timestamp")
    found = {r.offset: (r.error is None, r.counts and len(r.counts)) for r in msg.decode_messages(log).collect()}
    assert found[0] == (True, 20_000)
    assert not found[1][0] and not found[2][0]


def test_white_space_around_zone_names(spark):
    names = spark.createDataFrame([("zone_3\t",), ("\n Zone12 ",), ("zone_3 x",)], "name string")
    assert [r[0] for r in names.select(zone_id_from_name(F.col("name"))).collect()] == [3, 12, None]
