import datetime as dt

import pytest
from pyspark.sql import functions as F

from crowdline.functions.times import normalize_time
from crowdline.operators import columns as C
from crowdline.operators.messages import decode_messages, pack_json_batches


def test_time_parse_and_format(spark):
    df = spark.createDataFrame([("2024-01-02-11-18-35",), ("2024-01-02-11-18-3",)], "time string")
    loose = C.parse_time(df, "yyyy-MM-dd-HH-mm-ss", strict=False).collect()
    assert loose[0].time.strftime("%Y-%m-%d %H:%M:%S") == "2024-01-02 11:18:35" and loose[1].time is None
    with pytest.raises(Exception):
        C.parse_time(df, "yyyy-MM-dd-HH-mm-ss").collect()
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 4, 8, 15, 47, 750000),)], "time timestamp")
    assert C.format_time(ts).first().time_text == "2024-03-04 08:15:47"
    secs = spark.createDataFrame([(1709540147.75,)], "time double")
    assert C.format_time(secs).first().time_text == "2024-03-04 08:15:47"


def test_normalize_time_requires_a_time_column(spark):
    with pytest.raises(ValueError):
        normalize_time(spark.createDataFrame([(1,)], "zone_1 long"))
    dates = spark.createDataFrame([("2024-01-01",), ("garbage",)], "time string")
    got = [r.time for r in normalize_time(dates).collect()]
    assert got[0].strftime("%Y-%m-%d %H:%M") == "2024-01-01 00:00" and got[1] is None


def test_zone_ids_counts_keys_and_ids(spark):
    df = spark.createDataFrame([("zone_2", "3"), ("zone_10", "x"), ("zone12", "4.5"), ("other", None)],
                               "zone string, value string")
    out = C.cast_counts(C.extract_zone_id(df), "value").collect()
    assert [r.id_zone for r in out] == [2, 10, 12, None]
    assert [r.value for r in out] == [3.0, None, 4.5, None]
    keyed = C.entity_key(spark.createDataFrame([(101, 3)], "camera_id long, id_zone int"), "zone")
    assert keyed.first().key == "zone:101:3"
    rows = spark.createDataFrame([("t", 0, 5, "zone_1"), ("t", 0, 6, "zone_1")], "topic string, partition int, offset long, zone string")
    ids = [r.id_record for r in C.add_record_id(rows).collect()]
    assert len(set(ids)) == 2 and ids == [r.id_record for r in C.add_record_id(rows).collect()]


def test_minute_key_and_archive_name(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 8, 15, 48),)], "time timestamp")
    r = C.archive_name(C.minute_key(df)).first()
    assert r.name == "data_2024-03-04_08-15-00.json"


def test_pack_json_batches_orders_by_offset(spark):
    import json
    # Messages made up for the test.
    rows = [(b"cam-0101", f"{{'time': '2024-03-04 08:15:{s:02d}', 'zone_1': {s}}}".encode(), "zone-counts", 0, o, None)
            for o, s in ((7, 30), (3, 10), (5, 20))]
    env = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    doc = pack_json_batches(decode_messages(env)).first()
    assert [d["zone_1"] for d in json.loads(doc.document)] == [10, 20, 30]
    assert doc.name == "data_2024-03-04_08-15-00.json"


def test_camera_codes_round_trip_beyond_four_digits(spark):
    from crowdline.functions.zones import camera_code, camera_id_from_code
    df = spark.createDataFrame([(7,), (101,), (12345,), (9876543210,)], "camera_id long")
    out = df.select("camera_id", camera_code("camera_id").alias("code")) \
            .withColumn("back", camera_id_from_code(F.col("code"))).collect()
    assert [r.code for r in out] == ["cam-0007", "cam-0101", "cam-12345", "cam-9876543210"]
    assert all(r.back == r.camera_id for r in out)


def test_select_zones_fails_on_a_missing_zone(spark):
    from crowdline.plans import readings
    from tests.conftest import data_dir
    root = data_dir("odd")
    assert readings.select_zones_job(spark, root).columns == [
        "camera_id", "seq", "time", "zone_1", "zone_3", "zone_7"]
    with pytest.raises(ValueError):
        readings.select_zones_job(spark, root, ("zone_1", "zone_8"))


def test_zone_names_parse_whatever_case_and_outer_space(spark):
    from crowdline.functions.zones import zone_id_from_name
    names = ["zone_3", "zone3", "Zone_3", " zone_3 ", "ZONE03", "zone_", "zones_3", "zone_3x", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.id for r in df.select(zone_id_from_name(F.col("name")).alias("id")).collect()]
    assert got == [3, 3, 3, 3, 3, None, None, None, None]
