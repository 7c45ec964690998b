import tempfile

from pyspark.sql import functions as F

from crowdline.plans import history
from tests.conftest import data_dir


def test_clustered_files_cover_disjoint_time_ranges(spark):
    target = f"{tempfile.mkdtemp(prefix='run-')}/history"
    # Keep every range partition as its own file, so there are several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        history.cluster_history(spark, data_dir("sf0.01"), target)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = (spark.read.parquet(target).withColumn("file", F.input_file_name())
             .groupBy("date", "file").agg(F.min("time").alias("lo"), F.max("time").alias("hi"))
             .orderBy("date", "lo").collect())
    assert len(files) > 1
    for a, b in zip(files, files[1:]):
        if a.date == b.date:
            assert a.hi <= b.lo


def test_range_read_prunes_date_partitions(spark):
    target = f"{tempfile.mkdtemp(prefix='run-')}/history"
    history.cluster_history(spark, data_dir("sf0.01"), target)
    df = history.read_history_range(spark, target, 101, "2024-03-04 09:00:00+00:00", "2024-03-04 09:30:00+00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "date" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "camera_id" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    rows = df.collect()
    assert rows and all(r.camera_id == 101 for r in rows)


def test_detection_quarantine_and_clean_rows_split_the_detections(spark):
    from crowdline.plans import occupancy
    root = data_dir("odd")
    target = f"{tempfile.mkdtemp(prefix='run-')}/checks"
    quarantine = occupancy.detection_checks(spark, root, target)
    clean = spark.read.parquet(f"{target}/clean")
    dets = spark.read.parquet(f"{root}/detections.parquet")
    cols = ["frame_id", "class_id", "confidence", "x1", "y1", "x2", "y2"]
    flagged = quarantine.select(*cols, "copies").collect()
    # Every stored row is either clean or one of the copies of a flagged row.
    assert clean.count() + sum(r.copies for r in flagged) == dets.count()
    cond = None
    for c in cols:
        e = clean[c].eqNullSafe(quarantine[c])
        cond = e if cond is None else cond & e
    assert clean.join(quarantine.select(*cols), cond, "left_semi").count() == 0
    assert all(r.reasons == sorted(set(r.reasons)) and r.reasons for r in quarantine.collect())
