import os
import tempfile

from pyspark.sql import functions as F

from crowdline.operators.sinks import merge_by_key, upsert, write_partitions
from tests.conftest import data_dir


class ListStore:
    """Made up for the test: a store that rejects rows with an odd value."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"part-{os.getpid()}-{id(self)}.txt")
        self.fh = open(self.path, "a")

    def put(self, row):
        if row.v % 2:
            raise ValueError("rejected")
        self.fh.write(f"{row.k}\n")

    def close(self):
        self.fh.close()


def test_write_partitions_logs_failures_and_continues(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    df = spark.range(0, 100, numPartitions=4).select(F.col("id").alias("k"), F.col("id").alias("v"))
    failed = write_partitions(df, lambda: ListStore(folder), lambda conn, row: conn.put(row))
    written = sorted(int(line) for name in os.listdir(folder) for line in open(os.path.join(folder, name)))
    assert failed == 50
    assert written == list(range(0, 100, 2))


def test_upsert_replaces_keys_and_is_idempotent(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    old = spark.createDataFrame([(1, None, "a", "d1"), (2, 5, "b", "d1"), (3, 6, "c", "d2")],
                                "k int, n int, v string, date string")
    new = spark.createDataFrame([(1, None, "A", "d1"), (4, 7, "D", "d1")], "k int, n int, v string, date string")
    upsert(spark, old, target, ("k", "n"), "date")
    upsert(spark, new, target, ("k", "n"), "date")
    upsert(spark, new, target, ("k", "n"), "date")
    got = sorted((r.k, r.n, r.v, r.date) for r in spark.read.parquet(target).collect())
    assert got == [(1, None, "A", "d1"), (2, 5, "b", "d1"), (3, 6, "c", "d2"), (4, 7, "D", "d1")]
    merged = merge_by_key(old.drop("date"), new.drop("date"), ("k", "n"))
    assert merged.count() == 4
