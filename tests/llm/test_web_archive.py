"""Web archives: an exact round trip, and the whole table against SQL."""

import os

import duckdb
from tests.conftest import data_dir

from crowdline.llm.web_archive import PAGE_RECORDS_SQL, page_records, read_records, write_archives
from crowdline.session import scratch_path

LONG = "<p>é\r\n\r\nWARC/1.1</p>" * 20
SCHEMA = "page_id long, url string, html string, first string, refers_to string"


def test_every_record_is_read_back(spark):
    # Made-up pages: nulls, copies, a payload that looks like a record.
    rows = [(1, "http://a/%0A", LONG), (2, "http://b\r\nX: y", LONG), (3, None, "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", ""), (7, "u", "x" * 5_000_000), (1, "http://a", LONG), (None, "u", LONG)]
    pages = spark.createDataFrame([(*row, "", "") for row in rows], SCHEMA)
    folder = scratch_path(spark, "test-archives")
    index = write_archives(pages, folder)
    found = sorted(((r.page_id, r.url, r.payload, r.refers_to) for r in read_records(index, folder).collect()), key=str)
    assert found == sorted(((i, url, None if refers else html or "", refers) for (i, url, html), refers in zip(
        rows, [None, 1, None, None, None, None, None, None, 1], strict=True)), key=str)


def test_selected_records_are_read_alone(spark):
    pages = spark.range(500).selectExpr("id AS page_id", "concat('http://p/', id) AS url", "repeat(id, 50) AS html")
    folder = scratch_path(spark, "test-archives")
    index = write_archives(pages, folder)
    some = read_records(index.filter("page_id % 7 = 3"), folder)
    assert sorted((r.page_id, r.payload) for r in some.collect()) == [(i, str(i) * 50) for i in range(3, 500, 7)]


def test_an_empty_table_gives_no_records(spark):
    folder = scratch_path(spark, "test-archives")
    assert read_records(write_archives(spark.createDataFrame([], SCHEMA), folder), folder).count() == 0


def test_whole_table_equals_sql(spark):
    path = os.path.join(data_dir("sf0.01"), "pages.parquet")
    expected = duckdb.sql(PAGE_RECORDS_SQL.replace("FROM pages", f"FROM '{path}'")).fetchall()
    found = [tuple(r) for r in page_records(spark, data_dir("sf0.01")).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
