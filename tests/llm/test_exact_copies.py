"""Exact copies, compared with a plain grouping of the same made-up texts."""

import os
from collections import defaultdict

import duckdb
import pytest
from tests.conftest import data_dir

from crowdline.llm.exact_copies import COPIES_SQL, document_copies, drop_copies, mark_copies

LONG = "word " * 50_000
ROWS = [(1, "Same text"), (2, "same TEXT"), (3, "same text "), (4, None), (5, ""), (6, "É"), (7, "é"),
        (8, LONG), (9, LONG + "x"), (10, LONG.upper()), (11, "alone")]


def test_each_group_keeps_its_largest_id(documents):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(doc_id)
    expected = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_copies(documents(*ROWS)).collect()}
    assert found == expected


def test_dropping_keeps_all_columns_of_one_row_per_text(documents):
    docs = documents(*ROWS, (11, "alone"), (None, "no id"), (None, "no id"))
    kept = drop_copies(docs)
    assert kept.schema == docs.schema
    rows = sorted(kept.collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert [r.doc_id for r in rows] == [2, 3, 5, 6, 7, 9, 10, 11, None]
    assert {r.text_hash for r in rows} == {"extra"}


def test_an_empty_table_has_no_copies(documents):
    docs = documents((1, "x")).filter("false")
    assert mark_copies(docs).count() == 0
    assert drop_copies(docs).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_whole_table_equals_sql(spark, folder):
    path = os.path.join(data_dir(folder), "documents.parquet")
    expected = duckdb.sql(COPIES_SQL.replace("FROM documents", f"FROM '{path}'")).fetchall()
    found = [tuple(r) for r in document_copies(spark, data_dir(folder)).collect()]
    assert sorted(found) == sorted(expected)
