"""Ranked search, compared with scoring every text for every item."""

import math
import os
import re
from collections import Counter

import pytest

from crowdline.llm import lexical_search
from crowdline.llm.lexical_search import benchmark_matches, search_texts

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def all_scored(docs, items, k=10):
    counted = [(i, Counter(TERM.findall((text or "").translate(UPPER)))) for i, text in docs]
    counted = [(i, found, sum(found.values())) for i, found in counted if found]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    df = Counter(term for _, found, _ in counted for term in found)
    out = []
    for item_id, text in items:
        asked = Counter(TERM.findall((text or "").translate(UPPER)))
        ranked = []
        for doc_id, found, n in counted:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                        * (10**9 * found[term] // (1000 * found[term] + 8 * m))
                        for term, times in asked.items() if term in found)
            if score > 0:
                ranked.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(ranked)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_of_stored_items(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    found = sorted(map(tuple, benchmark_matches(spark, root).collect()))
    assert found == all_scored(docs.select("doc_id", "text").collect(),
                               items.select("item_id", "text").distinct().collect())


@pytest.mark.parametrize("cells", [lexical_search.CELLS, 200])
def test_ties_odd_texts_and_small_blocks(spark, documents, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "GROUP_BYTES", 60)
    texts = [None, "", "...", "Red FOX", "red fox", "red-fox!", "fox fox fox red", "é漢 É漢", "x" * 100_000,
             *("red fox number %d" % (i % 7) for i in range(60)), *("filler text %d" % i for i in range(200))]
    docs = documents(*enumerate(texts)).repartition(3, "doc_id")
    items = [(1, "red fox"), (2, "Fox fox é漢"), (3, None), (4, ""), (5, "unknown"), (6, "number 3 3 3 red"), (1, "red fox")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(map(tuple, search_texts(docs, table).collect()))
    assert found == all_scored(enumerate(texts), sorted(set(items), key=str))


def test_reading_stops_before_the_end_of_the_lists():
    import numpy as np

    n = 4000
    doc = np.tile(np.arange(n), 2)
    code = np.repeat([0, 1], n)
    impact = np.concatenate([np.arange(n, 0, -1), np.arange(n, 0, -1)]).astype(np.int64)
    ids, scores = lexical_search.ImpactLists(np.arange(n), doc, code, impact).best(
        np.array([0, 1]), np.array([1, 1]), 10, 0)
    assert len(ids) < 100
    assert sorted(zip((-scores).tolist(), ids.tolist()))[:10] == [(-2 * (n - i), i) for i in range(10)]


def test_no_documents_or_items(spark, documents):
    docs = documents((1, "a"))
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_texts(docs.filter("false"), items).count() == 0
    assert search_texts(docs, items.filter("false")).count() == 0
