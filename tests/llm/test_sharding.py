"""Shards of made-up documents, with one text that fills a third of all rows."""

import zlib
from collections import defaultdict

from tests.conftest import data_dir

from crowdline.llm.sharding import assign_shards, document_shards, write_shards
from crowdline.session import scratch_path


def test_sizes_are_near_equal_and_slots_have_no_gaps(documents):
    rows = [(i, "hot text" if i % 3 == 0 else f"{i} é " * (i % 50)) for i in range(6_000)]
    rows += [(6_000, None), (6_001, ""), (6_001, ""), (None, None)]
    assigned = assign_shards(documents(*rows), 8).collect()
    sizes, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    texts = dict(rows)
    for row in assigned:
        text = texts[row.doc_id] or ""
        assert (row["size"], row.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        sizes[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
        places[text].add(row.shard)
    assert len(assigned) == len(rows)
    assert sorted(sizes) == [*range(8)]
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(places) == [*range(len(places))] for places in slots.values())
    assert all(len(shards) == 1 for text, shards in places.items() if text not in ("hot text", ""))


def test_an_empty_table_fills_no_shard(documents):
    assert assign_shards(documents((1, "a")).filter("false"), 4).count() == 0


def test_each_shard_is_written_to_its_folder(spark, documents):
    docs = documents(*((i, "word " * i) for i in range(200)))
    assigned = assign_shards(docs, 4)
    folder = scratch_path(spark, "test-shards")
    write_shards(docs, assigned, folder)
    stored = spark.read.parquet(folder)
    assert {(r.doc_id, r.shard) for r in stored.collect()} == {(r.doc_id, r.shard) for r in assigned.collect()}


def test_whole_table(spark):
    shards = document_shards(spark, data_dir("sf0.01")).groupBy("shard").agg({"size": "sum"}).collect()
    sizes = [row["sum(size)"] for row in shards]
    assert len(sizes) == 16
    assert max(sizes) < 1.05 * min(sizes)
