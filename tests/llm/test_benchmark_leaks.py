"""Benchmark passages in made-up documents."""

import re

from tests.conftest import data_dir

from crowdline.llm.benchmark_leaks import document_leaks, drop_leaking, find_leaks
from crowdline.llm.texts import read_documents
from crowdline.sources.tables import read_table

ITEM = ("A baker named Lena sells 3 loaves for 12 dollars each morning. "
        "How much does Lena earn when she sells 3 loaves on 5 mornings?")
CHANGED = (ITEM.replace("Lena", "Omar").replace("3 loaves", "7 loaves")
           .replace("12 dollars", "20 euros").replace("5 mornings", "9 mornings"))
TORN = CHANGED.replace("sells 7 loaves on", "sells 8 loaves on").replace("does Omar", "does Nina")
FILLER = "plain words that no item holds and that go on for quite a while here "


def benchmark(spark, *texts):
    return spark.createDataFrame([*enumerate(texts)], "item_id long, text string")


def test_copies_and_changed_values_are_found(spark, documents):
    docs = documents((1, FILLER + ITEM + FILLER), (2, FILLER * 2_000 + CHANGED), (3, FILLER), (4, None), (5, ""),
                     (6, ITEM[:40]), (7, ITEM.upper()))
    found = {r.doc_id: (r.found, r.changed) for r in find_leaks(docs, benchmark(spark, ITEM, None, "", "one two")).collect()}
    assert found[1] == (1.0, False)
    assert found[2] == (1.0, True)
    assert not found.keys() & {3, 4, 5, 6}


def test_values_that_contradict_each_other_count_less(spark, documents):
    found = {r.doc_id: r.found for r in find_leaks(documents((1, CHANGED), (2, TORN)), benchmark(spark, ITEM)).collect()}
    assert found.get(2, 0) < found[1]


def test_names_at_the_start_of_sentences_may_change(spark, documents):
    item = "Tom has 5 apples. Ann has 3 apples. Tom gives Ann 2 apples. How many does Ann have?"
    changed = item.replace("Tom", "Rob").replace("Ann", "Eve").replace("5", "8").replace("3", "4").replace("2", "6")
    other = "Rob has 8 cousins. Eve likes 4 of them. Rob sends Nina 6 letters. How often does Paul write?"
    docs = documents((1, f"{FILLER}\n{changed} {FILLER}"), (2, f"{FILLER}\n{other} {FILLER}"), (3, changed))
    assert {(r.doc_id, r.found, r.changed) for r in find_leaks(docs, benchmark(spark, item)).collect()} == {
        (1, 1.0, True), (3, 1.0, True)}


def test_items_with_a_single_window_are_found(spark, documents):
    items = benchmark(spark, "What is 3 plus 4?", "3 1 4 1 5 9 2 6", "Name seven seas")
    docs = documents((1, FILLER + ". What is 3 plus 4? " + FILLER), (2, FILLER + ". What is 8 plus 9? " + FILLER),
                     (3, FILLER + "3 1 4 1 5 9 2 6 " + FILLER), (4, FILLER + "2 7 1 8 2 8 1 8 " + FILLER),
                     (5, FILLER + "name seven seas " + FILLER), (6, FILLER))
    assert sorted((r.doc_id, r.item_id, r.changed) for r in find_leaks(docs, items).collect()) == [
        (1, 0, False), (2, 0, True), (3, 1, False), (5, 2, False)]


def test_leaking_documents_go_and_columns_stay(spark, documents):
    docs = documents((1, ITEM), (2, FILLER), (2, FILLER), (None, ITEM), (None, FILLER), (3, None))
    kept = drop_leaking(docs, benchmark(spark, ITEM, ITEM))
    assert kept.schema == docs.schema
    assert sorted((r.doc_id or 0, r.text) for r in kept.filter("text IS NOT NULL").collect()) == [
        (0, FILLER), (2, FILLER), (2, FILLER)]
    assert drop_leaking(docs, benchmark(spark, ITEM).filter("false")).count() == 6
    assert drop_leaking(docs.filter("false"), benchmark(spark, ITEM)).count() == 0


def test_whole_table_against_a_plain_search(spark):
    def plain(text):
        return f" {' '.join(re.findall(r'\w+', (text or '').lower()))} "

    items = [(r.item_id, plain(r.text)) for r in read_table(spark, data_dir("sf0.01"), "benchmark").collect()]
    docs = [(r.doc_id, plain(r.text)) for r in read_documents(spark, data_dir("sf0.01")).collect()]
    copied = {(doc_id, item_id) for item_id, item in items for doc_id, text in docs if item.strip() and item in text}
    assert copied
    assert {(r.doc_id, r.item_id) for r in document_leaks(spark, data_dir("sf0.01")).collect()} == copied
