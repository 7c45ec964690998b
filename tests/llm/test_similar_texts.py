"""Near-duplicates, compared with all pairs of the same made-up texts."""

import random
from itertools import combinations

import pytest

from crowdline.llm import similar_texts
from crowdline.llm.similar_texts import drop_similar, similar_classes


def shingles(text):
    words = (text or "").lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def all_pairs(rows):
    """Class and link count of each document, by comparing all pairs."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (root[i], links[i]) for i in sets}


def varied(seed, groups, size):
    """Groups of texts that differ from their first one in a few words."""
    draw = random.Random(seed)
    texts = []
    for _ in range(groups):
        first = [f"w{draw.randrange(5_000)}" for _ in range(draw.choice((30, 200, 900)))]
        for _ in range(size):
            words = first.copy()
            for _ in range(draw.randrange(0, max(2, len(first) // 30))):
                words[draw.randrange(len(words))] = "other"
            texts.append(" ".join(words))
    return texts


ODD = [None, "", " ", "one two", "One  TWO", "one two three four five", "x " * 100_000, "x " * 99_999]


def found(docs):
    return {r.doc_id: (r.class_id, r.n_links) for r in similar_classes(docs).collect()}


def test_classes_equal_all_pairs(documents):
    rows = [*enumerate(ODD + varied(1, 30, 8))]
    assert found(documents(*rows)) == all_pairs(rows)


@pytest.mark.parametrize("bucket, block", [(8, 16)])
def test_large_groups_are_split_without_losing_links(documents, monkeypatch, bucket, block):
    monkeypatch.setattr(similar_texts, "BUCKET", bucket)
    monkeypatch.setattr(similar_texts, "BLOCK", block)
    rows = [*enumerate(varied(2, 3, 70))]
    assert found(documents(*rows)) == all_pairs(rows)


def test_one_document_of_each_class_stays(documents):
    rows = [(5, "a b c d e f"), (3, "A b c d e f"), (9, "other words stand in here"), (1, None), (2, None)]
    docs = documents(*rows, (9, "other words stand in here"))
    kept = drop_similar(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 9]
    assert drop_similar(docs.filter("false")).count() == 0


def test_rows_without_an_id_are_linked_and_dropped(documents):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(None, text), (None, text + " more"), (None, text + " more"), (None, "quite another text of six words"),
            (4, "The text of a row with an id " * 3), (None, "the text of a row with an id " * 3)]
    docs = documents(*rows)
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in similar_classes(docs).collect()) == [
        (0, 0, 0), (0, 0, 2), (0, 0, 2), (0, 0, 2), (0, 4, 1), (4, 4, 1)]
    kept = [(r.doc_id, r.text) for r in drop_similar(docs).collect()]
    assert len(kept) == 3
    assert {rows[3], rows[4]} < {*kept}
