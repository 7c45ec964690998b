"""Packing: every token once, in order, in sequences that are nearly full."""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from crowdline.llm.packing import best_two_fit, cut_pieces, join_sequences, pack_pieces
from crowdline.llm.texts import written
from crowdline.llm.tokens import chunk_encoder

END = 2


def test_planned_sequences_use_every_piece_once_and_fit():
    draw = random.Random(1)
    for _ in range(300):
        counts = Counter(draw.randint(1, 20) for _ in range(draw.randint(0, 40)))
        plan = best_two_fit(counts, 20)
        used = Counter()
        for sequences, held in plan:
            assert sequences > 0 and sum(length * times for length, times in held.items()) <= 20
            for length, times in held.items():
                used[length] += times * sequences
        assert used == counts


def test_two_pieces_replace_the_shortest_where_they_fit_more_tightly():
    # Greedily 6 + 3 leave one token free; 6 + 2 + 2 fill the sequence.
    assert best_two_fit({6: 1, 3: 1, 2: 2}, 10) == [(1, {6: 1, 2: 2}), (1, {3: 1})]


def test_equal_sequences_are_planned_at_once():
    assert best_two_fit({6: 10**12, 4: 10**12}, 10) == [(10**12, {6: 1, 4: 1})]


def fewest(lengths, sequence):
    """The smallest number of sequences, by trying every assignment."""
    best = len(lengths)

    def place(rest, free):
        nonlocal best
        if len(free) >= best:
            return
        if not rest:
            best = len(free)
            return
        for i in range(len(free)):
            if free[i] >= rest[0]:
                place(rest[1:], [*free[:i], free[i] - rest[0], *free[i + 1:]])
        place(rest[1:], [*free, sequence - rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_few_sequences_more_than_the_best_possible():
    draw = random.Random(2)
    planned = least = 0
    for _ in range(60):
        lengths = [draw.randint(1, 12) for _ in range(9)]
        planned += sum(sequences for sequences, _ in best_two_fit(Counter(lengths), 12))
        least += fewest(lengths, 12)
    assert planned <= 1.02 * least


@pytest.mark.parametrize("sequence", [4, 16, 1024])
def test_documents_are_restored_from_the_sequences(spark, documents, vocabulary, sequence):
    draw = random.Random(4)
    texts = [None, "", " ", "one", "long text " * 700, "漢字 and more. " * 5,
             *("word " * draw.randint(0, 30) for _ in range(150))]
    docs = documents(*enumerate(texts), (5, "a repeated id")).repartition(5, "doc_id")
    pieces = written(cut_pieces(docs, vocabulary, sequence), "pieces")
    packed = pack_pieces(pieces, sequence)
    sequences = {r.sequence_id: r.token_ids for r in join_sequences(packed).collect()}
    rows = packed.collect()
    encode = chunk_encoder(vocabulary)
    # Every place of every sequence belongs to one piece.
    places = Counter((r.sequence_id, r.offset + i) for r in rows for i in range(r.length))
    assert set(places.values()) == {1}
    assert len(places) == sum(map(len, sequences.values()))
    assert max(map(len, sequences.values())) <= sequence
    restored = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = sequences[r.sequence_id][r.offset:r.offset + r.length]
        assert crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        if r.doc_id != 5:
            assert len(restored.setdefault(r.doc_id, [])) == r.start
            assert r.length == sequence or r.piece == 0
            restored[r.doc_id] += ids
    assert restored == {i: [*encode(text).tolist(), END] for i, text in enumerate(texts) if i != 5}


def test_no_documents(documents, vocabulary):
    pieces = written(cut_pieces(documents((1, "a")).filter("false"), vocabulary), "pieces")
    assert pack_pieces(pieces).count() == 0
