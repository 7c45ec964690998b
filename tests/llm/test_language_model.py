"""Scores of a language model, compared with plain counting."""

import math
import re
from collections import Counter

import numpy as np
from tests.conftest import data_dir
from pyspark.sql import functions as F

from crowdline.llm import language_model
from crowdline.llm.language_model import build_filter, count_words, document_scores, mixed, probe_levels, score_texts
from crowdline.llm.texts import read_documents

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER)), None]


def base_scores(docs, training):
    counts = Counter(word for text in training for word in words_of(text))
    norm = sum(counts.values()) + 0.5 * (len(counts) + 1)
    return {doc_id: (len(words_of(text)), sum(counts[w] > 0 for w in words_of(text)), sum(counts.values()),
                     round(sum(math.log10((counts[w] + 0.5) / norm) for w in words_of(text)), 6))
            for doc_id, text in docs}


def found_scores(scored):
    return {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scored.collect()}


def test_odd_texts_equal_plain_counts(documents):
    rows = [(1, "A b  a\tÉ é\x0b c"), (2, None), (3, ""), (4, "unseen word a"), (5, "a " * 100_000)]
    docs = documents(*rows)
    training = documents(*rows[:3])
    scored = score_texts(docs, training)
    assert found_scores(scored) == base_scores(rows, [text for _, text in rows[:3]])
    assert {r.text_hash for r in scored.collect()} == {"extra"}


def test_without_training_texts_every_count_is_zero(documents):
    docs = documents((1, "a b"), (None, None))
    none = docs.filter("false")
    assert {r.n_known for r in score_texts(docs, none).collect()} == {0}
    assert score_texts(none, docs).count() == 0


def test_filter_returns_quantised_counts(spark):
    texts = spark.range(1000).select(F.expr("concat_ws(' ', 'w', id % 10, id % 100, id)").alias("text"))
    words = count_words(texts)
    table = build_filter(texts, words, 5000)
    rows = words.collect()
    levels = probe_levels(table, mixed(np.array([r.word for r in rows], np.int64).view(np.uint64)))
    expected = np.array([int(math.log2(2 * r.n)) for r in rows])
    assert (levels >= expected).all()
    assert (levels == expected).mean() > 0.99


def test_pairs_seen_once_raise_the_score(documents):
    docs = documents((1, "red fox sees blue owl"), (2, "red owl sees blue fox"))
    scores = {r.doc_id: r.score for r in score_texts(docs, docs.filter("doc_id = 1")).collect()}
    assert scores[1] > scores[2] + 0.5


def test_a_filter_too_large_to_send_gives_the_same_scores(spark, monkeypatch):
    docs = read_documents(spark, data_dir("sf0.001"))

    def scores():
        return sorted((r.doc_id, r.n_known, round(r.base_score, 6), round(r.score, 6))
                      for r in score_texts(docs, docs.filter("doc_id % 5 > 0")).collect())

    monkeypatch.setattr(language_model, "SEGMENT_TOKENS", 500)
    sent = scores()
    monkeypatch.setattr(language_model, "SENT_SEGMENTS", 10)
    assert scores() == sent


def test_the_filter_grows_with_the_training_texts():
    assert language_model.segments_for(10**11) > 9 * language_model.segments_for(10**10)


def test_whole_table(spark):
    docs = [(r.doc_id, r.text) for r in read_documents(spark, data_dir("sf0.001")).select("doc_id", "text").collect()]
    scored = document_scores(spark, data_dir("sf0.001"))
    held = {r.doc_id for r in scored.filter("held_out").collect()}
    assert found_scores(scored) == base_scores(docs, [text for doc_id, text in docs if doc_id not in held])


def test_word_pairs_help_on_held_out_texts(spark):
    model, base = document_scores(spark, data_dir("sf0.01")).filter("held_out").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert model > base
