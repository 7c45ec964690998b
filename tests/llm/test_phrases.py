"""Collocations, compared with counts over every phrase of every piece."""

import os
import re
from collections import Counter

import pytest

from crowdline.llm.phrases import binding, compact_paths, count_edges, document_phrases, find_phrases, repeated_passages

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best_phrases(docs, least=10, best=2000):
    """(lang, phrase, a, l, r, n, score) in order, by counting all phrases."""
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(
                    words[i:i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, seen in sorted(counts.items()):
        longer = Counter()
        for phrase, a in seen.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        rows = []
        for phrase, a in seen.items():
            if a < least or len(phrase) == 1 or (longer[phrase] and 100 * longer[phrase] >= 50 * a):
                continue
            cuts = [(10**6 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((lang, " ".join(phrase), a, seen[phrase[:k]], seen[phrase[k:]], totals[lang], score))
        out += sorted(rows, key=lambda r: (-r[6], -r[2], r[1].encode()))[:best]
    return out


def rows_of(result):
    rows = sorted(result.collect(), key=lambda r: (r["lang"], r["rank"]))
    return [(r["lang"], r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in rows], rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phrases_of_stored_documents(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("lang", "text").collect()
    found, rows = rows_of(document_phrases(spark, root))
    assert found == best_phrases(docs)
    for lang in {r["lang"] for r in rows}:
        ranks = [r["rank"] for r in rows if r["lang"] == lang]
        assert ranks == list(range(1, len(ranks) + 1))


def test_hand_made_texts(spark, tmp_path):
    odd = ["Red fox, red fox; red\tfox!\nred", "a a a a", None, "", ".,;", " \t ", "x" * 100_000, "one two three one two"]
    docs = [(lang, text) for text in odd for lang in ("en", None) for _ in range(10)]
    spark.createDataFrame(docs, "lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found, _ = rows_of(document_phrases(spark, str(tmp_path)))
    assert found == best_phrases(docs)
    assert ("en", "red fox", 30, 40, 30, 170, 750000) in found


def test_repeated_passages_are_compacted(documents):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = documents(*((i, f"start{i} {passage} end{i}. two words") for i in range(12)), (12, "word3 alone"))
    phrases = find_phrases(count_edges(docs)).checkpoint()
    found = {(r.passage, r.n_words, r.n) for r in repeated_passages(phrases, compact_paths(phrases)).collect()}
    assert found == {(passage, 60, 12)}


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3 * 10**12 + 1, 10**13 + 7, 4 * 10**12 + 3
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(binding("a", row.l, row.r)).first()[0] == 10**6 * a * a // (left * right)


def test_no_documents(documents):
    phrases = find_phrases(count_edges(documents((1, "a b")).filter("false")))
    assert phrases.count() == 0
    assert compact_paths(phrases).count() == 0
