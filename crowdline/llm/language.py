"""Language identification by compression.

Each language is a raw-content zstandard dictionary made from labelled texts.
A text is compressed with every dictionary, and the language whose dictionary
leaves the fewest bytes wins.  Texts are reduced to their distinct lower-cased
words first, so repeated lines, digits and decoration carry no weight.

The dictionaries come from a bounded sample: ``texts_per_language`` labelled
texts at most, chosen by a hash of the id, and ``dictionary_bytes`` of them.
Every text is read whole, in blocks of ``BLOCK`` bytes.

A null text and a text without a letter get ``und``.  Ties go to the language
with the most labelled texts.  With no labelled text at all, every text is
``und``.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.llm.texts import map_texts, read_documents

LEVEL = 6
BLOCK = 16_384
WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"

# A text is rejected when its best language saves less than this share of the
# bytes that the second best needs.
NARROW = 0.002


def plain_words(text: str) -> bytes:
    """The distinct words of a text, lower-cased, in order."""
    return " ".join(dict.fromkeys(WORD.findall(text.lower()))).encode("utf-8", "replace")


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", texts_per_language: int = 64,
                    dictionary_bytes: int = 40_000) -> dict[str, bytes]:
    """Raw dictionary content per language, the most frequent language first."""
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    order = F.xxhash64(id_col)
    slots = (rows.groupBy(F.col(lang_col).alias("lang"),
                          F.pmod(order, F.lit(texts_per_language)).alias("slot"))
             .agg(F.min(order).alias("chosen"), F.count("*").alias("n")).collect())
    counts: dict[str, int] = {}
    for row in slots:
        counts[row.lang] = counts.get(row.lang, 0) + row.n
    chosen = F.broadcast(labelled.sparkSession.createDataFrame(
        [(row.lang, row.chosen) for row in slots], "lang string, chosen long"))
    sample = (rows.select(F.col(lang_col).alias("lang"), order.alias("chosen"),
                          F.col(text_col).alias("text"))
              .join(chosen, ["lang", "chosen"]).collect()) if slots else []
    parts: dict[str, dict[int, bytes]] = {lang: {} for lang in counts}
    for row in sample:
        parts[row.lang][row.chosen] = plain_words(row.text)[:dictionary_bytes]
    return {lang: b"\n".join(text for _, text in sorted(parts[lang].items()))[-dictionary_bytes:]
            for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))}


def classifier(dictionaries: dict[str, bytes]) -> Callable[[str | None], tuple[str, float, float]]:
    """A function from a text to its language, a score from 0 to 1, and the
    margin over the second best language."""
    coders = []
    for lang, content in dictionaries.items():
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        coders.append((lang, zstandard.ZstdCompressor(
            level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)))

    def classify(text: str | None) -> tuple[str, float, float]:
        words = plain_words(text or "")
        # Word characters include signs such as ½, which are no letters.
        if not words or not coders or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        blocks = [words[i:i + BLOCK] for i in range(0, len(words), BLOCK)]
        sizes = [sum(len(coder.compress(block)) for block in blocks) for _, coder in coders]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = sizes[:best] + sizes[best + 1:]
        margin = 1 - sizes[best] / min(others) if others else 1.0
        # Even odds without a margin, near certainty from a tenth upwards.
        return coders[best][0], 1 - 0.5 * 2 ** (-50 * margin), margin

    return classify


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes],
                       text_col: str = "text", narrow: float = NARROW, keep_text: bool = False) -> DataFrame:
    """Replace the text by ``lang_pred``, ``score``, ``margin`` and ``rejected``;
    with ``keep_text`` it stays."""
    found = map_texts(docs, text_col, "lang_pred string, score double, margin double",
                      lambda: classifier(dictionaries), keep_text)
    return found.withColumn(
        "rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("margin") < narrow))


def drop_unclear(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
                 narrow: float = NARROW) -> DataFrame:
    """The documents whose language is clear, all columns unchanged."""
    # Columns are named by position on the way, so that no name clashes.
    names = docs.columns
    found = identify_languages(docs.toDF(*map(str, range(len(names)))), dictionaries,
                               str(names.index(text_col)), narrow, keep_text=True)
    return found.filter(~F.col("rejected")).select(*(F.col(str(i)).alias(name) for i, name in enumerate(names)))


def held_out(id_col: str, folds: int) -> Column:
    """Whether a document is kept from training: one fold of its id's CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict each document's language, learned from two thirds of the labels."""
    docs = read_documents(spark, root)
    dictionaries = learn_languages(docs.filter(~held_out("doc_id", 3)))
    rows = docs.select("doc_id", held_out("doc_id", 3).alias("held_out"), "text")
    return identify_languages(rows, dictionaries)
