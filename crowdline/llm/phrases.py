"""Word collocations from a weighted de Bruijn graph of word sequences.

Texts are lower-cased (A to Z), cut into pieces at punctuation and line breaks,
and the pieces into words.  The nodes of the graph are neighbouring pairs of
words, and an edge joins two pairs that overlap in a run of three words.

1. Only the edges are counted: one run per word, which is shorter at a piece's
   end.  All other counts follow from them.  A pair occurs as often as edges and
   piece ends leave its node; a word as often as runs start with it.
   Most edges are too rare to matter.  A first pass counts runs of one to three
   words by a hash, and a run ends early where it is certainly rare with its next
   word.  It still counts for its node, so no sum changes.
2. Phrases of two and three words are scored by the cut that binds them least,
   in exact whole numbers.
3. Where every occurrence of a pair goes on with the same word, and every
   occurrence of the next pair comes from it, there is one way through the graph.
   Such unary paths are compacted into one passage each.  A phrase on a long one
   belongs to text that is repeated as a whole.  Every piece of text has a first
   pair, so no unary path is a circle.

A null or empty text has no words.  Rows that repeat a text count each time.  A
null language is ``und``.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdline.llm.texts import read_documents, written

LEAST = 10
# A phrase goes if a longer one around it has this share of its occurrences.
COVERED_PERCENT = 50
BEST = 2000

# Runs are counted by a hash of so many bits.  Each task gets one bit for each of
# ``PLACES`` values of its lower part, 32 MB in all.  Where a very large corpus fills
# them, more edges are kept than needed.
HASH_BITS = 40
PLACES = 1 << 28
# Words and bytes of text that a task works on at the same time.
WORDS_AT_ONCE = 500_000
SPAN = 4 << 20

# Upper case becomes lower case, a tab a space, and all that ends a piece a line feed.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if chr(b) in ".,;:!?\n\v\f\r" else b
               for b in range(256))
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class WordHashes(dict):
    """Hashes of words; the end of a piece has the hash 0."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word) | 1 if word != b"\n" else 0
        return value


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, list[str]]]:
    """Words of many texts, their hashes, the number of each word's language, and
    the languages.  Every piece ends with a line feed."""
    hashes = WordHashes()
    words: list[bytes] = []
    sizes: list[int] = []
    langs: list[str] = []

    def block() -> tuple:
        found, numbers = np.unique(langs, return_inverse=True)
        codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        return words, codes, np.repeat(numbers, sizes), found.tolist()

    for batch in batches:
        for lang, text in zip(batch[0], batch[1], strict=True):
            data = (text.as_py() or "").encode().translate(_BYTES)
            start = 0
            while start < len(data):
                end = data.find(b"\n", start + SPAN) + 1 or len(data)
                part = data[start:end].replace(b"\n", b" \n ").split(b" ")
                part = [word for word in part if word] + [b"\n"]
                words += part
                sizes.append(len(part))
                langs.append(lang.as_py())
                start = end
                if len(words) >= WORDS_AT_ONCE:
                    yield block()
                    words, sizes, langs = [], [], []
    if words:
        yield block()
    pa.default_memory_pool().release_unused()


def run_hashes(codes: np.ndarray, numbers: np.ndarray, langs: list[str]) -> list[np.ndarray]:
    """Hashes, from 1, of the runs of one, two and three words that start at each
    word; 0 where the piece ends before."""
    seeds = np.array([xxhash.xxh64_intdigest(lang) for lang in langs], np.uint64)
    codes = np.append(codes, np.zeros(2, np.uint64))
    first, second, third = codes[:-2], codes[1:-1], codes[2:]
    single = (first ^ seeds[numbers]) * _MIX[1]
    pair = (first * _MIX[0] ^ second * _MIX[1] ^ seeds[numbers]) * _MIX[2]
    triple = ((pair ^ pair >> np.uint64(31)) + third) * _MIX[0]
    one = first != 0
    two = one & (second != 0)
    return [((h >> np.uint64(64 - HASH_BITS)).astype(np.int64) + 1) * there
            for h, there in ((single, one), (pair, two), (triple, two & (third != 0)))]


def frequent_runs(texts: DataFrame, least: int) -> np.ndarray:
    """One bit per place, set for the runs that were counted ``least`` times or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, numbers, langs in word_blocks(batches):
            for hashes in run_hashes(codes, numbers, langs):
                found, counts = np.unique(hashes[hashes > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["run", "n"])

    # Tasks have counted whole blocks, so few of their rows could still be joined
    # before the shuffle.
    frequent = (texts.mapInArrow(run, "run long, n long").repartition("run").groupBy("run").agg(F.sum("n").alias("n"))
                .filter(F.col("n") >= least).select((F.pmod(F.col("run") - 1, F.lit(PLACES)) + 1).alias("place")))
    # Spark's bitmaps hold 4 kB each, so the driver gets PLACES / 8 bytes at most.
    maps = (frequent.groupBy(F.bitmap_bucket_number("place").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toLocalIterator())
    bits = np.zeros((PLACES >> 15, 4096), np.uint8)
    for part in maps:
        bits[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return bits.reshape(-1)


def count_edges(docs: DataFrame, least: int = LEAST, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """How often each run of words ``a``, ``b``, ``c`` occurs per ``lang``.  Runs
    that end early hold nulls after one or two words, or only nulls."""
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), text_col)
    bits = texts.sparkSession.sparkContext.broadcast(frequent_runs(texts, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, codes, numbers, langs in word_blocks(batches):
            one, two, three = (
                (run > 0) & (bits.value[(run - 1) % PLACES >> 3] >> (run - 1 & 7) & 1 == 1)
                for run in run_hashes(codes, numbers, langs))
            two &= one
            three &= two
            after = np.append(codes[1:], np.uint64(0)) * two
            last = np.append(codes[2:], np.zeros(2, np.uint64))[:len(codes)] * three
            run_hash = codes * one * _MIX[0] + after * _MIX[1] + last * _MIX[2]
            run_hash = (run_hash ^ run_hash >> np.uint64(31)) * _MIX[0] + numbers.astype(np.uint64)
            starts = np.flatnonzero(codes)
            _, first, counts = np.unique(run_hash[starts], return_index=True, return_counts=True)
            at = starts[first]
            column = [[words[i + more] if yes else None for i, yes in zip(at.tolist(), there[at].tolist(), strict=True)]
                      for more, there in enumerate((one, two, three))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs).take(pa.array(numbers[at])), *(pa.array(c, pa.string()) for c in column),
                 pa.array(counts)], names=["lang", "a", "b", "c", "n"])

    runs = texts.mapInArrow(run, "lang string, a string, b string, c string, n long")
    return runs.groupBy("lang", "a", "b", "c").agg(F.sum("n").alias("n"))


def binding(whole: str, left: Column, right: Column) -> Column:
    """Millionths of the share of occurrences that two parts have in common."""
    def exact(count: Column) -> Column:
        return count.cast("decimal(18,0)")

    both = exact(F.col(whole)) * exact(F.col(whole)) * F.lit(1_000_000).cast("decimal(7,0)")
    # Neither part is rarer than the whole, so the quotient fits a long.
    return F.call_function("div", both, exact(left) * exact(right))


def find_phrases(edges: DataFrame, least: int = LEAST, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Phrases with their words ``a``, ``b``, ``c``, count ``n_phrase``, the counts
    ``left`` and ``right`` of the parts at the weakest cut, and the ``score``.

    Phrases in a longer one that covers them have ``covered`` set.  ``unary`` marks
    the edges of unary paths.
    """
    def frequent(*words: str) -> DataFrame:
        return (edges.filter(F.col(words[-1]).isNotNull()).groupBy("lang", *words)
                .agg(F.sum("n").alias("n")).filter(F.col("n") >= least))

    single = frequent("a").checkpoint()
    pairs = frequent("a", "b").checkpoint()

    def counted(rows: DataFrame, counts: DataFrame, words: list[str], name: str) -> DataFrame:
        return rows.join(counts.toDF("lang", *words, name), ["lang", *words])

    two = counted(counted(pairs, single, ["a"], "left"), single, ["b"], "right").select(
        "lang", "a", "b", F.lit(None).cast("string").alias("c"), F.col("n").alias("n_phrase"), "left", "right",
        binding("n", F.col("left"), F.col("right")).alias("score"), F.lit(False).alias("unary"))

    three = edges.filter((F.col("n") >= least) & F.col("c").isNotNull())
    three = counted(counted(three, pairs, ["a", "b"], "n_ab"), pairs, ["b", "c"], "n_bc")
    three = counted(counted(three, single, ["a"], "n_a"), single, ["c"], "n_c")
    late = binding("n", F.col("n_ab"), F.col("n_c")) < binding("n", F.col("n_a"), F.col("n_bc"))
    three = three.select(
        "lang", "a", "b", "c", F.col("n").alias("n_phrase"),
        F.when(late, F.col("n_ab")).otherwise(F.col("n_a")).alias("left"),
        F.when(late, F.col("n_c")).otherwise(F.col("n_bc")).alias("right"),
        F.least(binding("n", F.col("n_ab"), F.col("n_c")), binding("n", F.col("n_a"), F.col("n_bc"))).alias("score"),
        ((F.col("n_ab") == F.col("n")) & (F.col("n_bc") == F.col("n"))).alias("unary")).checkpoint()

    # The longer phrase that covers a pair best is its most frequent one.
    around = (three.select("lang", "a", "b", "n_phrase")
              .union(three.select("lang", "b", "c", "n_phrase"))
              .groupBy("lang", "a", "b").agg(F.max("n_phrase").alias("n_longer")))
    covered = F.coalesce(100 * F.col("n_longer") >= covered_percent * F.col("n_phrase"), F.lit(False))
    return (two.join(around, ["lang", "a", "b"], "left").withColumn("covered", covered).drop("n_longer")
            .unionByName(three.withColumn("covered", F.lit(False))))


def compact_paths(phrases: DataFrame) -> DataFrame:
    """Each edge ``lang``, ``a``, ``b``, ``c`` of a unary path, with the path's last
    pair of words (``end``) and the number of edges from this one on (``steps``).

    Every edge learns what its successor knows, so rounds grow with the logarithm
    of the longest path.
    """
    state = phrases.filter("unary").select(
        "lang", "a", "b", "c", F.struct(F.col("b").alias("a"), F.col("c").alias("b")).alias("end"),
        F.lit(1).cast("long").alias("steps")).checkpoint()
    while True:
        onward = state.select("lang", F.struct("a", "b").alias("end"), F.col("end").alias("next_end"),
                              F.col("steps").alias("more"))
        joined = state.join(onward, ["lang", "end"], "left").checkpoint()
        if joined.filter(F.col("more").isNotNull()).isEmpty():
            return state
        state = joined.select("lang", "a", "b", "c", F.coalesce("next_end", "end").alias("end"),
                              (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))


def repeated_passages(phrases: DataFrame, paths: DataFrame) -> DataFrame:
    """The text of each unary path, its number of words and of occurrences.  A
    path lies within one piece of text, so it is never longer than a document."""
    counted = paths.join(phrases.select("lang", "a", "b", "c", "n_phrase"), ["lang", "a", "b", "c"])
    words = F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("place"), "a")))
    return (counted.groupBy("lang", "end").agg(words.alias("words"), F.first("n_phrase").alias("n"))
            .select("lang", F.concat_ws(" ", F.transform("words", lambda w: w["a"]), "end.a", "end.b").alias("passage"),
                    (F.size("words") + 2).alias("n_words"), "n"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best collocations of each language.  ``passage_words`` is the length of
    the repeated passage that a phrase belongs to, if any."""
    edges = written(count_edges(read_documents(spark, root)), "word-runs")
    phrases = find_phrases(edges).checkpoint()
    best = phrases.filter("not covered").select(
        "*", F.concat_ws(" ", "a", "b", "c").alias("phrase"), F.spark_partition_id().alias("slice"))
    # Each slice's best come first, so that no task ranks all phrases of a language.
    for group in (["lang", "slice"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("n_phrase"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= BEST)
    paths = compact_paths(phrases)
    lengths = paths.groupBy("lang", "end").agg((F.max("steps") + 2).alias("passage_words"))
    passages = paths.select("lang", "a", "b", "c", "end").join(lengths, ["lang", "end"]).drop("end")
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(passages, ["lang", "a", "b", "c"], "left").join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n_phrase").alias("a"),
        F.col("left").alias("l"), F.col("right").alias("r"), "n", F.col("score").cast("long").alias("score"),
        "passage_words")
