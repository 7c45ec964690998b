"""A word language model in a log-frequency Bloom filter.

Words are lower-cased (A to Z) and split at ASCII white space; every text ends
with an end token.  Counts of words and word pairs are quantised to powers of
two: level 1 is a count of one, level 2 a count of two or three, and so on.  An
n-gram of level q is entered q times, as (n-gram, 1) to (n-gram, q), so its count
is read back by probing until a probe fails.

The filter is built in parallel from segments, one per ``SEGMENT_TOKENS`` training
tokens, so it grows with the corpus and wrong hits stay equally rare.  Up to
``SENT_SEGMENTS`` segments (128 MB) are sent to every task.  A larger filter stays a
table: the distinct n-grams of each batch of texts go to the shelf of segments that
holds them, and their levels come back.  Both ways give the same scores.

The base score uses exact counts instead.  Words frequent enough to be among the
first ``FREQUENT_WORDS`` are looked up in memory; the rare ones are joined.

A null text is empty: one end token.  Without training texts every count is 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from crowdline.llm.language import held_out
from crowdline.llm.texts import ROWS_AT_ONCE, map_groups, read_documents, without, written

SEGMENT_TOKENS = 160_000
SEGMENT_BITS = 1 << 20
SENT_SEGMENTS = 1024
SHELF = 128
PROBES = 3
TOP_LEVEL = 48
FREQUENT_WORDS = 500_000
KNOWN_WORDS = 100_000

# Weight of the pair estimate against the single-word estimate.
PAIR_WEIGHT = 0.1

END = np.uint64(xxhash.xxh64_intdigest(b" end"))
_random = np.random.default_rng(5)
_FIRST, _SECOND, _SINGLE = _random.integers(0, 2**63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PROBE = _random.integers(0, 2**63, PROBES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LEVEL = np.arange(TOP_LEVEL, dtype=np.uint64) * _FIRST


def reader() -> Callable[[list[str | None]], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to the hashes of all their tokens and the place
    where each text starts."""
    known: dict[bytes, int] = {}

    def read(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        if len(known) > KNOWN_WORDS:
            known.clear()
        codes: list[int] = []
        starts = []
        for text in texts:
            starts.append(len(codes))
            words = (text or "").encode().lower().split()
            for word in words:
                if word not in known:
                    known[word] = xxhash.xxh64_intdigest(word)
            codes += [known[word] for word in words]
            codes.append(int(END))
        return np.array(codes, np.uint64), np.array(starts, np.int64)

    return read


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = codes ^ (codes >> np.uint64(31))
    return (codes * _SINGLE) ^ (codes >> np.uint64(17))


def pairs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; texts begin after an end."""
    before = np.concatenate([[END], codes[:-1]]).astype(np.uint64)
    before[starts] = END
    return mixed(before * _FIRST + codes * _SECOND)


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def count_words(texts: DataFrame) -> DataFrame:
    """Exact token counts of a table with one column: ``word`` (a hash), ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader()
        for batch in batches:
            found = [np.unique(read(batch.column(0).slice(i, ROWS_AT_ONCE).to_pylist())[0], return_counts=True)
                     for i in range(0, batch.num_rows, ROWS_AT_ONCE)]
            if found:
                words, n = added_up(*map(np.concatenate, zip(*found, strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def in_segments(grams: np.ndarray, counts: np.ndarray, groups: int) -> pa.RecordBatch:
    """Deal n-grams out to groups, one row per group."""
    group = segment_of(grams, groups)
    order = np.argsort(group, kind="stable")
    present, first = np.unique(group[order], return_index=True)
    cut = first[1:]
    return pa.RecordBatch.from_arrays(
        [pa.array(present),
         pa.array([part.tobytes() for part in np.split(grams[order], cut)], pa.binary()),
         pa.array([part.tobytes() for part in np.split(counts[order].astype(np.uint32), cut)], pa.binary())],
        ["group", "grams", "counts"])


def segments_for(total: int) -> int:
    return max(1, math.ceil(total / SEGMENT_TOKENS))


def build_segments(texts: DataFrame, words: DataFrame, segments: int) -> DataFrame:
    """The filter of all training texts: ``segment`` and its ``bits``; empty ones are left out."""
    schema = "group long, grams binary, counts binary"

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader()
        for batch in batches:
            found = [np.unique(pairs(*read(batch.column(0).slice(i, ROWS_AT_ONCE).to_pylist())), return_counts=True)
                     for i in range(0, batch.num_rows, ROWS_AT_ONCE)]
            if found:
                yield in_segments(*added_up(*map(np.concatenate, zip(*found, strict=True))), segments)

    def word_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield in_segments(mixed(batch["word"].to_numpy().view(np.uint64)),
                                  np.minimum(batch["n"].to_numpy(), 2**32 - 1), segments)

    def set_bits(table: pa.Table) -> list[tuple]:
        grams, counts = added_up(
            np.frombuffer(b"".join(table["grams"].to_pylist()), np.uint64),
            np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32).astype(np.int64))
        levels = np.log2(counts).astype(int) + 1
        bits = np.zeros(SEGMENT_BITS, np.uint8)
        for level in range(1, levels.max() + 1):
            for place in places(grams[levels >= level], level):
                bits[place] = 1
        return [(table["group"][0].as_py(), np.packbits(bits, bitorder="little").tobytes())]

    dealt = texts.mapInArrow(count_pairs, schema).union(words.mapInArrow(word_levels, schema))
    return map_groups(dealt, set_bits, "segment long, bits binary", ["segment", "bits"], [pa.int64(), pa.binary()])


def build_filter(texts: DataFrame, words: DataFrame, total: int) -> np.ndarray:
    """The filter in memory, one row of bytes per segment."""
    table = np.zeros((segments_for(total), SEGMENT_BITS // 8), np.uint8)
    for row in build_segments(texts, words, len(table)).toLocalIterator():
        table[row.segment] = np.frombuffer(row.bits, np.uint8)
    return table


def places(grams: np.ndarray, level: int) -> Iterator[np.ndarray]:
    """The bits of (n-gram, level) inside its segment."""
    salted = grams ^ _LEVEL[level]
    for factor in _PROBE:
        yield (((salted ^ (salted >> np.uint64(29))) * factor) >> np.uint64(44)).astype(np.int64)


def segment_of(grams: np.ndarray, segments: int) -> np.ndarray:
    return ((grams >> np.uint64(33)) % np.uint64(segments)).astype(np.int64)


def probe_levels(table: np.ndarray, grams: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """The level of each n-gram: how many probes in a row succeed.  ``rows`` are
    the n-grams' segments, if the table does not hold all."""
    levels = np.zeros(len(grams), np.int64)
    alive = np.arange(len(grams))
    rows = segment_of(grams, len(table)) if rows is None else rows
    for level in range(1, TOP_LEVEL):
        hit = np.ones(len(alive), bool)
        for place in places(grams[alive], level):
            hit &= (table[rows[alive], place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        alive = alive[hit]
        if not len(alive):
            break
        levels[alive] = level
    return levels


def mean_counts(levels: np.ndarray) -> np.ndarray:
    """The count that each level stands for."""
    # The mean of the counts from 2**q to 2**(q+1) is 2 ln 2 times the first.
    return np.where(levels > 1, 2 * math.log(2) * 2.0 ** (levels - 1), levels)


def log_probabilities(levels_of: Callable[[np.ndarray], np.ndarray], codes: np.ndarray, starts: np.ndarray, total: int,
                      distinct: int) -> np.ndarray:
    """log10 of each token's smoothed probability after the token before it."""
    present, where = np.unique(codes, return_inverse=True)
    counts = mean_counts(levels_of(mixed(present)))[where]
    single = (counts + 0.5) / (total + 0.5 * (distinct + 1))
    before = np.concatenate([[0], counts[:-1]])
    before[starts] = len(starts) and counts[codes == END][0]
    grams, place = np.unique(pairs(codes, starts), return_inverse=True)
    together = mean_counts(levels_of(grams))[place]
    after = np.minimum(together / np.maximum(before, 1), 1)
    return np.log10(PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * single)


def by_shelf(codes: np.ndarray, starts: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and pairs of some texts, ordered by shelf, and their shelves."""
    grams = np.unique(np.concatenate([mixed(np.unique(codes)), pairs(codes, starts)]))
    shelves = segment_of(grams, segments) // SHELF
    order = np.argsort(shelves, kind="stable")
    return grams[order], shelves[order]


def with_requests(docs: DataFrame, segments: int) -> DataFrame:
    """Deal texts (``row``, ``text``) out to batches, and add rows with the n-grams
    that each batch asks of each shelf."""
    schema = StructType([*_parse_datatype_string("batch long, shelf long, grams binary, row_number long").fields,
                         *(StructField(f.name, f.dataType) for f in docs.schema.fields)])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader()
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                n = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()),
                     pa.array(range(number, number + n), pa.int64()), *part.columns], names=schema.names)
                grams, shelves = by_shelf(*read(part.column(1).to_pylist()), segments)
                present, first = np.unique(shelves, return_index=True)
                n = len(present)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * n, pa.int64()), pa.array(present),
                     pa.array([asked.tobytes() for asked in np.split(grams, first[1:])], pa.binary()),
                     pa.nulls(n, pa.int64()), *(pa.nulls(n, column.type) for column in part.columns)],
                    names=schema.names)
                number += part.num_rows

    return docs.mapInArrow(ask, schema)


def found_levels(requests: DataFrame, parts: DataFrame, segments: int) -> DataFrame:
    """Answer each request (``batch``, ``shelf``, ``grams``) by ``levels``, one byte per n-gram."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        table = np.zeros((SHELF, SEGMENT_BITS // 8), np.uint8)
        for batch in batches:
            answers = []
            for of, shelf, segment, data in zip(*batch.columns, strict=True):
                if shelf.as_py() != current:
                    current = shelf.as_py()
                    table[:] = 0
                if segment.is_valid:
                    table[segment.as_py() % SHELF] = np.frombuffer(data.as_py(), np.uint8)
                else:
                    grams = np.frombuffer(data.as_py(), np.uint64)
                    levels = probe_levels(table, grams, segment_of(grams, segments) % SHELF)
                    answers.append((of.as_py(), current, levels.astype(np.uint8).tobytes()))
            if answers:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*answers, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    names=["batch", "shelf", "levels"])

    # A shelf's segments sort before the requests to it.
    rows = parts.select(F.lit(-1).cast("long").alias("batch"), F.floor(F.col("segment") / SHELF).alias("shelf"),
                        "segment", F.col("bits").alias("data")).union(
        requests.select("batch", "shelf", F.lit(None).cast("long"), "grams"))
    return (rows.repartition("shelf").sortWithinPartitions("shelf", "batch")
            .mapInArrow(answer, "batch long, shelf long, levels binary"))


def scores_by_table(asked: DataFrame, parts: DataFrame, segments: int, total: int, distinct: int) -> DataFrame:
    """``row_number`` and ``score`` of texts with requests, by a filter kept as a table."""
    def score(rows: pa.Table) -> list[tuple]:
        answers = rows.filter(pc.is_valid(rows["shelf"])).sort_by("shelf")
        levels = np.frombuffer(b"".join(answers["levels"].to_pylist()), np.uint8).astype(np.int64)
        docs = rows.filter(pc.is_null(rows["shelf"]))
        codes, starts = reader()(docs["text"].to_pylist())
        grams, _ = by_shelf(codes, starts, segments)
        order = np.argsort(grams)
        grams, levels = grams[order], levels[order]
        found = log_probabilities(lambda some: levels[np.searchsorted(grams, some)], codes, starts, total, distinct)
        return list(zip(docs["row_number"].to_pylist(), np.add.reduceat(found, starts).tolist(), strict=True))

    answers = found_levels(asked.filter("shelf IS NOT NULL"), parts, segments)
    none = F.lit(None)
    rows = asked.filter("shelf IS NULL").select(
        F.col("batch").alias("group"), "shelf", none.cast("binary").alias("levels"), "row_number", "text").union(
        answers.select("batch", "shelf", "levels", none.cast("long"), none.cast("string")))
    return map_groups(rows, score, "row_number long, score double", ["row_number", "score"],
                      [pa.int64(), pa.float64()])


def frequent_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Words above a count that at most ``FREQUENT_WORDS`` words reach, sorted,
    with their counts and that count."""
    level = F.floor(F.log2("n")).cast("int")
    least, room = 0, FREQUENT_WORDS
    for row in words.groupBy(level.alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect():
        room -= row.n
        if room < 0:
            least = 2 ** (row.level + 1)
            break
    found = words.filter(F.col("n") >= least).toPandas()
    codes = found["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return codes[order], found["n"].to_numpy(np.int64)[order], least


def score_texts(docs: DataFrame, training: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (single words, exact counts) and ``score`` (the filter's model),
    both log10 probabilities of the whole text.  Columns of these names are replaced."""
    spark = docs.sparkSession
    own = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rest = without(docs, own, text_col).drop(text_col)
    docs = docs.select(F.struct(*(F.col(f"`{c}`") for c in rest.columns)).alias("row"), F.col(text_col).alias("text"))
    texts = training.select(text_col)
    words = written(count_words(texts), "word-counts")
    totals = words.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    total, distinct = totals.n or 0, totals.distinct
    frequent, counts, least = frequent_words(words)
    norm = total + 0.5 * (distinct + 1)
    segments = segments_for(total)
    if segments <= SENT_SEGMENTS:
        table, by_table = build_filter(texts, words, total), None
        docs = docs.withColumn("row_number", F.monotonically_increasing_id())
    else:
        asked = written(with_requests(docs, segments), "asked")
        table, by_table = None, scores_by_table(
            asked, build_segments(texts, words, segments), segments, total, distinct)
        docs = asked.filter("shelf IS NULL").select("row", "text", "row_number")
    model = spark.sparkContext.broadcast((table, frequent, counts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, frequent, counts = model.value
        read = reader()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                codes, starts = read(part.column(1).to_pylist())
                at = np.minimum(np.searchsorted(frequent, codes), max(len(frequent) - 1, 0))
                found = frequent[at] == codes if len(frequent) else np.zeros(len(codes), bool)
                known = np.where(found, np.log10((counts[at] + 0.5) / norm), 0) if len(frequent) else found
                rare = np.flatnonzero(~found)
                ends = np.append(starts[1:], len(codes))
                rare_at = np.searchsorted(rare, np.append(starts, len(codes))).astype(np.int32)
                scores = pa.nulls(len(starts), pa.float64()) if table is None else pa.array(np.add.reduceat(
                    log_probabilities(lambda some: probe_levels(table, some), codes, starts, total, distinct), starts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(ends - starts),
                     pa.array(np.add.reduceat(found.astype(np.int64), starts)),
                     pa.array(np.add.reduceat(known.astype(float), starts)),
                     scores,
                     pa.ListArray.from_arrays(pa.array(rare_at), pa.array(codes[rare].view(np.int64)))],
                    names=scored_schema.names)

    scored_schema = StructType([docs.schema["row"], *_parse_datatype_string(
        "row_number long, n_tokens long, n_frequent long, frequent_score double, score double, rare array<long>").fields])
    scored = written(docs.mapInArrow(score, scored_schema), "scored")
    rare = scored.select("row_number", F.explode("rare").alias("word")).join(
        words.filter(F.col("n") < max(least, 1)), "word", "left")
    sums = rare.groupBy("row_number").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / norm)).alias("rare_score"), F.count("n").alias("n_rare"))
    if by_table is not None:
        scored = scored.drop("score").join(by_table, "row_number")
    zero = F.lit(0)
    return scored.join(sums, "row_number", "left").select(
        "row.*", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", zero)).alias("base_score"), "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model of four fifths of them."""
    docs = read_documents(spark, root).select("doc_id", held_out("doc_id", 5).alias("held_out"), "text")
    return score_texts(docs, docs.filter(~F.col("held_out")))
