"""Packing of documents into training sequences of a fixed length: best-two-fit.

Documents become token ids with an end token.  Those longer than a sequence are
cut into whole sequences and one shorter first piece.  Each sequence is filled
greedily with the longest pieces that fit.  Then its shortest piece is taken out
again, if two pieces that are still unpacked fill the gap more tightly.

Only lengths matter for this, and there are as many lengths as a sequence has
tokens.  So the driver plans with the number of pieces of each length, a table of
fixed size, and plans all sequences that hold the same lengths at once.  The pieces
then find their places by their number among those of equal length.

A null or empty text is one piece that holds the end token.  Rows that repeat a
document are packed each on its own.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from zlib import crc32

from crowdline.llm.texts import read_documents, written
from crowdline.llm.tokens import folder_vocabulary, text_encoder

SEQUENCE = 1024
END_TOKEN = 2
# Pieces that a task holds before it passes them on.
ROWS_AT_ONCE = 1024

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, token_ids array<int>, ids_crc32 long, "
                "task int, nth long")


def cut_points(length: int, sequence: int) -> list[int]:
    """Where the pieces of a document start; only the first may be short."""
    first = length % sequence or sequence
    return [0, *range(first, length, sequence)]


def cut_pieces(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, end_token: int = END_TOKEN,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document, with their ids, the ids' CRC-32 (as
    little-endian 32-bit numbers) and their number ``nth`` among the pieces of
    equal length that the same task made."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Looking for passages that texts share would take as long as encoding them.
        encode = text_encoder(vocabulary)
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        rows: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            doc, piece, start, length, ids, crc, nth = zip(*rows, strict=True)
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                 pa.array(crc, pa.int64()), pa.array([task] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
                names=["doc_id", "piece", "start", "length", "token_ids", "ids_crc32", "task", "nth"])

        for batch in batches:
            for doc_id, text in zip(batch[0], batch[1], strict=True):
                ids = np.append(encode(text.as_py()), np.int32(end_token)).astype("<i4")
                starts = cut_points(len(ids), sequence)
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    part = ids[start:end]
                    rows.append((doc_id.as_py(), piece, start, len(part), part, crc32(part.tobytes()),
                                 seen[len(part)]))
                    seen[len(part)] += 1
                    if len(rows) == ROWS_AT_ONCE:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)
        pa.default_memory_pool().release_unused()

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, PIECE_SCHEMA)


def best_two_fit(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, dict[int, int]]]:
    """Plan sequences for so many pieces of each length: how many sequences hold
    the same lengths, and how often each length occurs in one of them."""
    left = dict(counts)
    # One bit per length that is left, to find the longest one that fits.
    bits = sum(1 << length for length, count in left.items() if count)

    def take(length: int, times: int = 1) -> None:
        nonlocal bits
        left[length] -= times
        if left[length]:
            bits |= 1 << length
        else:
            bits &= ~(1 << length)

    def longest(gap: int) -> int:
        return max((bits & ((2 << gap) - 1)).bit_length() - 1, 0)

    plan = []
    while bits:
        held: dict[int, int] = defaultdict(int)
        gap = sequence
        while fit := longest(gap):
            times = min(left[fit], gap // fit)
            held[fit] += times
            take(fit, times)
            gap -= fit * times
        if gap and len(held) + max(held.values()) > 2:
            least = min(held)
            take(least, -1)
            best = (least, 0)
            # The longer of the two takes at least half of the space they fill.
            for longer in range(gap + least - 1, least // 2, -1):
                if best[0] + best[1] == gap + least or 2 * longer <= sum(best):
                    break
                if left.get(longer):
                    take(longer)
                    shorter = longest(min(gap + least - longer, longer))
                    take(longer, -1)
                    if shorter and longer + shorter > sum(best):
                        best = (longer, shorter)
            held[least] -= 1
            for length in filter(None, best):
                held[length] += 1
                take(length)
        held = {length: times for length, times in held.items() if times}
        # Fill further sequences in the same way while the pieces last.
        more = min(left[length] // times for length, times in held.items())
        for length, times in held.items():
            take(length, times * more)
        plan.append((more + 1, held))
    return plan


def sequence_places(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """Per length, the runs of pieces that are packed alike: the first piece's
    number, pieces per sequence, the first sequence and the offset in it."""
    places: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    used: dict[int, int] = defaultdict(int)
    sequence_id = 0
    for sequences, held in plan:
        offset = 0
        for length, times in held.items():
            places[length].append((used[length], times, sequence_id, offset))
            used[length] += times * sequences
            offset += length * times
        sequence_id += sequences
    return {length: np.array(runs, np.int64) for length, runs in places.items()}


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there.  ``pieces``
    has been written, so that ``task`` and ``nth`` no longer change."""
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    # One row per task: a task's pieces follow those of the tasks before it.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    totals = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = sequence_places(best_two_fit(totals, sequence))
    numbered = pieces.join(first, ["task", "length"]).withColumn("nth", F.col("nth") + F.col("first"))
    kept = [c for c in pieces.columns if c not in ("task", "nth")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, nth = batch["length"].to_numpy(), batch["nth"].to_numpy()
            sequences, offsets = np.zeros(len(nth), np.int64), np.zeros(len(nth), np.int64)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                runs = places[length]
                start, times, sequence_id, offset = runs[np.searchsorted(runs[:, 0], nth[rows], "right") - 1].T
                sequences[rows] = sequence_id + (nth[rows] - start) // times
                offsets[rows] = offset + (nth[rows] - start) % times * length
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(sequences), pa.array(offsets)],
                names=[*kept, "sequence_id", "offset"])

    columns = numbered.select(*kept, "nth")
    schema = columns.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return columns.mapInArrow(run, schema)


def join_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``token_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(F.transform(parts, lambda part: part["token_ids"])).alias("token_ids"))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences."""
    pieces = written(cut_pieces(read_documents(spark, root), folder_vocabulary()), "pieces")
    return pack_pieces(pieces.drop("token_ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
