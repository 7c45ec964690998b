"""Ranked lexical search by the Best Position Algorithm.

Each text is scored by a saturated term frequency, weighted by the rarity of the
terms and damped by the text's length, in whole numbers.

1. One pass over the texts counts the terms that the items ask for.  Document
   frequencies and lengths come from all texts.
2. Every task sorts its texts into impact lists: per term, the texts in order of
   what the term adds to their score.
3. The lists of an item are read from the top.  A text that turns up is scored at
   once by direct access to its place in every list, and these places count as
   seen.  Each list is thus known down to its first unseen place (the best
   position), which often lies far below the last place that was read.  What the
   lists hold at these places bounds the score of all texts not seen yet.
   Reading stops when the bound is strictly below the k-th best score, so ties
   are never lost.
4. The best texts of all tasks are ranked.

Items are searched in groups of a bounded size, each against all texts.  Null and
empty texts have no terms and are never found; nor is anything for an item without
terms.  Equal texts tie and are ranked by id.  Repeated items are searched once;
items that share an id but not the text, each on its own.  An empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdline.llm.texts import read_documents, written
from crowdline.sources.tables import read_table

BEST = 10
# Text of the items that are searched together, in bytes.
GROUP_BYTES = 8 << 20
# A block of texts times the terms in it: its tables take 12 bytes a cell.
CELLS = 4_000_000
BLOCK = 4096
FIRST_READ = 8

# ASCII letters (lower-cased), digits and all bytes of other characters make terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def count_terms(docs: DataFrame, wanted: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """Per text with terms: ``id``, ``length`` in terms, and the ``codes`` and
    ``counts`` of those it shares with ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = {term: i for i, term in enumerate(wanted)}
        for batch in batches:
            ids, lengths, codes, counts = [], [], [], []
            for row_id, text in zip(batch[0], batch[1], strict=True):
                found = terms(text.as_py())
                if found:
                    shared = Counter(code[term] for term in found if term in code)
                    ids.append(row_id.as_py())
                    lengths.append(len(found))
                    codes.append(list(shared))
                    counts.append(list(shared.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(codes, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["id", "length", "codes", "counts"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "id long, length long, codes array<int>, counts array<long>")


class ImpactLists:
    """The impact lists of a block of texts."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, code: np.ndarray, impact: np.ndarray) -> None:
        order = np.lexsort((-impact, code))
        self.ids, self.doc, self.impact = ids, doc[order], impact[order]
        self.codes, self.start, self.length = np.unique(code[order], return_index=True, return_counts=True)
        # Direct access: what a term adds to a text, and the text's place in the term's list.
        shape = len(self.codes), len(ids)
        row = np.repeat(np.arange(len(self.codes)), self.length)
        self.added = np.zeros(shape, np.int64)
        self.added[row, self.doc] = self.impact
        self.place = np.full(shape, -1, np.int32)
        self.place[row, self.doc] = np.arange(len(row)) - self.start[row]

    def best(self, codes: np.ndarray, repeats: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all texts that may be among an item's ``k`` best, of
        those that reach ``floor``, the k-th score found elsewhere."""
        at = np.searchsorted(self.codes, codes)
        here = at < len(self.codes)
        here[here] = self.codes[at[here]] == codes[here]
        lists, repeats = at[here], repeats[here]
        if not len(lists):
            return np.array([], np.int64), np.array([], np.int64)
        start, length = self.start[lists], self.length[lists]
        known = np.zeros(len(self.ids), bool)
        # One more place, never seen, ends each list.
        seen = np.zeros((len(lists), length.max() + 1), bool)
        found, scores = [], []
        reached, step = 0, FIRST_READ
        while True:
            places = np.arange(reached, min(reached + step, length.max()))
            inside = places < length[:, None]
            docs = np.unique(self.doc[(start[:, None] + places)[inside]])
            docs = docs[~known[docs]]
            known[docs] = True
            cells = np.ix_(lists, docs)
            found.append(docs)
            scores.append((self.added[cells] * repeats[:, None]).sum(axis=0))
            place = self.place[cells]
            row, column = np.nonzero(place >= 0)
            seen[row, place[row, column]] = True
            best_position = seen.argmin(axis=1)
            open_lists = best_position < length
            bound = (self.impact[(start + best_position)[open_lists]] * repeats[open_lists]).sum()
            reached, step = reached + step, step * 2
            top = np.concatenate(scores)
            if len(top) >= k:
                floor = max(floor, int(np.partition(top, -k)[-k]))
            if not open_lists.any() or bound < floor:
                break
        good = (top >= floor) & (top > 0)
        return self.ids[np.concatenate(found)[good]], top[good]


def keep_best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_group(docs: DataFrame, items: list[tuple[int, list[bytes]]], id_col: str, text_col: str,
                 k: int) -> DataFrame:
    """Each task's best texts for a group of items."""
    wanted = sorted({term for _, found in items for term in found})
    counted = written(count_terms(docs, wanted, id_col, text_col), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(wanted), np.int64)
    for code, df in counted.select(F.explode("codes").alias("code")).groupBy("code").count().collect():
        weights[code] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    number = {term: i for i, term in enumerate(wanted)}
    asked = []
    for item_id, found in items:
        repeats = Counter(number[term] for term in found)
        codes = np.array(sorted(repeats), np.int64)
        asked.append((item_id, codes, np.array([repeats[c] for c in codes.tolist()], np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.array([], np.int64), np.array([], np.int64))] * len(asked)

        def search(block: pa.RecordBatch) -> None:
            sizes = np.diff(block["codes"].offsets.to_numpy())
            code, count = block["codes"].flatten().to_numpy(), block["counts"].flatten().to_numpy()
            if len(sizes) > 1 and len(sizes) * len(np.unique(code)) > CELLS:
                half = len(sizes) // 2
                search(block.slice(0, half))
                search(block.slice(half))
                return
            damping = 25 + 75 * block["length"].to_numpy() * n_docs // n_terms
            doc = np.repeat(np.arange(len(sizes)), sizes)
            impact = weights[code] * (1_000_000_000 * count // (1000 * count + 8 * damping[doc]))
            lists = ImpactLists(block["id"].to_numpy(), doc, code, impact)
            for i, (_, codes, repeats) in enumerate(asked):
                ids, scores = top[i]
                more, values = lists.best(codes, repeats, k, int(scores[-1]) if len(scores) == k else 0)
                if len(more):
                    top[i] = keep_best(np.concatenate([ids, more]), np.concatenate([scores, values]), k)

        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                search(batch.slice(start, BLOCK))
        rows = [(item[0], i, *pair) for i, (item, best) in enumerate(zip(asked, top, strict=True))
                for pair in zip(*(a.tolist() for a in best), strict=True)]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         names=["item_id", "item", "doc_id", "score"])

    # Without any term, no task gets a row to search.
    return counted.mapInArrow(run, "item_id long, item long, doc_id long, score long")


def search_texts(docs: DataFrame, items: DataFrame, k: int = BEST, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best texts for each item: ``item_id``, ``rank``, ``doc_id`` and
    ``score``."""
    asked = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = size // GROUP_BYTES + 1
    found = None
    for group in range(groups):
        part = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        best = search_group(docs, [(row.item_id, terms(row.text)) for row in part], id_col, text_col, k)
        found = found.union(best) if found else best
    order = Window.partitionBy("item_id", "item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search_texts(read_documents(spark, root), read_table(spark, root, "benchmark"))
