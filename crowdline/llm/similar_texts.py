"""Near-duplicate texts: a similarity join on word n-grams by chosen paths.

Texts are sets of five-word shingles, lower-cased and split at white space; a
shorter text is one shingle of all its words.  Two texts are linked when their
sets have a Jaccard similarity of 0.8 or more.

1. Every set samples one token per run with a hash shared by all sets, so two
   similar sets mostly sample the same token and meet in its bucket.  Runs are
   repeated until a pair at the threshold is found with ``RECALL``.
2. Buckets over ``BUCKET`` sets are split again on further sampled tokens, until
   they are small.  A bucket that hardly splits holds sets that are all alike.
3. Buckets are compared by brute force on short signatures.  This leaves groups
   of probable links, written as one link per set, never as pairs.
4. Each group's full sets are compared exactly, and the links are counted.

Large groups are dealt into blocks of a bounded number of sets and shingles, and
each pair of blocks is compared by itself, as a matrix product, so memory does
not grow with a group or its texts.  Sets close to the centre of a large group are
all linked to each other and are not compared among themselves (see ``blocks``), so
rows grow with the size of such a group, and with its square only for sets far from
its centre.  Equal sets are compared once.

A text without words (null, empty) is a class of its own without links.  Rows
that repeat a text are copies and linked to each other.  Rows without an id are
linked like others; a class that holds only such rows has no id.  An empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.llm.blocks import block_pairs, core_links, one_block, with_blocks, with_core
from crowdline.llm.components import connected
from crowdline.llm.texts import map_groups, map_texts, one_row_each, read_documents, written
from crowdline.operators.joins import small_side

WORDS = 5
SIMILAR = 0.8
RECALL = 0.99999
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILAR))
DEEPER = 16
BUCKET = 1024
# A block holds about so many sets, and so many shingles, at most.
BLOCK = 4096
BLOCK_SHINGLES = 2_000_000

# Signatures: 64 positions.  A pair at the threshold agrees on 51 on average,
# and on fewer than 36 once in a million.
SIGNATURE = 64
AGREE = 36

# Groups of up to so many sets are sent to every task with their ids.
BROADCAST_ROWS = 1_000_000
KNOWN_WORDS = 100_000

_random = np.random.default_rng(11)
_PATH = _random.integers(0, 2**63, RUNS + DEEPER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGN = _random.integers(0, 2**31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACE = _random.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingler() -> Callable[[str | None], np.ndarray]:
    """A function from a text to the sorted hashes of its shingles."""
    known: dict[str, int] = {}

    def shingles(text: str | None) -> np.ndarray:
        words = (text or "").lower().split()
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh64_intdigest(word)
        codes = np.array([known[word] for word in words], np.uint64)
        if 0 < len(codes) < WORDS:
            codes = np.array([xxhash.xxh64_intdigest(" ".join(words))] * WORDS, np.uint64)
        count = max(len(codes) - WORDS + 1, 0)
        mixed = np.zeros(count, np.uint64)
        for place, factor in enumerate(_PLACE):
            mixed += codes[place:place + count] * factor
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed * _PLACE[0])

    return shingles


def sampler() -> Callable[[str | None], tuple]:
    """A function from a text to its set's key, size, sampled tokens and signature."""
    shingles = shingler()

    def sample(text: str | None) -> tuple:
        tokens = shingles(text)
        if not len(tokens):
            return None, None, None, None
        path = np.full(len(_PATH), 2**64 - 1, np.uint64)
        sign = np.full(SIGNATURE, 2**32 - 1, np.uint32)
        for start in range(0, len(tokens), 4096):
            part = tokens[start:start + 4096]
            path = np.minimum(path, (part[:, None] * _PATH).min(axis=0))
            short = (part >> np.uint64(32)).astype(np.uint32)
            sign = np.minimum(sign, (short[:, None] * _SIGN).min(axis=0))
        key = np.uint64(xxhash.xxh64_intdigest(tokens.tobytes())).astype(np.int64)
        return int(key), len(tokens), path.view(np.int64), (sign & 255).astype(np.uint8).tobytes()

    return sample


def signature_tokens(signature: bytes) -> np.ndarray:
    """A signature as a set: each position with its value."""
    return np.frombuffer(signature, np.uint8) + np.arange(0, SIGNATURE * 256, 256, dtype=np.uint32)


def shingle_tokens(shingles: bytes) -> np.ndarray:
    return np.frombuffer(shingles, np.uint32)


def near_signature(shared: int, own: int, centre: int) -> bool:
    return 2 * shared >= SIGNATURE + AGREE


def near_set(shared: int, own: int, centre: int) -> bool:
    return shared >= (1 + SIMILAR) / 2 * (own + centre - shared)


def sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The rows to compare with each other: all, or those of one block with those
    of the other."""
    if table["block"].null_count:
        return np.arange(len(table)), np.arange(len(table))
    block = table["block"].to_numpy()
    return np.flatnonzero(block == block[0]), np.flatnonzero(block != block[0])


def roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first row found of each row's component, for a matrix that says which
    ``left`` rows are linked to which ``right`` ones."""
    root = np.arange(max(left.max(), right.max(initial=0)) + 1)
    seen = np.zeros(len(root), bool)
    for start, row in enumerate(left):
        if seen[row]:
            continue
        seen[row] = True
        front = np.array([start])
        while len(front):
            met = np.flatnonzero(linked[front].any(axis=0) & ~seen[right])
            root[right[met]], seen[right[met]] = row, True
            front = np.flatnonzero(linked[:, met].any(axis=1) & ~seen[left])
            root[left[front]], seen[left[front]] = row, True
    return root


def probable_links(table: pa.Table) -> list[tuple]:
    """Compare the signatures of one bucket; one link per linked set."""
    keys = table["set_key"].to_numpy()
    signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
    left, right = sides(table)
    if len(keys) <= 64:
        agree = (signs[left][:, None, :] == signs[right]).sum(axis=2)
    else:
        agree = np.zeros((len(left), len(right)), np.uint8)
        for column in np.ascontiguousarray(signs.T):
            agree += column[left][:, None] == column[right]
    root = roots(agree >= AGREE, left, right)
    rows = np.flatnonzero(root != np.arange(len(root)))
    return list(zip(keys[rows].tolist(), keys[root[rows]].tolist(), strict=True))


def overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many tokens each ``left`` set shares with each ``right`` one."""
    tokens, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only tokens of two or more sets can add to an overlap.
    shared = seen[place] > 1
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])[shared]
    place = (np.cumsum(seen > 1, dtype=np.int32) - 1)[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    overlap = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int((seen > 1).sum()), 1024):
        low, high = np.searchsorted(place, [start, start + 1024])
        ones = np.zeros((len(sets), 1024), np.float32)
        ones[owner[low:high], place[low:high] - start] = 1
        others = ones[right].T
        for row in range(0, len(left), 1024):
            overlap[row:row + 1024] += ones[left[row:row + 1024]] @ others
    return overlap


def exact_links(table: pa.Table) -> list[tuple]:
    """Compare full sets: per set its component's first set in this group, and
    the documents it is linked to."""
    _, first = np.unique(table["set_key"].to_numpy(), return_index=True)
    table = table.take(np.sort(first))
    keys, copies = table["set_key"].to_numpy(), table["copies"].to_numpy()
    sets = [np.frombuffer(data, np.uint32) for data in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    left, right = sides(table)
    overlap = overlaps(sets, left, right)
    linked = np.zeros(overlap.shape, bool)
    links = np.zeros(len(sets), np.int64)
    for row, size in enumerate(sizes[left]):
        linked[row] = overlap[row] >= SIMILAR * (size + sizes[right] - overlap[row].astype(float)) - 1e-3
        linked[row] &= right != left[row]
        links[left[row]] = copies[right[linked[row]]].sum()
    if table["block"].null_count == 0:
        for column, row in enumerate(right):
            links[row] = copies[left[linked[:, column]]].sum()
    root = roots(linked, left, right)
    return list(zip(keys.tolist(), keys[root].tolist(), links.tolist(), strict=True))


def buckets(sets: DataFrame) -> DataFrame:
    """Split sets on sampled tokens: ``node``, ``set_key`` and the node's
    ``size``, for nodes that are small or hold sets that are all alike."""
    token = F.posexplode(F.slice("path", 1, RUNS)).alias("run", "token")
    level = sets.select("set_key", token).select("set_key", F.xxhash64("run", "token").alias("node"))
    leaves = None
    for depth in range(DEEPER):
        sizes = level.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        nodes = level.join(sizes, "node").select("node", "set_key", "size").checkpoint()
        wide = nodes.filter(F.col("size") > BUCKET)
        if wide.isEmpty():
            return leaves.union(nodes) if leaves else nodes
        # Two tokens per node, the same for all its sets.
        pick = F.explode(F.array(*(F.pmod(F.xxhash64("node", F.lit(i)), F.lit(DEEPER)).cast("int")
                                   for i in (depth, depth + DEEPER)))).alias("pick")
        children = (wide.join(sets.select("set_key", "path"), "set_key")
                    .select("node", "set_key", "size", "path", pick)
                    .select("node", "set_key", "size", F.xxhash64(
                        "node", "pick", F.get("path", F.col("pick") + RUNS)).alias("child")).checkpoint())
        alike = (children.groupBy("node", "size", "child").agg(F.count("*").alias("n"))
                 .filter("2 * n >= size").select("node").distinct())
        alike = small_side(alike)
        done = nodes.filter(F.col("size") <= BUCKET).union(wide.join(alike, "node", "left_semi")
                                                          .select("node", "set_key", "size"))
        leaves = leaves.union(done) if leaves else done
        level = children.join(alike, "node", "left_anti").select(
            "set_key", F.col("child").alias("node")).distinct()
    sizes = level.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
    return leaves.union(level.join(sizes, "node").select("node", "set_key", "size"))


def bucket_links(leaves: DataFrame, signatures: DataFrame) -> DataFrame:
    """Probable links between the sets of each bucket, one per linked set."""
    rows = leaves.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")).join(signatures, "set_key")
    meeting = one_block(rows.filter("blocks = 1"), "node").select("group", "set_key", "block", "signature")
    core = None
    if not leaves.filter(F.col("size") > BLOCK).isEmpty():
        large = rows.filter("blocks > 1").withColumns({"weight": F.lit(1 / BLOCK), "copies": F.lit(1)})
        marked = with_core(large, "node", "signature", signature_tokens, near_signature)
        core = core_links(marked, "node").select("set_key", "first_key")
        meeting = meeting.union(block_pairs(marked, "node").select(*meeting.columns))
    links = map_groups(meeting, probable_links, "a long, b long", ["a", "b"], [pa.int64()] * 2)
    return links.union(core) if core else links


def compare_groups(text: DataFrame, wanted: DataFrame) -> DataFrame:
    """Compare the full sets of each group: ``set_key``, ``first_key`` and ``links``,
    in several rows per set.  ``wanted`` names a text (``of``, ``of_text``) for each set."""
    def full_sets() -> Callable[[str | None], tuple]:
        shingles = shingler()

        def full(text: str | None) -> tuple:
            tokens = shingles(text)
            key = np.uint64(xxhash.xxh64_intdigest(tokens.tobytes())).astype(np.int64)
            return int(key), np.unique((tokens >> np.uint64(32)).astype(np.uint32)).tobytes()

        return full

    def sets_of(groups: DataFrame) -> DataFrame:
        same = F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text"))
        found = text.join(small_side(groups, BROADCAST_ROWS), same).drop("id", "text_hash", "of", "of_text")
        return map_texts(found, "text", "found_key long, shingles binary", full_sets).filter("found_key = set_key")

    columns = ["group", "set_key", "block", "copies", "shingles"]
    meeting = one_block(sets_of(wanted.filter("blocks = 1")), "root").select(*columns)
    core = None
    large = wanted.filter("blocks > 1")
    if not large.isEmpty():
        marked = with_core(written(sets_of(large), "large-groups"), "root", "shingles", shingle_tokens, near_set)
        core = core_links(marked, "root")
        meeting = meeting.union(block_pairs(marked, "root").select(*columns))
    links = map_groups(meeting, exact_links, "set_key long, first_key long, links long",
                       ["set_key", "first_key", "links"], [pa.int64()] * 3)
    return links.union(core) if core else links


def similar_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id`` (the smallest id of the texts
    it is linked to, directly or through others), ``n_links`` (documents linked
    to it directly), ``text_hash`` and that of the class's first row, ``class_text``."""
    text = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("text"))
    rows = written(map_texts(text, "text", "set_key long, n_shingles int, path array<long>, signature binary", sampler),
                   "text-sets")
    # The lowest id comes first, rows without one last.
    row_order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    members = (rows.filter("set_key IS NOT NULL").groupBy("set_key")
               .agg(F.count("*").alias("copies"), F.max("n_shingles").alias("n_shingles"),
                    F.min(row_order).alias("first")))
    sets = written(rows.filter("set_key IS NOT NULL").select("set_key", "path", "signature")
                   .dropDuplicates(["set_key"]), "distinct-sets")

    probable = connected(bucket_links(buckets(sets), sets.select("set_key", "signature")))

    weight = F.greatest(F.lit(1 / BLOCK), F.col("n_shingles") / BLOCK_SHINGLES).alias("weight")
    grouped = (probable.union(probable.select("root", "root").distinct())
               .withColumnRenamed("node", "set_key").join(members, "set_key")
               .select("root", "set_key", "copies", weight, F.col("first.id").alias("of"),
                       F.col("first.text_hash").alias("of_text")))
    compared = compare_groups(text, with_blocks(grouped, "root").checkpoint()).checkpoint()
    classes = connected(compared.select("set_key", "first_key"))
    links = compared.groupBy("set_key").agg(F.sum("links").alias("links"))
    found = (members.join(links, "set_key", "left")
             .join(classes.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("root", F.coalesce("root", "set_key")))
    lowest = found.groupBy("root").agg(F.min("first").alias("first_of_class"))
    result = found.join(lowest, "root").select(
        "set_key", "first_of_class", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")).checkpoint()
    return rows.select("id", "text_hash", "set_key").join(result, "set_key", "left").select(
        F.col("id").alias(id_col), F.when(F.col("n_links").isNull(), F.col("id")).otherwise(
            F.col("first_of_class.id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "text_hash",
        F.coalesce("first_of_class.text_hash", "text_hash").alias("class_text"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each class, all columns unchanged."""
    classes = similar_classes(docs, id_col, text_col)
    first = F.col(id_col).eqNullSafe(F.col("class_id")) & F.col("text_hash").eqNullSafe(F.col("class_text"))
    dropped = (classes.filter(~first)
               .select(F.col(id_col).alias("id"), "text_hash").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("text_hash"))
    dropped = small_side(dropped.toDF("dropped_id", "dropped_text"), BROADCAST_ROWS)
    kept = rows.join(dropped, F.col("id").eqNullSafe(F.col("dropped_id"))
                     & (F.col("text_hash") == F.col("dropped_text")), "left_anti")
    return one_row_each(kept, ["id", "text_hash"]).select("row.*")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicate documents and each document's links."""
    return similar_classes(read_documents(spark, root)).select("doc_id", "class_id", "n_links")
