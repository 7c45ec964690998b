"""Compare the sets of large groups without sending them to every other set.

A group of more sets than fit one comparison is cut into blocks, and pairs of
blocks are compared.  Most large groups are copies of one text with small changes,
and for those even that is too much: the blocks met by each set grow with the group.

So a centre is made for each large group, from the tokens that most of a few of its
sets hold.  Distances between sets obey the triangle inequality, so sets within
half the permitted distance of the centre are all linked to each other: they are the
``core``, and need no comparison among themselves.  Only the sets outside the core
are compared, with each other and with the core.  A poor choice of centre makes a
small core and more work, never another result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdline.llm.texts import map_groups, map_texts, written

# About so many sets of a group make its centre.
CENTRE_SETS = 16


def with_blocks(rows: DataFrame, owner: str) -> DataFrame:
    """Add each owner's ``size`` and the number of ``blocks`` that its rows fill;
    ``weight`` is the share of a block that a row takes."""
    sizes = rows.groupBy(owner).agg(F.count("*").alias("size"), F.ceil(F.sum("weight")).cast("int").alias("blocks"))
    return rows.join(sizes, owner)


def centres(rows: DataFrame, owner: str, data: str, tokens: Callable[[bytes], np.ndarray]) -> DataFrame:
    """Per owner and ``part``, one for each block, the tokens that most of its sampled sets hold."""
    def most_common(table: pa.Table) -> list[tuple]:
        sets = [tokens(cell) for cell in table[data].to_pylist()]
        found, seen = np.unique(np.concatenate(sets), return_counts=True)
        return [(table["group"][0].as_py(), table["blocks"][0].as_py(), found[2 * seen > len(sets)].tobytes())]

    sampled = rows.filter(F.pmod(F.xxhash64("set_key", F.lit(7)), F.col("size")) < CENTRE_SETS)
    found = map_groups(sampled.select(F.col(owner).alias("group"), "blocks", data), most_common,
                       "owner long, blocks int, centre binary", ["owner", "blocks", "centre"],
                       [pa.int64(), pa.int32(), pa.binary()])
    return found.select(F.col("owner").alias(owner), "centre",
                        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))


def with_core(rows: DataFrame, owner: str, data: str, tokens: Callable[[bytes], np.ndarray],
              near: Callable[[int, int, int], bool]) -> DataFrame:
    """Mark the ``core`` of each large group.

    ``tokens`` reads a set from the column ``data``.  ``near`` takes the number of
    tokens that a set shares with its centre and the sizes of both, and says whether
    it lies within half the distance of linked sets.
    """
    def marker() -> Callable[[dict], tuple]:
        def mark(pair: dict) -> tuple:
            if pair["centre"] is None:
                return pair["set"], False
            own, centre = tokens(pair["set"]), np.frombuffer(pair["centre"], np.uint32)
            shared = len(np.intersect1d(own, centre, assume_unique=True))
            return pair["set"], bool(near(shared, len(own), len(centre)))

        return mark

    # A centre goes to each part of its group, so no task gets a whole group.
    parts = rows.withColumn("part", F.pmod(F.xxhash64("set_key", F.lit(3)), F.col("blocks")).cast("int"))
    pairs = parts.join(centres(rows, owner, data, tokens), [owner, "part"], "left").withColumn(
        "pair", F.struct(F.col(data).alias("set"), "centre")).drop("part", "centre", data)
    return written(map_texts(pairs, "pair", f"{data} binary, core boolean", marker), "cores")


def core_links(marked: DataFrame, owner: str) -> DataFrame:
    """Link each core set to its core's first one: ``set_key``, ``first_key``, and
    ``links``, the documents of the other core sets."""
    core = marked.filter("core").select(owner, "set_key", "copies").distinct()
    totals = core.groupBy(owner).agg(F.min("set_key").alias("first_key"), F.sum("copies").alias("all"))
    return core.join(totals, owner).select("set_key", "first_key", (F.col("all") - F.col("copies")).alias("links"))


def one_block(rows: DataFrame, owner: str) -> DataFrame:
    """Owners whose rows fill one block: all of them meet each other."""
    return rows.withColumn("group", F.xxhash64(owner)).withColumn("block", F.lit(None).cast("int"))


def block_pairs(marked: DataFrame, owner: str) -> DataFrame:
    """Deal rows into blocks and give each pair of blocks to compare a ``group``;
    ``block`` is null where rows of one block meet each other.

    The core's blocks come first.  They meet the others, not each other.
    """
    def filled(rows: str) -> Column:
        return F.ceil(F.coalesce(F.sum(F.expr(f"CASE WHEN {rows} THEN weight END")), F.lit(0))).cast("int")

    counts = marked.groupBy(owner).agg(filled("core").alias("inner"), filled("NOT core").alias("outer"))
    core, inner, outer = F.col("core"), F.col("inner"), F.col("outer")
    place = F.xxhash64("set_key", F.lit(5))
    own = F.when(core, F.pmod(place, F.greatest(inner, F.lit(1)))).otherwise(
        inner + F.pmod(place, F.greatest(outer, F.lit(1)))).cast("int")
    others = F.sequence(F.when(core, inner).otherwise(0), inner + outer - 1)
    return (marked.drop("blocks", "size").join(counts, owner).filter(outer > 0)
            .withColumn("own", own).withColumn("other", F.explode(others))
            .withColumn("group", F.xxhash64(owner, F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("block", F.when(F.col("own") != F.col("other"), F.col("own")))
            .drop("own", "other", "inner", "outer"))
