"""Balanced shards by vector bin packing.

Documents with equal texts form a group.  Bytes, tokens and rows are three
loads that every shard should carry alike.  Groups are placed from the largest
to the smallest, each where the dot product of its loads with the shard's
residual capacity is highest.

The driver places units, never documents, and the number of units does not grow
with the data.  A group with more than 1/``FINE`` of a shard in some load is a
unit of its own, or several if it exceeds half a shard; there can be only
``3 * FINE`` such groups per shard.  All smaller groups are dealt by hash into a
fixed number of bundles, from coarse to very fine, and each bundle is a unit.

A document's size is the UTF-8 length of its text plus one.  Tokens are words
between white space.  A null text counts as empty.  Rows that repeat an id are
placed like any other rows.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crowdline.llm.texts import read_documents, written

FINE = 64
BUNDLES = 2048
LOADS = ("size", "tokens", "ones")
# Bytes decide when loads pull apart: shards promise near-equal sizes.
WEIGHTS = np.array([1.0, 0.1, 0.1])
SLOT_ROWS = 500_000


def pack(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit, given its loads as shares of a whole shard."""
    residual = np.ones((shards, loads.shape[1])) * loads.sum(axis=0) / shards
    placed = np.zeros(len(loads), int)
    for unit in np.argsort(-(loads * WEIGHTS).sum(axis=1), kind="stable"):
        placed[unit] = np.argmax(residual @ (loads[unit] * WEIGHTS))
        residual[placed[unit]] -= loads[unit]
    return placed


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, its place in the shard, without gaps from 0."""
    text = F.coalesce(text_col, F.lit(""))
    rows = written(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.size(F.split(text, r"\s+")).cast("long").alias("tokens"), F.lit(1).cast("long").alias("ones"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.octet_length(text)).alias("group")),
        "shard-rows")
    totals = rows.agg(*(F.sum(load).alias(load) for load in LOADS)).first()
    whole = {load: (totals[load] or 1) / shards for load in LOADS}

    share = F.greatest(*(F.sum(load) / whole[load] for load in LOADS))
    large = (rows.groupBy("group").agg(share.alias("share")).filter(F.col("share") > 1 / FINE)
             .select("group", F.when(F.col("share") > 0.5, F.ceil(F.col("share") * 8))
                     .otherwise(1).cast("int").alias("parts")).checkpoint())
    # Half of the small groups go to coarse bundles, a quarter to bundles half
    # that size, and so on, so the last units placed even out what is left.
    spread = F.pmod(F.xxhash64("group", F.lit(1)), F.lit(1 << 20)) / (1 << 20)
    tier = F.least(F.floor(-F.log2(1 - spread)), F.lit(7))
    bundle = tier * (BUNDLES // 8) + F.pmod(F.xxhash64("group", F.lit(2)), F.lit(BUNDLES // 8))
    units = (rows.join(F.broadcast(large), "group", "left")
             .withColumn("unit", F.when(F.col("parts").isNull(), F.struct(
                 F.lit(0).cast("long").alias("group"), bundle.cast("int").alias("part")))
                 .otherwise(F.struct("group", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part")))))
    loads = units.groupBy("unit").agg(*(F.sum(load).alias(load) for load in LOADS)).collect()
    placed = pack(np.array([[row[load] / whole[load] for load in LOADS] for row in loads])
                  .reshape(-1, len(LOADS)), shards)
    plan = docs.sparkSession.createDataFrame(
        [(tuple(row.unit), int(shard)) for row, shard in zip(loads, placed, strict=True)],
        "unit struct<group: long, part: int>, shard int")
    sharded = units.join(F.broadcast(plan), "unit").select("id", "size", "text_crc32", "shard")
    return with_slots(sharded, totals["ones"] or 0, shards).withColumnRenamed("id", id_col)


def with_slots(sharded: DataFrame, rows: int, shards: int) -> DataFrame:
    """Number the rows of each shard from 0, in blocks that fit one task."""
    blocks = rows // (SLOT_ROWS * shards) + 8
    blocked = sharded.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "text_crc32", "size"))
    return (blocked.withColumn("place", place).join(F.broadcast(starts), ["shard", "block"])
            .select("id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place") - 1).cast("long").alias("slot")))


def write_shards(docs: DataFrame, assigned: DataFrame, folder: str, id_col: str = "doc_id") -> None:
    """Write the documents into one subfolder per shard, for unique ids."""
    (docs.join(assigned.select(id_col, "shard", "slot"), id_col)
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of near-equal size over all documents."""
    return assign_shards(read_documents(spark, root), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
