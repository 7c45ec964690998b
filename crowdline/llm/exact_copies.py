"""Exact duplicates by progressive refinement.

Texts are equal when they are identical after lower-casing A to Z; a null text
counts as empty.  A first pass groups documents by length and a hash of the
first characters and moves only those two numbers.  A second pass reads whole
texts, hashes those whose group has more than one member, and groups by the
full hash.  No text is ever shuffled to find the groups.

Of equal texts the row with the largest id stays (a null id is the smallest);
of rows that repeat both id and text, one stays.  An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crowdline.llm.texts import lower_ascii, one_row_each, read_documents

PREFIX_CHARS = 128

# Groups that may be sent to every task, at 16 bytes each.  With more, all
# texts are hashed where they are read, and only the hashes are shuffled.
BROADCAST_GROUPS = 500_000

COPIES_SQL = """
WITH d AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of two or more equal texts: ``text_sha256``, ``keep_id``
    and ``group_size``."""
    text = lower_ascii(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text", F.octet_length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix"))
    alike = (rows.groupBy("length", "prefix").agg(F.count("*").alias("n"))
             .filter("n > 1").select("length", "prefix").checkpoint())
    digest = F.sha2("text", 256).alias("text_sha256")
    if alike.count() <= BROADCAST_GROUPS:
        hashed = rows.join(F.broadcast(alike), ["length", "prefix"], "left_semi").select("id", digest)
    else:
        hashed = (rows.select("id", "length", "prefix", digest)
                  .join(alike, ["length", "prefix"], "left_semi").select("id", "text_sha256"))
    return (hashed.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
            .filter("group_size > 1").checkpoint())


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the lower-cased text)."""
    hashed = docs.select(F.col(id_col).alias("id"),
                         F.sha2(lower_ascii(F.col(text_col)), 256).alias("text_sha256"))
    copy = F.row_number().over(Window.partitionBy("text_sha256", "id").orderBy("id"))
    joined = (hashed.withColumn("copy", copy)
              .join(copy_groups(docs, id_col, text_col), "text_sha256", "left"))
    alone = F.col("group_size").isNull()
    return joined.select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1))).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their copies, all columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.sha2(lower_ascii(F.col(text_col)), 256).alias("text_sha256"))
    kept = rows.join(copy_groups(docs, id_col, text_col), "text_sha256", "left").filter(
        F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id")))
    return one_row_each(kept, ["id", "text_sha256"]).select("row.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return mark_copies(read_documents(spark, root))
