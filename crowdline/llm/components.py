"""Connected components of a link table, as alternating star joins.

Each round links every node's larger neighbours to its smallest one, then every
node's smaller neighbours to the smallest.  Rounds grow with the logarithm of the
component size, and a node with very many links is only ever aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """Label linked nodes: ``node`` and ``root``, the smallest node of its
    component.  ``links`` holds two long columns; roots have no row."""
    left, right = links.columns
    stars = (links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
             .filter("node <> root").distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return stars
        before = state
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
        large = (both.filter("other > node").join(lowest, "node")
                 .select(F.col("other").alias("node"), F.col("low").alias("root")))
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .union(lowest.select("node", "low")))
        stars = small.filter("node <> root").distinct().checkpoint()
