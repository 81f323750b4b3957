"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm.common import kept


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected to (``component``), for every node of the
    links ``a``, ``b``.

    Each round first points every larger neighbour at a node's smallest neighbour and then
    does the same for the smaller ones, until all links point at the roots. Long chains
    shrink by half or more per round, and a hub's neighbours are only ever reduced to their minimum."""
    edges = kept(links.where("a <> b").select(F.greatest("a", "b").alias("from"), F.least("a", "b").alias("to")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("to", "from"))
        lowest = both.groupBy("from").agg(F.min("to").alias("low")).withColumn("low", F.least("low", "from"))
        larger = (both.join(lowest, "from").where(F.col("to") > F.col("from"))
                  .select(F.col("to").alias("from"), F.col("low").alias("to")).distinct())
        lowest = larger.groupBy("from").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "from").select(
            F.when(F.col("to") == F.col("low"), F.col("from")).otherwise(F.col("to")).alias("from"), F.col("low").alias("to"))
        edges = kept(smaller.where(F.col("from") != F.col("to")).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("from", "to").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select(F.col("from").alias("node"), F.col("to").alias("component")).union(roots)
