"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.frames import shared_folder, stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `root` for every node of `links` (a, b) but the roots; a root is its component's smallest.

    Each step points nodes at the smallest neighbour they know. The table never grows, a node with
    very many links is only ever one side of a join, and each round is stored in shared storage.
    """
    folder = shared_folder(links.sparkSession)
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges = stored(edges, folder, "round-0")
    state, rounds = None, 0
    while True:
        total = edges.select(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if total == state or not total[0]:
            return edges
        state, rounds = total, rounds + 1
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.join(nearest, "node").filter("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        nearest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(nearest, "node").filter("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = small.unionByName(nearest.withColumnRenamed("low", "root")).distinct()
        edges = stored(edges, folder, f"round-{rounds}")
