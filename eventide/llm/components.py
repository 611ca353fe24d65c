"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; the root is the component's smallest node.

    ``links`` has two bigint columns, in any order and direction.  Each round
    hangs every node's larger neighbours, then its smaller ones, on the smallest
    node near it, which takes about log(diameter) rounds.  A node with very many
    links is aggregated in part before the shuffle, and its join can be split.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        near = large.join(smallest, "u")
        edges = stored(near.select("u", "m").union(near.select("v", "m")).toDF("u", "v").where("u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())
