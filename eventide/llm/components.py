"""Connected components of a graph stored as an edge table, for graphs that fit no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stored


def _to_smallest(pairs: DataFrame, upper: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the smallest node around it.

    ``upper`` moves only neighbours larger than ``a``; otherwise every
    neighbour (all smaller than ``a``) and ``a`` itself move.
    """
    least = pairs.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_m"))
    least = least.withColumn("_m", F.least("_a", "_m"))
    around = pairs.join(least, F.col("a") == F.col("_a"))
    if upper:
        moved = around.where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    else:
        moved = (around.select(F.col("b").alias("a"), F.col("_m").alias("b"))
                 .unionByName(least.select(F.col("_a").alias("a"), F.col("_m").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a`` and ``b``) to the smallest node it can reach.

    Returns ``node`` and ``root``; roots map to themselves. Loops are ignored,
    and so are edges with a null end. Alternates two contractions (neighbours
    above a node, then below it, move to the smallest one around) until every
    node points at its root; the number of rounds grows with the logarithm of
    the longest path. Each round is written to the shared folder.
    """
    down = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down = stored(down, "component-links")
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_to_smallest(both, upper=True), "component-links")
        new = stored(_to_smallest(large, upper=False), "component-links")
        # done when each node has one link and no root is linked further
        state = new.agg(F.count("a").alias("links"), F.count_distinct("a").alias("nodes")).first()
        chained = new.join(new.select(F.col("a").alias("b")).distinct(), "b", "left_semi").limit(1).count()
        down = new
        if state["links"] == state["nodes"] and not chained:
            break
    roots = down.select(F.col("b").alias("node")).distinct()
    return (down.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(roots.select("node", F.col("node").alias("root"))))
