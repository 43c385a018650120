"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``edges``.

    ``edges`` has ``a`` and ``b``, both long.  Two steps alternate until nothing changes: every
    node's larger neighbours, then its smaller ones, are hung below its smallest neighbour.  Each
    round is checkpointed, so a lost executor doesn't repeat the earlier ones.
    """
    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    smallest = F.least("a", F.min("b").over(Window.partitionBy("a")))
    current = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    before = None
    while (now := state(current)) != before:
        before = now
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = both.withColumn("least", smallest).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = hung.distinct().withColumn("least", smallest)
        current = (down.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .union(down.select("a", F.col("least").alias("b"))).distinct().checkpoint())
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
