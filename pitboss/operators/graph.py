"""Connected components of graphs held as DataFrames of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: ``node``, ``component``.

    ``links`` has two columns of node ids; direction, repeats and loops do not matter.

    The links are rewired until every component is a star around its smallest node.  One
    round links all larger neighbours of each node to its smallest neighbour, then all
    smaller ones.  The number of rounds grows with the logarithm of the number of nodes,
    also for long chains, and the number of links never grows.  Each round is written to
    the shared work folder, so lost executors cost at most one round.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns)
    # Each link once, from the larger node to the smaller.
    current = _written(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    known = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        current = _written(small.where("u <> v").distinct())
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == known:
            stars = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
        known = state


def _written(links: DataFrame) -> DataFrame:
    folder = fresh_dir(links.sparkSession, "links")
    links.write.mode("overwrite").parquet(folder)
    return links.sparkSession.read.parquet(folder)
