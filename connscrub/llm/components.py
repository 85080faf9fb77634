"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscrub.session import materialise


def connected(links: DataFrame, path: str) -> DataFrame:
    """Map every node of `links` (a, b: longs) to the smallest node of its component: (node, root).

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest node it knows. Links only
    ever turn into others of the same component and the number of rounds grows
    with the logarithm of the longest chain. Each round is written under `path`.
    """
    held = materialise(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{path}/0")
    turn = 0
    while not settled(held):
        both = held.unionByName(held.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        turn += 1
        held = materialise(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct(), f"{path}/{turn}")
    return held.select(F.col("u").alias("node"), F.col("v").alias("root"))


def settled(held: DataFrame) -> bool:
    """Whether every node points to one other, which itself points nowhere: then that is its root."""
    ends = held.select(F.col("u").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("met")).unionByName(
        held.select(F.col("v").alias("node"), F.lit(0).alias("points"), F.lit(1).alias("met")))
    return ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("met").alias("met")) \
        .filter("points > 1 OR (points = 1 AND met = 1)").isEmpty()
