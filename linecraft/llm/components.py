"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.session import ensure_checkpoint_dir


def _nearest(links: DataFrame) -> DataFrame:
    """Every link with the smallest neighbour ``low`` of its left end. The minimum is taken before any row moves."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low, "a")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two columns of longs); root is the smallest node it reaches.

    Alternates two steps until nothing changes: link every larger neighbour of a node to the smallest node around it,
    then every smaller neighbour likewise. Links turn into stars around each component's smallest node in a number of
    rounds that grows with the logarithm of the longest chain. A node with very many links is only ever joined to one
    row (its minimum), so it can be split between tasks. Self-links and nulls are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    first, second = links.columns
    stars = (links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
             .where("a > b").distinct().checkpoint())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_nearest(both).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        near = _nearest(larger)
        stars = (near.select("a", F.col("low").alias("b"))
                 .unionByName(near.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                 .distinct().checkpoint())
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
