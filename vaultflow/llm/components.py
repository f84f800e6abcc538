"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for the nodes other than roots.

    ``links`` has two long columns, ``a`` and ``b``.  Each step hangs the larger neighbours of every node, then
    the smaller ones, on its smallest neighbour, until all components are stars.  The number of steps grows
    with the logarithm of the longest path.  Neighbours are only ever reduced to their minimum, so a node with
    very many of them needs no task of its own.
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        larger = stored(larger.distinct(), "links")
        least = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(least, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = stored(smaller.union(least).distinct(), "links")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
