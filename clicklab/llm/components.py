"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link, with the smallest node as the component.

    ``links`` has two columns ``a`` and ``b`` of one type; nulls and links of
    a node with itself are left out. Each pass links every node's larger
    neighbours to the smallest node it knows, then does the same for the
    smaller ones, until each component is a star around its smallest node;
    passes grow with the logarithm of the longest path. Minima are taken
    before the shuffle, and a node with very many links is split by skew
    joins. The links are checkpointed after each pass.
    """
    checkpoint_root(links.sparkSession)
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = (
            larger.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
            .select("x.*")
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
