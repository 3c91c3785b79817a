"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import reliable_checkpoint


def components(links: DataFrame) -> DataFrame:
    """Columns node and component (the least node that it is linked with) for the nodes of ``links``.

    links: columns a and b (long).  In turn, every node hands its larger and then its smaller
    neighbours to the least of them, until each component is a star.
    """
    edges = _saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = None
    while state != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = _saved(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = _saved(edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _saved(edges: DataFrame) -> DataFrame:
    return reliable_checkpoint(edges.distinct())
