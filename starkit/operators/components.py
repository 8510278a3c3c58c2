"""Connected components of a graph of any size, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.session import run_folder


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them: those above it, or those below it and itself."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("next"))
    if not small:
        both = both.union(edges.select(F.col("b").alias("node"), F.col("a").alias("next")))
    least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
    linked = both.join(least, "node")
    if small:
        out = linked.select(F.col("next").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    else:
        out = linked.where("next > node").select(F.col("next").alias("a"), F.col("least").alias("b"))
    return out.where("a > b").distinct()


def _stored(edges: DataFrame) -> DataFrame:
    path = run_folder(edges.sparkSession, "links")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that is not the least of its component; edges has long columns a and b.

    Each round links neighbours to the least node known nearby, so that components become stars in
    a number of rounds that grows with the logarithm of their size.  A node's neighbours are only
    minimised and joined, never gathered in one row.  Loops, repeated edges and nulls have no effect.
    """
    edges = _stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        edges = _stored(_star(_star(edges, small=False), small=True))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
