"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.common import materialise


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them.

    ``large``: neighbours above the node; otherwise the node and those below."""
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.union(flipped) if large else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = around.join(least, "a")
    if large:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a long, b long) to (node long, root long), root the smallest node reachable.

    Alternates two kinds of star contraction until the edge table stays the
    same; every step is a grouped minimum, which Spark sums up before its
    shuffle, and a join, whose skewed keys adaptive execution splits.  No node
    gathers its neighbours in one place.  Nodes without edges do not appear;
    null ends and loops are left out."""
    now = materialise(edges.select("a", "b").where("a != b").distinct(), "edges")
    seen = None
    while True:
        now = materialise(_stars(_stars(now, large=True), large=False), "edges")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = mark
