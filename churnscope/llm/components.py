"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); nodes of a component share a root, one of them.

    Each round joins every node to that neighbour, or itself, whose hash is smallest, and contracts
    the graph. Hashes have no order along a chain, so the graph shrinks by a constant factor a round
    whatever its shape. No task needs a node's links together.
    """
    roots = None
    edges = saved(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b").distinct())
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    while True:
        both = edges.union(edges.select("b", "a"))
        ranked = F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("node"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("node"))
        step = saved(both.groupBy("a").agg(F.min(ranked).alias("m")).select("a", F.least(own, "m")["node"].alias("to")))
        if roots is None:
            roots = step.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            roots = roots.join(step, F.col("root") == F.col("a"), "left").select("node", F.coalesce("to", "root").alias("root"))
        left, right = step.toDF("a", "to_a"), step.toDF("b", "to_b")
        edges = saved(
            edges.join(left, "a")
            .join(right, "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            return saved(roots)
        roots = saved(roots)
