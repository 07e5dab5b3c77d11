"""Connected components of a graph given as edges, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.workspace import cut_lineage, in_few_tasks


def follow_parents(parents: DataFrame) -> DataFrame:
    """``node`` and ``component``, the root above each node, of a forest given as each node's parent (``component``).
    Every step doubles the distance looked ahead."""
    found = cut_lineage(in_few_tasks(parents))
    while True:
        above = found.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = cut_lineage(in_few_tasks(found.join(above, "component", "left")))
        if moved.where("next IS NOT NULL").isEmpty():
            return found
        found = moved.select("node", F.coalesce("next", "component").alias("component"))


def merge_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after joining the components that ``links`` (a, b) connect."""
    joined = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("to"))
    if joined.isEmpty():
        return groups
    return cut_lineage(in_few_tasks(groups.join(joined, "component", "left")
                                    .select("node", F.coalesce("to", "component").alias("component"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (long columns ``a``, ``b``).

    In each step a node moves to the neighbour that comes first in a random order,
    if that comes before itself, and edges move along.  The order changes with the
    step, so long paths shrink by a constant share each time.  Steps are written to
    the shared checkpoint folder; hot nodes only ever meet a table with one row for
    each node, which adaptive execution can split.
    """
    def rank(column: str):
        return F.struct(F.xxhash64(F.col(column), F.lit(step)), F.col(column).alias("node"))

    step, moves = 0, []
    edges = cut_lineage(in_few_tasks(edges.where("a != b").select("a", "b").distinct()))
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    while not edges.isEmpty():
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = (both.groupBy("a").agg(F.min(rank("b")).alias("least"))
                 .where(F.col("least") < rank("a")).select(F.col("a").alias("node"), F.col("least.node").alias("to")))
        moves.append(cut_lineage(in_few_tasks(moved)))
        for side in "ab":
            own = moves[-1].withColumnRenamed("node", side)
            edges = edges.join(own, side, "left").withColumn(side, F.coalesce("to", side)).drop("to")
        edges = cut_lineage(in_few_tasks(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                                         .distinct()))
        step += 1
    found = nodes.withColumn("component", F.col("node"))
    for move in moves:
        found = (found.join(move.withColumnRenamed("node", "component"), "component", "left")
                 .select("node", F.coalesce("to", "component").alias("component")))
    return cut_lineage(in_few_tasks(found))
