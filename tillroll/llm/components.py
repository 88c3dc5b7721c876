"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps each node of ``edges`` (a, b) to the smallest node it is connected with.

    Returns (node, component). Every round points each node at its smallest neighbour, if that is
    smaller, and contracts the edges accordingly, until none is left. The smallest node of a
    component never moves, so it is the one that remains. Nothing but the number of remaining edges
    reaches the driver, and a node with very many neighbours is reduced on the map side.
    """
    pointers = []
    rest = materialise(edges.select("a", "b").where("a <> b").distinct(), "edges")
    while pointers == [] or not rest.isEmpty():
        both = rest.union(rest.select("b", "a"))
        parent = materialise(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
            .select("node", F.least("node", "up").alias("up")), "parents")
        pointers.append(parent)
        left = parent.select(F.col("node").alias("a"), F.col("up").alias("pa"))
        right = parent.select(F.col("node").alias("b"), F.col("up").alias("pb"))
        rest = materialise(
            rest.join(left, "a").join(right, "b").where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
            "edges")
    labels = pointers[0].withColumnRenamed("up", "component")
    for parent in pointers[1:]:
        step = parent.select(F.col("node").alias("component"), "up")
        labels = (labels.join(step, "component", "left")
                  .select("node", F.coalesce("up", "component").alias("component")))
    return labels
