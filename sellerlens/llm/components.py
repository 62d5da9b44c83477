"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.storage import stored


def _rooted(parents: DataFrame) -> DataFrame:
    """Replace each parent by its own parent until all point at a root."""
    while True:
        above = parents.select(F.col("id").alias("parent"), F.col("parent").alias("above"))
        jumped = stored(parents.join(above, "parent", "left").select(
            "id", F.coalesce("above", "parent").alias("parent"), (F.col("above") < F.col("parent")).alias("moved")))
        parents = jumped.select("id", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every id in ``edges`` (columns ``a`` and ``b``).

    Every vertex points at its smallest neighbour, the pointers are followed to
    their ends, and the graph is contracted to those ends. Each contraction at
    least halves the vertices that still have edges, and no step holds one
    vertex's neighbours together.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct())
    found = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = _rooted(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                          .select("id", F.least("id", "near").alias("parent")))
        step = parents.select(F.col("id").alias("component"), F.col("parent").alias("root"))
        found = stored(found.join(step, "component", "left").select("id", F.coalesce("root", "component").alias("component")))
        left, right = (parents.select(F.col("id").alias(c), F.col("parent").alias(f"root_{c}")) for c in "ab")
        edges = stored(edges.join(left, "a").join(right, "b")
                       .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).where("a <> b").distinct())
    return found
