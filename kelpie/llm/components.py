"""Connected components of a graph of any size by union-find on tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.session import materialize


def follow_parents(parents: DataFrame) -> DataFrame:
    """Follows parents (node, parent) up to the roots, halving paths.  Nodes
    that have reached their root only show others the way."""
    moving = parents.select("node", "parent", F.lit(False).alias("done"))
    known, settled = moving, None
    while settled is None or not moving.isEmpty():
        above = known.select(F.col("node").alias("parent"), F.col("parent").alias("above"), F.col("done").alias("last"))
        step = materialize(moving.join(above, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), F.coalesce("last", F.lit(True)).alias("done")), "parents")
        moving, arrived = step.where("not done"), step.where("done")
        settled = arrived if settled is None else settled.unionByName(arrived)
        known = settled.unionByName(moving)
    return settled.drop("done")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected links (a, b) but the
    components' smallest ones, which name them.

    In each round all nodes with a smaller neighbour are hooked to their
    smallest one, paths are flattened, and the links between the roots that
    are left go on.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges, found = materialize(ordered(links), "links"), None
    while found is None or not edges.isEmpty():
        roots = follow_parents(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")))
        of_a = roots.select(F.col("node").alias("a"), F.col("parent").alias("root_a"))
        of_b = roots.select(F.col("node").alias("b"), F.col("parent").alias("root_b"))
        edges = materialize(ordered(edges.join(of_a, "a", "left").join(of_b, "b", "left").select(
            F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))), "links")
        found = roots if found is None else materialize(found.unionByName(roots), "found")
    return follow_parents(found).withColumnRenamed("parent", "component")
