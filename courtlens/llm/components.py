"""Connected components of a table of links, without gathering them anywhere.

Every node hooks onto its smallest neighbour, pointer jumping finds the root of
each resulting tree, and the links are contracted to the roots; this repeats
until no link is left. Each step is a join or an aggregate over links, and its
result is written to the shared folder so that lost executors redo little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.plans.store import cut_lineage


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` (always smaller than or equal to ``id``) to the end, doubling each time."""
    while True:
        up = parents.select(F.col("id").alias("_up"), F.col("parent").alias("_next"))
        jumped = cut_lineage(
            parents.join(up, parents["parent"] == up["_up"], "left").select(
                "id",
                F.coalesce("_next", "parent").alias("parent"),
                (F.coalesce("_next", "parent") != F.col("parent")).alias("moved"),
            )
        )
        if jumped.where("moved").isEmpty():
            return jumped.select("id", "parent")
        parents = jumped.select("id", "parent")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of ``links(a, b)``; component is the smallest id in reach.

    Links with a null end and links from a node to itself join nothing and are
    left out; no links give no rows.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    found = None
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("parent"))
        roots = _roots(hooks.select("id", F.least("id", "parent").alias("parent")))
        to_a = roots.select(F.col("id").alias("a"), F.col("parent").alias("ra"))
        to_b = roots.select(F.col("id").alias("b"), F.col("parent").alias("rb"))
        edges = cut_lineage(
            edges.join(to_a, "a")
            .join(to_b, "b")
            .where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct()
        )
        if found is None:
            found = roots
        else:
            later = roots.select(F.col("id").alias("_root"), F.col("parent").alias("_to"))
            found = found.join(later, found["parent"] == later["_root"], "left").select(
                "id", F.coalesce("_to", "parent").alias("parent")
            )
    if found is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.select("id", F.col("parent").alias("component"))
