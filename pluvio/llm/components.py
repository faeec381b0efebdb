"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import checkpoint


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node among them and the node itself.

    ``larger`` rewires the neighbours above the node, otherwise those below it.
    Both ends of the rewiring come from a minimum per node (combined before the
    shuffle) joined back, so a node with very many links is never one group.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    if larger:
        out = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
    return out.where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node of ``links`` (columns u, v; any order, repeats allowed).

    component_id is the smallest node reachable. Nodes without links do not
    appear. The contractions converge in a few rounds (logarithmic in the
    number of links); each round is a reliable checkpoint.
    """
    edges = checkpoint(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        edges = checkpoint(_stars(_stars(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component_id", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(roots)
