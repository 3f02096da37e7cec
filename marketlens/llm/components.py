"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise
    only the smaller neighbours (edges run from larger to smaller node) and the
    node itself are moved. The smallest neighbour comes from an aggregate, so
    a node with very many links is combined before the shuffle, and the join
    back is one whose skewed keys adaptive execution can split.
    """
    links = edges
    if both_ways:
        links = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = links.join(least, "u")
    if both_ways:
        moved = joined.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(
            least.select("u", F.col("m").alias("v")))
    return moved.filter("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns ``u`` and ``v``) but the roots.

    ``root`` is the smallest node that can be reached. Nodes are numbers;
    loops and repeated edges do no harm, edges with a null end are ignored. Each
    round is written to the shared folder; the number of rounds grows with the
    logarithm of the longest chain.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = written(edges.filter("u > v").distinct(), "links")
    state = None
    while True:
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if tuple(sums) == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = tuple(sums)
        if not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        edges = written(_to_smallest(_to_smallest(edges, True), False), "links")
