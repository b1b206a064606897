"""Connected components of a graph given by its edges, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoupling.llm.scratch import written
from decoupling.workspace import growing


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Per node the smallest node among itself and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def _large_stars(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    return both.join(growing(_smallest_neighbours(both)), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_stars(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; `edges` run from larger to smaller."""
    joined = edges.join(growing(_smallest_neighbours(edges)), "a")
    own = joined.select("a", F.col("least").alias("b"))
    return own.union(joined.select(F.col("b").alias("a"), F.col("least").alias("b"))).where("a != b")


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b): root is the smallest node that it is connected to.

    Each round contracts the graph towards stars around the smallest nodes and
    writes the remaining edges, so the rounds needed grow with the logarithm of the
    longest path. Loops and repeated edges don't matter; no edges give no rows.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        edges = written(_small_stars(_large_stars(edges).distinct()).distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
