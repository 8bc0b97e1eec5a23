"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylake.llm.tables import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """For each ``u`` the smallest of itself and its neighbours."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a vertex to the vertex's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where("v > u").join(_smallest_neighbour(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every vertex and its smaller neighbours to the smallest of them."""
    lowest = _smallest_neighbour(edges)
    moved = edges.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest.select("u", F.col("m").alias("v"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every vertex that has an edge.

    ``edges`` has two columns of one orderable type.  Returns ``vertex`` and ``root``, the smallest
    vertex of its component; a root itself has no row.  Alternates large-star and small-star steps
    until nothing changes, which takes a number of passes that grows with the logarithm of the
    longest chain.  Each pass is written to shared storage.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38, 0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("vertex"), F.col("v").alias("root"))
        before = state
