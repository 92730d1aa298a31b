"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.storage import stored


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with, as ``node`` and ``component``.

    ``edges`` has the long columns ``a`` and ``b``; only nodes of edges between
    two different ones appear. Each pass hangs every node's larger neighbours,
    then every node's smaller ones, below the smallest node it knows, until all
    components are stars. Passes meet a node's edges in joins, never in one task.
    """
    pairs = stored(_downward(edges.select("a", "b")), "edges")
    size = _fingerprint(pairs)
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(_downward(larger), "edges")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = stored(_downward(smaller.union(least)), "edges")
        before, size = size, _fingerprint(pairs)
        if size == before:
            break
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and a sum over them that tells two sets of edges apart."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
