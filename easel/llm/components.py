"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.llm.tables import discard, saved


def connected(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b); component is the smallest id it reaches.

    Each turn links all neighbours of an id to the smallest one among them,
    first the larger neighbours, then the smaller ones, until nothing changes.
    That takes about as many turns as the logarithm of the longest chain, and no
    task holds more than single links: minima are aggregated before the shuffle.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # An id's links to itself end here; those to its least neighbour were among the others.
        large = saved(large.where("a != b").distinct(), "large")
        discard(edges, least)
        least = saved(large.groupBy("a").agg(F.min("b").alias("least")), "least")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        edges = saved(small.where("a != b").distinct(), "links")
        discard(large, least)
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
