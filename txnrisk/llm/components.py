"""Connected components of links between ids, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import saved


def _to_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Links each neighbour ``v`` of ``u`` to the smallest id next to ``u``, ``u`` included."""
    least = saved(pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "least")
    near = pairs.filter("v > u") if larger_only else pairs
    moved = near.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger_only:
        moved = moved.union(least.select("u", F.col("m").alias("v")))
    return moved.filter("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (its first two columns, in either order).

    The component is its smallest id. Alternating star steps hang neighbours below ever smaller
    ids until each component is one star; the count of links never grows. Every step is a join
    and an aggregate over all links, whatever the components' sizes. Links that hold a null are
    ignored; an id linked only with itself is not returned.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = None
    while (now := links.agg(mark).first()[0]) != before:
        before = now
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = saved(_to_smallest(both, larger_only=True), "large-star")
        links = saved(_to_smallest(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")),
                                   larger_only=False), "small-star")
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
