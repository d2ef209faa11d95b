"""Exact quantiles per group without holding a group's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a wide continuous column at scale would sit in one task.
Here values are first counted per (group, value) with map-side combining; the
distinct values get running counts chunk by chunk (``prefix.running_sums``);
and each target rank is matched to the value whose running-count interval holds
it. The targets table has groups x levels x 2 rows and is broadcast.

Quantiles use linear interpolation between the values at ranks
``floor(q (n - 1))`` and ``ceil(q (n - 1))`` (0-based), as ``quantile_cont`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .prefix import running_sums, value_chunks


# Largest number of distinct values a group may have for the one-aggregate path: its buffer
# then holds at most this many (value, count) pairs.
MAX_BUFFERED_DISTINCT = 1_000_000


def grouped_quantiles(df: DataFrame, by: str, value: str, levels: list[float],
                      max_buffered: int = MAX_BUFFERED_DISTINCT) -> DataFrame:
    """(by, level, q) for each group with at least one non-null value; ``level`` indexes ``levels``.

    Groups whose distinct-value count is at most ``max_buffered`` use Spark's
    ``percentile`` over their (value, count) pairs in one aggregate; larger groups
    use the distributed rank matching.
    """
    counts = cut_lineage(df.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("_k")))
    distinct = counts.groupBy(by).agg(F.count(F.lit(1)).alias("_d"))
    small = distinct.where(F.col("_d") <= max_buffered).select(by)
    large = distinct.where(F.col("_d") > max_buffered).select(by)
    fast = counts.join(small, by).groupBy(by).agg(
        F.percentile(value, [float(q) for q in levels], F.col("_k")).alias("_qs")).select(
        by, F.posexplode("_qs").alias("level", "q"))
    if large.isEmpty():
        return fast.select(by, F.col("level").cast("int").alias("level"), F.col("q").cast("double").alias("q"))
    slow = _ranked_quantiles(counts.join(large, by), by, value, levels)
    return fast.select(by, F.col("level").cast("int").alias("level"), F.col("q").cast("double").alias("q")) \
        .unionByName(slow)


def _ranked_quantiles(counts: DataFrame, by: str, value: str, levels: list[float]) -> DataFrame:
    """Quantiles from (by, value, _k) counts by matching target ranks to running counts."""
    cum = running_sums(value_chunks(counts, value), [by], "_chunk", [value], ["_k"])
    sizes = counts.groupBy(by).agg(F.sum("_k").alias("_n"))
    per_level = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), F.lit(float(q)).alias("q"))
                                    for i, q in enumerate(levels)]))
    targets = sizes.select(by, "_n", per_level.alias("_l")).select(
        by, "_l.level", (F.col("_l.q") * (F.col("_n") - 1)).alias("_pos"))
    ends = targets.select(by, "level", "_pos", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.floor("_pos").cast("long").alias("p")),
        F.struct(F.lit(1).alias("side"), F.ceil("_pos").cast("long").alias("p")))).alias("_e")).select(
        by, "level", "_pos", "_e.side", "_e.p")
    # At most groups x levels x 2 rows, so broadcasting it is safe at any data size.
    hit = cum.join(F.broadcast(ends), by).where(
        (F.col("cum__k") - F.col("_k") <= F.col("p")) & (F.col("p") < F.col("cum__k")))
    picked = hit.groupBy(by, "level", "_pos").agg(
        F.max(F.when(F.col("side") == 0, F.col(value))).alias("_lo"),
        F.max(F.when(F.col("side") == 1, F.col(value))).alias("_hi"))
    frac = F.col("_pos") - F.floor("_pos")
    q = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac)
    return picked.select(by, "level", q.cast("double").alias("q"))
