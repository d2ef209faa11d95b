"""Running totals in a given order, computed chunk by chunk.

A running sum over a whole group would put the group into one task. Here every
row carries a chunk number that is non-decreasing in the order; the chunk
totals (a small table: groups x chunks) get their own running sum, and each
row adds its chunk's offset to a running sum inside its chunk. A hot group
spread over many chunks is then processed by many tasks.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_chunks(df: DataFrame, col: str, chunks: int | None = None, out: str = "_chunk",
                 descending: bool = False) -> DataFrame:
    """Adds ``out``: a chunk number that is monotone in ``col`` (nulls in chunk 0).

    Edges are approximate quantiles fetched once (a bounded list), so chunks hold
    similar row counts; the lookup is a JVM binary search.
    """
    if chunks is None:
        chunks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if chunks <= 1:
        return df.withColumn(out, F.lit(0))
    levels = [i / chunks for i in range(1, chunks)]
    edges = sorted(set(df.agg(F.percentile_approx(F.col(col), levels, 10_000)).first()[0] or []))
    if not edges:
        return df.withColumn(out, F.lit(0))
    splits = [-float("inf")] + [float(e) for e in edges] + [float("inf")]
    b = Bucketizer(splits=splits, inputCol="_v", outputCol="_b", handleInvalid="keep")
    res = b.transform(df.withColumn("_v", F.col(col).cast("double")))
    idx = F.coalesce(F.col("_b"), F.lit(0.0)).cast("int")
    if descending:
        idx = F.lit(len(edges)) - idx
    return res.withColumn(out, idx).drop("_v", "_b")


def running_sums(df: DataFrame, by: list[str], chunk: str, order: list[Column | str],
                 cols: list[str], prefix: str = "cum_", inclusive: bool = True) -> DataFrame:
    """Adds ``{prefix}{c}`` = sum of ``c`` over rows of the same ``by`` group up to this row.

    ``order`` must sort rows within a chunk consistently with the global order;
    ``chunk`` must be non-decreasing along it. ``by`` columns must be non-null.
    """
    totals = df.groupBy(*by, chunk).agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.partitionBy(*by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, chunk, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols])
    upper = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*by, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    out = df.join(offsets, [*by, chunk], "inner")
    return out.select(
        *df.columns,
        *[(F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"_o_{c}")).alias(f"{prefix}{c}") for c in cols],
    )
