"""Population stability (PSI) for many columns in one pass.

Both sides are unpivoted to ``(column, value)``; the reference side's exact
10%..90% quantiles per column (``quantiles.grouped_quantiles``, no column held in
one task) give the bin edges (a table of one small array per
column); every value is binned as ``[lo, hi)`` with open ends by counting the
edges at or below it; counts per (column, side, bin) are joined to the full bin
list so empty bins take part with the 1e-10 smoothing.

PSI = sum over bins of (cur - ref) * ln(cur / ref), with share = (count + 1e-10) / (n + 1e-10);
0 when either side has no values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import FRACTIONAL
from .quantiles import grouped_quantiles

PSI_LEVELS = [k * 10 / 100 for k in range(1, 10)]
SMOOTH = 1e-10


def severity(psi: Column) -> Column:
    return F.when(psi < 0.10, "low").when(psi < 0.25, "medium").otherwise("high")


def _long(df: DataFrame, cols: list[str], side: str) -> DataFrame:
    kinds = {f.name: f.dataType for f in df.schema.fields}

    def val(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.when(F.isnan(x), F.lit(None)).otherwise(x) if isinstance(kinds[c], FRACTIONAL) else x

    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), val(c).alias("value")) for c in cols])).alias("kv")
    ).select("kv.column", F.lit(side).alias("side"), "kv.value").where(F.col("value").isNotNull())


def psi_by_column(reference: DataFrame, current: DataFrame, cols: list[str],
                  levels: list[float] = PSI_LEVELS) -> DataFrame:
    """(column, psi) for every column in ``cols`` (numeric in both frames)."""
    ref, cur = _long(reference, cols, "ref"), _long(current, cols, "cur")
    edges = grouped_quantiles(ref, "column", "value", levels).groupBy("column").agg(
        F.array_sort(F.array_distinct(F.collect_list("q"))).alias("edges"))
    both = ref.unionByName(cur).join(edges, "column")  # edges: one row per column
    binned = both.select("column", "side",
                         F.size(F.filter("edges", lambda e: e <= F.col("value"))).alias("bin"))
    counts = binned.groupBy("column", "side", "bin").count()
    totals = counts.groupBy("column", "side").agg(F.sum("count").alias("n"))
    bins = edges.select("column", F.explode(F.sequence(F.lit(0), F.size("edges"))).alias("bin"))
    sides = bins.select("column", "bin", F.explode(F.array(F.lit("ref"), F.lit("cur"))).alias("side"))
    full = (sides.join(totals, ["column", "side"], "left")
            .join(counts, ["column", "side", "bin"], "left")
            .select("column", "side", "bin", F.coalesce("n", F.lit(0)).alias("n"),
                    F.coalesce("count", F.lit(0)).alias("count")))
    share = (F.col("count") + SMOOTH) / (F.col("n") + SMOOTH)
    wide = full.withColumn("share", share).groupBy("column", "bin").agg(
        F.max(F.when(F.col("side") == "ref", F.col("share"))).alias("r"),
        F.max(F.when(F.col("side") == "cur", F.col("share"))).alias("c"),
        F.max(F.when(F.col("side") == "ref", F.col("n"))).alias("nr"),
        F.max(F.when(F.col("side") == "cur", F.col("n"))).alias("nc"))
    psi = wide.groupBy("column").agg(
        F.sum((F.col("c") - F.col("r")) * F.log(F.col("c") / F.col("r"))).alias("psi"),
        F.min(F.least("nr", "nc")).alias("_n"))
    psi = psi.select("column", F.when(F.col("_n") > 0, F.col("psi")).otherwise(0.0).alias("psi"))
    # Columns with no reference values have no edges row; they score 0.
    names = reference.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(psi, "column", "left").select("column", F.coalesce("psi", F.lit(0.0)).alias("psi"))
