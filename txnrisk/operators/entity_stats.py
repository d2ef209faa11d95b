"""Train-only per-entity amount statistics and the deviations built on them.

Statistics are fitted on train rows and joined to every row, so changing
non-train rows can never change a statistic. One statistics table per entity is
shared by the plain statistics and the deviation ratios (one aggregate, not two).
Medians use Spark's exact ``median``, whose state per group is bounded by the
group's distinct amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-6


def fit_entity_stats(train: DataFrame, entity: str, measure: str) -> DataFrame:
    """(entity, mean, std, median, count, max, min) over non-null measures of non-null entities."""
    return train.where(F.col(entity).isNotNull()).groupBy(entity).agg(
        F.avg(measure).alias("mean"), F.stddev_samp(measure).alias("std"),
        F.median(measure).alias("median"), F.count(measure).alias("count"),
        F.max(measure).alias("max"), F.min(measure).alias("min"))


def attach_entity_stats(df: DataFrame, train: DataFrame, entity: str, measure: str,
                        name: str = "{entity}_amt_{stat}", fill_spread: bool = True) -> DataFrame:
    """Adds ``name`` for mean, std, median, count, max and min of the row's own entity value.

    Unseen or null entities get null statistics; std and count become 0 when
    ``fill_spread`` (a one-value std is null and becomes 0 too).
    """
    st = fit_entity_stats(train, entity, measure)
    cols = {s: name.format(entity=entity, stat=s) for s in ("mean", "std", "median", "count", "max", "min")}
    st = st.select(F.col(entity).alias("_e"), *[F.col(s).alias(c) for s, c in cols.items()])
    out = df.join(st, df[entity] == st["_e"], "left").drop("_e")
    if fill_spread:
        out = out.withColumn(cols["std"], F.coalesce(cols["std"], F.lit(0.0))).withColumn(
            cols["count"], F.coalesce(cols["count"], F.lit(0)).cast("long"))
    return out


def _finite_or(c: Column, fill: float) -> Column:
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(fill)).otherwise(c)


def deviation_columns(x: Column, mean: Column, std: Column, median: Column) -> tuple[Column, Column, Column]:
    """x/(mean+e), (x-mean)/(std+e), x/(median+e); null or infinite become 1, 0 and 1."""
    ratio_mean = _finite_or(F.try_divide(x, mean + EPS), 1.0)
    z = _finite_or(F.try_divide(x - mean, std + EPS), 0.0)
    ratio_median = _finite_or(F.try_divide(x, median + EPS), 1.0)
    return ratio_mean, z, ratio_median
