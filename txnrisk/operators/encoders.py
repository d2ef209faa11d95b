"""Categorical encoders fitted on train rows and applied to any frame.

Every fitted state is a small mapping DataFrame ``(column, value, ...)`` built
by one aggregate over the unpivoted string columns, so all columns fit in one
shuffle. The encoders store it, so that no join fits it again. Applying a mapping is a left join per column; the mappings grow with
the number of distinct values, not with rows, and AQE broadcasts them when
their measured size is under the broadcast threshold (no forced broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .order import chronological_positions

MISSING = "MISSING"


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value) rows for the given string columns; nulls kept."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.column", "kv.value")


def fit_value_counts(train: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, count, freq): train count of each non-null value and its share of
    the column's non-null train rows."""
    counts = _long(train, cols).where(F.col("value").isNotNull()).groupBy("column", "value").count()
    totals = counts.groupBy("column").agg(F.sum("count").alias("_total"))
    return counts.join(totals, "column").select(
        "column", "value", "count", (F.col("count") / F.col("_total")).alias("freq"))


def apply_mapping(df: DataFrame, mapping: DataFrame, cols: list[str], value_col: str, suffix: str,
                  unknown, drop_source: bool = False) -> DataFrame:
    """Adds ``{col}{suffix}`` from ``mapping``'s ``value_col``; null or unseen values get ``unknown``."""
    out = df
    for c in cols:
        m = mapping.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"),
                                                       F.col(value_col).alias(f"_m_{c}"))
        out = out.join(m, out[c] == m[f"_v_{c}"], "left")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_m_{c}"), F.lit(unknown)).cast(
            m.schema[f"_m_{c}"].dataType)).drop(f"_v_{c}", f"_m_{c}")
        if drop_source and suffix:
            out = out.drop(c)
    return out


def frequency_encode(train: DataFrame, df: DataFrame, cols: list[str], unknown: float = 0.0) -> DataFrame:
    """``{col}_freq`` = train share of the value; source columns dropped."""
    return apply_mapping(df, cut_lineage(fit_value_counts(train, cols)), cols, "freq", "_freq", unknown, drop_source=True)


def count_encode(train: DataFrame, df: DataFrame, cols: list[str], unknown: int = 0) -> DataFrame:
    """``{col}_count`` = train row count of the value."""
    return apply_mapping(df, cut_lineage(fit_value_counts(train, cols)), cols, "count", "_count", unknown)


def fit_ordinal(train: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, code): train values (null as ``MISSING``) coded 0..k-1 in code-point order.

    The rank runs over the distinct values of each column, a table bounded by
    the column's cardinality.
    """
    filled = train.select(*[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in cols])
    values = _long(filled, cols).distinct()
    w = Window.partitionBy("column").orderBy("value")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def ordinal_encode(train: DataFrame, df: DataFrame, cols: list[str], unknown: int = -1) -> DataFrame:
    """Replaces each column by its ordinal code; unseen values get ``unknown``."""
    mapping = cut_lineage(fit_ordinal(train, cols))
    out = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) if c in cols else F.col(c)
                      for c in df.columns])
    out = apply_mapping(out, mapping, cols, "code", "_code", unknown)
    for c in cols:
        out = out.withColumn(c, F.col(f"{c}_code")).drop(f"{c}_code")
    return out


def fit_pair_codes(train: DataFrame, a: str, b: str, time: str, key: str) -> DataFrame:
    """(a, b, code): each distinct pair (null is a value) coded 0, 1, ... by its first train row
    in (time, key) order. The numbering uses the chunked global positions, not one task."""
    firsts = cut_lineage(train.groupBy(a, b).agg(F.min(F.struct(time, key)).alias("_f")).select(
        a, b, F.col(f"_f.{time}").alias("_ft"), F.col(f"_f.{key}").alias("_fk")))
    pos = chronological_positions(firsts, time="_ft", key="_fk").frame
    return cut_lineage(firsts.join(pos.select("_fk", "r").hint("merge"), "_fk").select(a, b, F.col("r").alias("code")))


def pair_encode(train: DataFrame, df: DataFrame, pairs: list[tuple[str, str]], time: str, key: str,
                name: str = "{a}_{b}_code", unknown: int = -1) -> DataFrame:
    """Adds one code column per pair; pairs unseen in train get ``unknown``. Matching is null-safe."""
    out = df
    for a, b in pairs:
        codes = fit_pair_codes(train, a, b, time, key).select(
            F.col(a).alias("_pa"), F.col(b).alias("_pb"), F.col("code").alias("_pc"))
        cond = out[a].eqNullSafe(codes["_pa"]) & out[b].eqNullSafe(codes["_pb"])
        out = out.join(codes.hint("merge"), cond, "left")  # pairs grow with the rows: too many to broadcast
        out = out.withColumn(name.format(a=a, b=b), F.coalesce("_pc", F.lit(unknown)).cast("long")).drop(
            "_pa", "_pb", "_pc")
    return out
