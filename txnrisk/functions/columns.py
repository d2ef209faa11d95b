"""Scalar column expressions: cleaning, clock parts and amount transforms.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Wide tables are cleaned in one ``select`` rather than a loop
of ``withColumn`` calls.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FRACTIONAL = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Numeric columns in table order, minus ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def pack_numbers(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with its numeric columns, except ``keep``, in one struct ``_numbers``.

    Shuffles, sorts and joins of many columns cost more for each column than for each byte, so wide rows pass
    them packed.
    """
    packed = numeric_columns(df, keep)
    if not packed:
        return df
    return df.select(F.struct(*packed).alias("_numbers"), *[c for c in df.columns if c not in packed])


def unpack_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of a ``df`` whose numbers were packed, in that order."""
    return df.select(*[F.col(c) if c in df.columns else F.col("_numbers")[c].alias(c) for c in columns])


def _clean(c: Column, dtype: T.DataType, fill, infinities: bool) -> Column:
    if isinstance(dtype, FRACTIONAL):
        bad = c.isNull() | F.isnan(c)
        if infinities:
            bad = bad | (F.abs(c) == float("inf"))
        return F.when(bad, F.lit(fill)).otherwise(c).cast(dtype)
    return F.coalesce(c, F.lit(fill)).cast(dtype)


def sanitize(df: DataFrame) -> DataFrame:
    """Null, NaN and +-Infinity become 0 in every numeric column; types and order are kept."""
    return df.select(*[
        _clean(F.col(f.name), f.dataType, 0, True).alias(f.name) if isinstance(f.dataType, NUMERIC)
        else F.col(f.name) for f in df.schema.fields])


def sentinel_impute(df: DataFrame, fill: float = -999.0) -> DataFrame:
    """Null and NaN become ``fill`` in floating-point columns; everything else is unchanged."""
    return df.select(*[
        _clean(F.col(f.name), f.dataType, fill, False).alias(f.name) if isinstance(f.dataType, FRACTIONAL)
        else F.col(f.name) for f in df.schema.fields])


def hour_of_day(t: Column) -> Column:
    """floor(t / 3600) mod 24 on the elapsed-seconds clock (not a calendar hour)."""
    return F.pmod(F.floor(t / 3600), F.lit(24)).cast("int")


def day_of_week(t: Column) -> Column:
    """floor(t / 86400) mod 7 counted from the clock's origin."""
    return F.pmod(F.floor(t / 86400), F.lit(7)).cast("int")


def cyclic(x: Column, period: int) -> tuple[Column, Column]:
    """(sin, cos) of 2*pi*x/period."""
    a = F.lit(2 * math.pi) * x / F.lit(float(period))
    return F.sin(a), F.cos(a)


def time_parts(df: DataFrame, time: str) -> DataFrame:
    """Adds hour, day and their sine / cosine encodings."""
    h, d = hour_of_day(F.col(time)), day_of_week(F.col(time))
    out = df.withColumns({"hour": h, "day": d})
    hs, hc = cyclic(F.col("hour"), 24)
    ds, dc = cyclic(F.col("day"), 7)
    return out.withColumns({"hour_sin": hs, "hour_cos": hc, "day_sin": ds, "day_cos": dc})


def log_amount(c: Column) -> Column:
    """ln(1 + amount); null stays null."""
    return F.log1p(c)
