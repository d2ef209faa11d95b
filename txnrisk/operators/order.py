"""Global time order without a single-partition sort, and the splits built on it.

``chronological_positions`` numbers rows 0..n-1 in ``(time, id)`` order. A bare
``Window.orderBy`` would move every row into one task, so instead:

1. approximate chunk edges on the time column are fetched once (a bounded list
   of literals); a second that holds many edges is a hot second and is split
   further on the id;
2. exact per-chunk counts (count distinct id, so delivered copies count once)
   give each chunk its offset (a small table, one row for each chunk);
3. a ``row_number`` within each chunk plus its offset gives the position.

The edges only affect balance; positions are exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import pack_numbers, unpack_numbers
from ..sources.tables import ID, TIME

TARGET_ROWS_PER_CHUNK = 2_000_000


@dataclass
class Positions:
    """Row positions plus the total row count they were cut from."""

    frame: DataFrame  # key, time, r
    n: int


def _chunk_count(df: DataFrame, rows_hint: int | None) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if rows_hint is None:
        return max(parts, 1)
    return max(parts, math.ceil(rows_hint / TARGET_ROWS_PER_CHUNK), 1)


def _bucket(df: DataFrame, col: str, edges: list[float], out: str) -> DataFrame:
    """Index of the interval of ``edges`` holding ``col`` (binary search in the JVM)."""
    if not edges:
        return df.withColumn(out, F.lit(0))
    splits = [-float("inf")] + [float(e) for e in edges] + [float("inf")]
    tmp = f"{out}_src"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    return b.transform(df.withColumn(tmp, F.col(col).cast("double"))).drop(tmp).withColumn(
        out, F.col(out).cast("int"))


def chunk_ordered(df: DataFrame, time: str = TIME, key: str = ID, chunks: int | None = None) -> DataFrame:
    """Adds ``_chunk``: an int that is non-decreasing in ``(time, key)`` order.

    Chunks hold roughly equal row counts, hot seconds included.
    """
    if chunks is None:
        chunks = _chunk_count(df, None)
    if chunks <= 1:
        return df.withColumn("_chunk", F.lit(0))
    levels = [i / chunks for i in range(1, chunks)]
    raw_edges = df.agg(F.percentile_approx(F.col(time), levels, 10_000).alias("e")).first()["e"] or []
    edges = sorted(set(raw_edges))
    hot = sorted({e for e in raw_edges if raw_edges.count(e) > 1})
    out = _bucket(df, time, edges, "_coarse")
    if not hot:
        return out.withColumn("_chunk", F.col("_coarse") * 1).drop("_coarse")
    # A hot second spans several edges: split its rows on the key as well.
    parts = max(raw_edges.count(h) for h in hot) + 1
    id_levels = [i / parts for i in range(1, parts)]
    id_edges = {
        r["t"]: sorted(set(r["e"] or []))
        for r in df.where(F.col(time).isin(hot))
        .groupBy(F.col(time).alias("t"))
        .agg(F.percentile_approx(F.col(key), id_levels, 10_000).alias("e"))
        .collect()
    }
    width = max(len(v) for v in id_edges.values()) + 2 if id_edges else 1
    sub: Column = F.lit(0)
    for h, ks in id_edges.items():
        nxt = [e for e in edges if e > h]
        after = F.col(time) > h
        if nxt:
            after = after & (F.col(time) < nxt[0])
        in_hot = sum((F.col(key) >= k).cast("int") for k in ks) if ks else F.lit(0)
        sub = F.when(F.col(time) == h, in_hot).when(after, F.lit(len(ks) + 1)).otherwise(sub)
    return out.withColumn("_chunk", F.col("_coarse") * width + sub).drop("_coarse")


def chronological_positions(df: DataFrame, time: str = TIME, key: str = ID) -> Positions:
    """0-based position ``r`` of every distinct key in ``(time, key)`` order.

    ``df`` may still hold exact copies of a row; they count once. Only the key and
    time columns are read, so the two small jobs here scan two columns.
    """
    keys = df.select(key, time)
    rows_hint = keys.count()
    chunked = chunk_ordered(keys, time, key, _chunk_count(keys, rows_hint))
    counts = {r["_chunk"]: r["n"] for r in
              chunked.groupBy("_chunk").agg(F.countDistinct(key).alias("n")).collect()}
    offsets, total = {}, 0
    for c in sorted(counts):
        offsets[c] = total
        total += counts[c]
    offset_table = df.sparkSession.createDataFrame(list(offsets.items()), "_chunk int, _offset long")
    w = Window.partitionBy("_chunk").orderBy(time, key)
    pos = (
        chunked.dropDuplicates([key])
        .withColumn("_row", F.row_number().over(w) - 1)
        .join(F.broadcast(offset_table), "_chunk")  # one row for each chunk of millions
        .select(key, time, (F.col("_row") + F.col("_offset")).alias("r"))
    )
    return Positions(pos, total)


def hash_sample(df: DataFrame, rows: int, seed: int, key: str = ID) -> DataFrame:
    """The ``rows`` rows with the smallest seeded hashes of a distinct ``key``; all of them if there are no more.

    Hashes are even, so the row count tells below which hash the sample lies. The cut-off leaves
    room for twelve standard deviations, and only the rows below it are sorted.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    share = (rows + 12 * math.sqrt(rows) + 12) / max(df.count(), 1)
    if share < 1:
        df = df.where(h < F.lit(int((share - 0.5) * 2**64)))
    return df.orderBy(h, key).limit(rows)


FOUR_WAY = (("train", 0.7), ("validation", 0.85), ("calibration", 0.925))
THREE_WAY = (("train", 0.7), ("validation", 0.85))


def split_label(r: Column, n: int, cuts=FOUR_WAY, last: str = "test") -> Column:
    """Split name from a position: the first cut with ``r < floor(f * n)``."""
    expr = None
    for name, frac in cuts:
        cond = r < F.lit(int(math.floor(frac * n)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(last)) if expr is not None else F.lit(last)


def split_positions(df: DataFrame, cuts=FOUR_WAY, time: str = TIME, key: str = ID) -> Positions:
    """Positions plus a ``split`` column cut at ``floor(f * n)`` for each fraction."""
    p = chronological_positions(df, time, key)
    return Positions(p.frame.withColumn("split", split_label(F.col("r"), p.n, cuts)), p.n)


def one_row_each(df: DataFrame, key: str = ID) -> DataFrame:
    """One row per ``key`` of a wide ``df`` whose rows with the same key are copies.

    Looking for an earlier copy moves whole rows. Dropping duplicates would aggregate each column by itself,
    which takes several times as long where there are strings among many columns.
    """
    copy = F.lag(F.lit(1)).over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_copy", copy).where(F.col("_copy").isNull()).drop("_copy")


def distinct_rows(df: DataFrame, key: str = ID) -> DataFrame:
    """``df`` with one row per ``key``, for callers that use most of its many columns."""
    return unpack_numbers(one_row_each(pack_numbers(df, (key,)), key), df.columns)


def attach_split(df: DataFrame, cuts=FOUR_WAY, time: str = TIME, key: str = ID) -> DataFrame:
    """Distinct rows of ``df`` with their ``r`` and ``split`` columns.

    Both sides have a row for each key. Few columns of a compressed table look small to Spark, so the
    hint keeps the positions from being gathered on the driver for a broadcast.
    """
    p = split_positions(df, cuts, time, key)
    rows = one_row_each(pack_numbers(df, (key,)), key).join(p.frame.select(key, "r", "split").hint("merge"), key, "inner")
    return unpack_numbers(rows, [key, *[c for c in df.columns if c != key], "r", "split"])


SPLIT_ORDER = ["train", "validation", "calibration", "test"]


def split_rank(col: str = "split") -> Column:
    """Order of the split names, for sorting reports."""
    expr = None
    for i, s in enumerate(SPLIT_ORDER):
        expr = F.when(F.col(col) == s, i) if expr is None else expr.when(F.col(col) == s, i)
    return expr.otherwise(len(SPLIT_ORDER))
