"""Hourly score monitoring on a stream of model scores, exact under re-scoring.

Only a transaction's latest score counts, and a re-score can arrive long
after the first one and fall into another hour. Two chained stateful steps keep
the hourly figures exact:

1. ``latest_state`` keeps the current latest score of each transaction and,
   when a later one replaces it, emits a removal from the old hour and an
   insertion into the new hour. Transactions are dealt to shards by a hash of their id.
2. ``window_partials`` keyed by ``(day, salt)`` applies those changes to the
   scores of the day's hours in its share of transactions (``salt`` comes from the id,
   so a busy hour is spread over many keys) and emits the partial summary of each changed hour:
   rows, scores below 0.5, sum, max, min and counts per drift bin.

Each call handles all transactions of its key with array operations.

``fold_partials`` then combines the latest partials of each hour, a table of
hours times salts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators.drift import SMOOTH
from ..session import ship_by_value
from ..sources.tables import ID
from .history import _pack, _unpack
from .io import SEQ

SALTS = 16
MAX_BINS = 10
APPROVE_BELOW = 0.5
SHARDS = 1024
LATEST_STATE = "latest binary"
PARTIAL_STATE = "rows binary, seq long"


def _latest_fn(salts: int):
    order = ["scored_at", "_rank"]

    def update(group: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(frames), ignore_index=True).drop(columns="_shard", errors="ignore").assign(change=0)
        old = _unpack(state.get[0]) if state.exists else new.iloc[:0]
        # Of equal scores the stored one comes last and stays; its ``change`` is above 0.
        last = pd.concat([old, new], ignore_index=True).sort_values([ID, *order, "change"]).drop_duplicates(ID, keep="last")
        fresh = last["change"] == 0
        replaced = old[old[ID].isin(last.loc[fresh, ID])].assign(op=-1)
        last.loc[fresh, "change"] = last.loc[fresh, ID].map(replaced.set_index(ID)["change"]).fillna(0).astype("int64") + 1
        state.update((_pack(last[new.columns]),))
        out = pd.concat([replaced.assign(change=replaced["change"] + 1), last[fresh].assign(op=1)])
        out = out[out["score"].notna()]
        yield out.assign(salt=out[ID] % salts)[["window_start", "salt", ID, "score", "op", "change"]]

    return update


def latest_state(scores: DataFrame, salts: int = SALTS) -> DataFrame:
    """Changes of the latest score per transaction, as (window_start, salt, id, score, op ±1, change).

    ``change`` counts a transaction's changes, so that several can be applied in order at once.
    """
    score = F.col("score")
    rank = F.when(score.isNull(), -np.inf).when(F.isnan(score), np.inf).otherwise(score)  # of scores made at the same time
    rows = scores.select(ID, F.col("scored_at").cast("timestamp").alias("scored_at"), "score", rank.alias("_rank"),
                         F.window(F.col("scored_at").cast("timestamp"), "1 hour").start.alias("window_start"))
    out = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("salt", T.LongType()),
                        T.StructField(ID, T.LongType()), T.StructField("score", T.DoubleType()),
                        T.StructField("op", T.IntegerType()), T.StructField("change", T.LongType())])
    fn = _latest_fn(salts)
    ship_by_value(fn)
    return rows.withColumn("_shard", F.pmod(F.hash(ID), F.lit(SHARDS))).groupBy("_shard").applyInPandasWithState(fn, out, LATEST_STATE, "append", GroupStateTimeout.NoTimeout)


def _partial_fn(edges: list[float]):
    e = np.asarray(edges, dtype=np.float64)

    def update(group: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        ch = pd.concat(list(frames), ignore_index=True)
        if "window_start" not in ch:  # the group is one hour
            ch["window_start"] = group[0]
        place = ["window_start", ID]
        last = ch.sort_values(["change", "op"]).drop_duplicates(place, keep="last")
        cur, seq = (_unpack(state.get[0]), state.get[1]) if state.exists else (last.loc[:, [*place, "score"]].iloc[:0], 0)
        kept = ~pd.MultiIndex.from_frame(cur[place]).isin(pd.MultiIndex.from_frame(last[place]))
        cur = pd.concat([cur[kept], last.loc[last["op"] > 0, [*place, "score"]]], ignore_index=True)
        seq += 1
        state.update((_pack(cur), seq))
        hours = pd.Index(ch["window_start"].unique())
        hour = hours.get_indexer(cur["window_start"])
        s, hour = cur["score"].to_numpy(np.float64)[hour >= 0], hour[hour >= 0]
        counts = np.bincount(hour * MAX_BINS + np.searchsorted(e, s, side="right"), minlength=len(hours) * MAX_BINS)
        by_hour = pd.Series(s).groupby(hour).agg(["sum", "max", "min"]).reindex(range(len(hours)))
        yield pd.DataFrame({"window_start": hours, "salt": group[1], "rows": np.bincount(hour, minlength=len(hours)),
                            "low": np.bincount(hour[s < APPROVE_BELOW], minlength=len(hours)), "total": by_hour["sum"].fillna(0.0),
                            "max_score": by_hour["max"], "min_score": by_hour["min"],
                            **{f"b{i}": counts[i::MAX_BINS] for i in range(MAX_BINS)}, SEQ: seq})

    return update


PARTIAL_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("salt", T.LongType()),
     T.StructField("rows", T.LongType()), T.StructField("low", T.LongType()), T.StructField("total", T.DoubleType()),
     T.StructField("max_score", T.DoubleType()), T.StructField("min_score", T.DoubleType())]
    + [T.StructField(f"b{i}", T.LongType()) for i in range(MAX_BINS)] + [T.StructField(SEQ, T.LongType())])


def window_partials(changes: DataFrame, edges: list[float]) -> DataFrame:
    """Partial hourly summaries per (window_start, salt), re-emitted on every change."""
    if len(edges) >= MAX_BINS:
        raise ValueError(f"at most {MAX_BINS - 1} bin edges")
    fn = _partial_fn(edges)
    ship_by_value(fn)
    return changes.withColumn("_day", F.date_trunc("day", "window_start")).groupBy("_day", "salt").applyInPandasWithState(
        fn, PARTIAL_SCHEMA, PARTIAL_STATE, "append", GroupStateTimeout.NoTimeout)


def fold_partials(partials: DataFrame, base_counts: list[int]) -> DataFrame:
    """Hourly figures from the latest partial of each (hour, salt); PSI against ``base_counts``."""
    cols = [c for c in PARTIAL_SCHEMA.fieldNames() if c not in ("window_start", "salt", SEQ)]
    last = partials.groupBy("window_start", "salt").agg(
        F.max_by(F.struct(*cols), F.col(SEQ)).alias("_v")).select("window_start", "salt", "_v.*")
    hour = last.groupBy("window_start").agg(
        F.sum("rows").alias("rows"), F.sum("low").alias("low"), F.sum("total").alias("total"),
        F.max("max_score").alias("max_score"), F.min("min_score").alias("min_score"),
        *[F.sum(f"b{i}").alias(f"b{i}") for i in range(MAX_BINS)]).where(F.col("rows") > 0)
    n_base = float(sum(base_counts))
    psi = F.lit(0.0)
    for i, k in enumerate(base_counts):
        base = (k + SMOOTH) / (n_base + SMOOTH)
        cur = (F.col(f"b{i}") + F.lit(SMOOTH)) / (F.col("rows") + F.lit(SMOOTH))
        psi = psi + (cur - F.lit(base)) * F.log(cur / F.lit(base))
    rows = F.col("rows").cast("double")
    return hour.select(
        "window_start", F.col("rows").cast("long").alias("rows"), (F.col("low") / rows).alias("approval_rate"),
        ((F.col("rows") - F.col("low")) / rows).alias("decline_rate"), (F.col("total") / rows).alias("mean_score"),
        "max_score", "min_score", psi.alias("psi"))
