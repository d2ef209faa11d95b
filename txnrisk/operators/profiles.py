"""Entity profiles (card, device, address) and a stored profile table set.

Profiles are plain ``groupBy`` aggregates with map-side combining, so a hot card
costs one partial row per task. Lookups are left joins of new rows to the
stored profiles.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import AMOUNT, CARD, DEVICE, ID, LABEL, TIME, is_missing
from .prefix import value_chunks

KINDS = ("card", "device", "address")


def card_profile(df: DataFrame, card: str = CARD) -> DataFrame:
    """Per card: rows, amount mean / sample std (0 for one value) / max / min, fraud rate, last time."""
    return df.groupBy(card).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(AMOUNT).alias("mean_amt"),
        F.coalesce(F.stddev_samp(AMOUNT), F.lit(0.0)).alias("std_amt"),
        F.max(AMOUNT).alias("max_amt"), F.min(AMOUNT).alias("min_amt"),
        F.avg(F.coalesce(F.col(LABEL), F.lit(0)).cast("double")).alias("fraud_rate"),
        F.max(TIME).alias("last_dt"))


def device_profile(df: DataFrame, device: str = DEVICE) -> DataFrame:
    """Per non-null device: non-null amount count, fraud rate and mean amount."""
    return df.where(F.col(device).isNotNull()).groupBy(device).agg(
        F.count(AMOUNT).alias("amt_count"),
        F.avg(F.coalesce(F.col(LABEL), F.lit(0)).cast("double")).alias("fraud_rate"),
        F.avg(AMOUNT).alias("mean_amt"))


def address_profile(df: DataFrame, addr: str = "addr1") -> DataFrame:
    """Per non-null address: rows and fraud rate."""
    return df.where(F.col(addr).isNotNull()).groupBy(addr).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.coalesce(F.col(LABEL), F.lit(0)).cast("double")).alias("fraud_rate"))


def entity_events(df: DataFrame) -> DataFrame:
    """One row for each transaction and entity it has: ``kind, entity`` (as text), time, id, label and amount.

    Missing entities are left out. Amounts are decimals with six places, so that sums do not depend on their order.
    """
    address = F.when(~is_missing(F.col("addr1")), F.col("addr1").cast("long").cast("string"))
    keys = {"card": F.col(CARD).cast("string"), "device": F.col(DEVICE), "address": address}
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("entity")) for kind, key in keys.items()])
    amount = F.when(~is_missing(F.col(AMOUNT)), F.col(AMOUNT)).cast("decimal(18,6)")
    rest = [c for c in df.columns if c not in (CARD, DEVICE, "addr1", AMOUNT, "kind", "entity")]
    return df.select(*rest, amount.alias(AMOUNT), F.inline(pairs)).where("entity is not null")


def profile_sums(known: Column) -> dict[str, tuple[Column, str]]:
    """The parts of a profile that can be added up, with how two of them are merged. Only rows where ``known`` is true count."""
    amount = F.when(known, F.col(AMOUNT))
    return {"n": (F.count_if(known), "sum"), "amounts": (F.count(amount), "sum"), "total": (F.sum(amount), "sum"),
            "squares": (F.sum((amount * amount).cast("decimal(38,12)")), "sum"), "max_amt": (F.max(amount), "max"),
            "min_amt": (F.min(amount), "min"), "frauds": (F.sum(F.when(known, F.col(LABEL).cast("long"))), "sum"),
            "last_dt": (F.max(F.when(known, F.col(TIME))), "max")}


def profile_columns() -> dict[str, Column]:
    """Profile statistics from summed parts: those of a card; devices and addresses use some of them."""
    n, total = F.col("amounts"), F.col("total").cast("decimal(28,6)")
    spread = (F.col("squares") * n - total * total).cast("double") / (n * (n - 1))
    return {"rows": F.col("n"), "amounts": n, "mean_amt": F.col("total").cast("double") / F.nullif(n, F.lit(0)),
            "std_amt": F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0.0)))).otherwise(0.0), "max_amt": F.col("max_amt").cast("double"),
            "min_amt": F.col("min_amt").cast("double"), "fraud_rate": F.col("frauds") / F.col("n"), "last_dt": F.col("last_dt")}


def profiles_before(events: DataFrame, known: Column, keys: list[str]) -> DataFrame:
    """``keys, kind`` and, for each event, the profile of its entity from the ``known`` events before it in (time, id) order.

    An entity's events are cut into time chunks. Each adds what lies before it in its chunk to the sums of
    earlier chunks, which one small row for each entity and chunk holds, so an entity with a large share of all rows is
    spread over many tasks. Nothing after an event plays a part in its profile.
    """
    parts = profile_sums(known)
    events, group = value_chunks(events, TIME), ["kind", "entity"]
    chunks = events.groupBy(*group, "_chunk").agg(*[c.alias(p) for p, (c, _) in parts.items()])
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(*group, "_chunk", *[getattr(F, how)(p).over(earlier).alias(f"_{p}") for p, (_, how) in parts.items()])
    before = Window.partitionBy(*group, "_chunk").orderBy(TIME, ID).rowsBetween(Window.unboundedPreceding, -1)
    own = events.join(offsets, [*group, "_chunk"]).select(
        *keys, "kind", *[c.over(before).alias(p) for p, (c, _) in parts.items()], *[f"_{p}" for p in parts])
    merge = {"sum": lambda a, b: F.coalesce(a + b, a, b), "max": F.greatest, "min": F.least}
    merged = own.select(*keys, "kind", *[merge[how](F.col(p), F.col(f"_{p}")).alias(p) for p, (_, how) in parts.items()])
    return merged.where("n > 0").select(*keys, "kind", *[c.alias(name) for name, c in profile_columns().items()])


class ProfileStore:
    """Card, device and address profiles kept as one table per kind.

    ``save`` writes each kind under ``path/kind`` (Parquet, overwriting), and
    ``load`` replaces the whole store with what is on disk.
    """

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    @classmethod
    def build(cls, history: DataFrame) -> ProfileStore:
        return cls({"card": card_profile(history), "device": device_profile(history),
                    "address": address_profile(history)})

    def save(self, path: str) -> None:
        for kind, t in self.tables.items():
            t.write.mode("overwrite").parquet(os.path.join(path, kind))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProfileStore:
        return cls({kind: spark.read.parquet(os.path.join(path, kind)) for kind in KINDS})

    def long_table(self) -> DataFrame:
        """All kinds in one frame: (kind, entity as text, statistics; null where a kind lacks one)."""
        card = self.tables["card"].select(
            F.lit("card").alias("kind"), F.col(CARD).cast("long").cast("string").alias("entity"),
            "rows", "mean_amt", "std_amt", "max_amt", "min_amt", "fraud_rate", "last_dt")
        device = self.tables["device"].select(
            F.lit("device").alias("kind"), F.col(DEVICE).alias("entity"), F.col("amt_count").alias("rows"),
            "mean_amt", "fraud_rate")
        address = self.tables["address"].select(
            F.lit("address").alias("kind"), F.col("addr1").cast("long").cast("string").alias("entity"),
            "rows", "fraud_rate")
        return card.unionByName(device, allowMissingColumns=True).unionByName(address, allowMissingColumns=True)
