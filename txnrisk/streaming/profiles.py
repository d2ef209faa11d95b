"""Entity profiles kept current by a stream of labelled transactions.

A profile is made of sums that can be merged. Each micro-batch adds one row of sums for each entity that it
touches, under its own number, so a repeated batch replaces what it wrote before. Every few batches all sums so far are
merged into a base, so a reader merges one base and a few batches, however long the stream has run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.profiles import entity_events, profile_columns, profile_sums
from ..sources.tables import path_exists

BATCHES_PER_BASE = 10
GROUP = ["kind", "entity"]


def merged_sums(spark: SparkSession, path: str, up_to: int | None = None) -> DataFrame:
    """The sums of all batches, or of those up to one, merged into one row for each entity."""
    sums = spark.read.parquet(os.path.join(path, "sums"))
    sums = sums if up_to is None else sums.where(F.col("batch") <= up_to)
    if path_exists(spark, os.path.join(path, "bases")):
        bases = spark.read.parquet(os.path.join(path, "bases"))
        bases = bases if up_to is None else bases.where(F.col("batch") < up_to)
        last = bases.agg(F.max("batch")).first()[0]
        if last is not None:
            sums = sums.where(F.col("batch") > last).unionByName(bases.where(F.col("batch") == last))
    return sums.groupBy(*GROUP).agg(*[getattr(F, how)(part).cast(sums.schema[part].dataType).alias(part)
                                      for part, (_, how) in profile_sums(F.lit(True)).items()])


def keep_profiles(transactions: DataFrame, path: str) -> None:
    """Adds all labelled ``transactions`` (a stream without repeats) that are available now to the profiles under ``path``."""
    def add(rows: DataFrame, batch: int) -> None:
        sums = entity_events(rows).groupBy(*GROUP).agg(*[c.alias(part) for part, (c, _) in profile_sums(F.lit(True)).items()])
        sums.write.mode("overwrite").parquet(os.path.join(path, "sums", f"batch={batch}"))
        if (batch + 1) % BATCHES_PER_BASE == 0:
            merged_sums(rows.sparkSession, path, batch - 1).write.mode("overwrite").parquet(os.path.join(path, "bases", f"batch={batch - 1}"))

    query = transactions.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(path, "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()


def stored_profiles(spark: SparkSession, path: str) -> DataFrame:
    """``kind, entity`` and the profile of each, from the sums under ``path``. Statistics that a kind does not have are null."""
    profile, card = profile_columns(), F.col("kind") == "card"
    rows = F.when(F.col("kind") == "device", profile["amounts"]).otherwise(profile["rows"])
    only = {"std_amt": card, "max_amt": card, "min_amt": card, "last_dt": card, "mean_amt": F.col("kind") != "address", "fraud_rate": F.lit(True)}
    return merged_sums(spark, path).select(*GROUP, rows.alias("rows"), *[
        F.when(only[name], profile[name]).alias(name) for name in ("mean_amt", "std_amt", "max_amt", "min_amt", "fraud_rate", "last_dt")])
