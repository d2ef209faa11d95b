"""Intake of delivered CSV files: typed rows on one side, unreadable records with the reason on the other.

A record is first read as text, so that a rejected one is kept as it was delivered. Quoted fields may hold commas,
doubled quotes and line breaks. An empty field is null and ``""`` an empty string. As records may span lines, each
file is read by one task: large deliveries should come in many files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import NUMERIC
from ..session import scratch_path
from .tables import ID, distinct_by_id

#: What counts as a number in a delivered field.
NUMBER = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*$"
#: NUL stands for null while parsing, so that an empty string stays one.
CSV_FORMAT = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": "\0", "emptyValue": "",
              "maxCharsPerColumn": "-1", "columnNameOfCorruptRecord": "_record"}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The delivered records under ``path`` as text, without each file's header: one column, ``record``."""
    # Read as a single field, any longer record counts as malformed, and Spark hands over its text.
    rows = spark.read.options(header=True, columnPruning=False, **CSV_FORMAT).schema("_only string, _record string").csv(path)
    return rows.select(F.coalesce("_record", "_only", F.lit("")).alias("record"))


def _unreadable(field: T.StructField) -> Column:
    text = F.col(f"_fields.{field.name}")
    return text.isNotNull() & (~text.rlike(NUMBER) | text.try_cast(field.dataType).isNull())


def parse_records(records: DataFrame, schema: T.StructType, required: list[str]) -> DataFrame:
    """``record``, ``reason`` and the typed columns of ``schema``, which are null where a field cannot be read.

    The first reason that applies counts: ``field_count`` (more or fewer fields than the schema), ``missing`` (a null in
    ``required``) or ``bad_number`` (text in a numeric column). It is null for a good record.
    """
    as_text = ", ".join(f"`{name}` string" for name in [*schema.names, "_record"])
    fields = records.select("record", F.from_csv("record", as_text, CSV_FORMAT).alias("_fields"))
    numeric = [f for f in schema if isinstance(f.dataType, NUMERIC)]
    reason = (F.when(F.col("_fields._record").isNotNull() | F.col("_fields").isNull(), "field_count")
              .when(F.greatest(*[F.col(f"_fields.{c}").isNull() for c in required], F.lit(False)), "missing")
              .when(F.greatest(*[_unreadable(f) for f in numeric], F.lit(False), F.lit(False)), "bad_number"))
    return fields.select("record", reason.alias("reason"), *[F.col(f"_fields.{f.name}").try_cast(f.dataType).alias(f.name) for f in schema])


def take_in(spark: SparkSession, delivery: str, schema: T.StructType, required: list[str], out: str, key: str = ID) -> tuple[DataFrame, DataFrame]:
    """Writes the good records of ``delivery`` to a typed table and the others to a quarantine, and returns both as stored.

    They are the folders ``loaded`` and ``quarantine`` under ``out``, which must not exist yet. The quarantine holds each
    ``record`` as delivered, its ``reason`` and its ``key`` where that can be read.
    """
    # Stored as parsed: a filter on the reason would move below the parser's columns and parse a record once for each of them.
    stored = scratch_path(spark, "records")
    parse_records(read_records(spark, delivery), schema, required).write.parquet(stored)
    parsed = spark.read.parquet(stored)
    tables = {"loaded": parsed.where(F.col("reason").isNull()).select(*schema.names),
              "quarantine": parsed.where(F.col("reason").isNotNull()).select(key, "reason", "record")}
    for name, rows in tables.items():
        rows.write.parquet(os.path.join(out, name))
    loaded, quarantine = (spark.read.parquet(os.path.join(out, name)) for name in tables)
    return loaded, quarantine


def intake_report(loaded: DataFrame, quarantine: DataFrame, shown: list[str], key: str = ID) -> DataFrame:
    """One row per delivered key: its ``status``, the ``reason`` if it was rejected, and the ``shown`` columns as loaded."""
    good = distinct_by_id(loaded.select(key, F.lit("loaded").alias("status"), F.lit(None).cast("string").alias("reason"), *shown), key)
    bad = quarantine.dropDuplicates([key, "record"]).select(key, F.lit("rejected").alias("status"), "reason")
    return good.unionByName(bad, allowMissingColumns=True)
