"""Drops lines that an earlier document already holds, against levelled sorted runs of line hashes."""

from __future__ import annotations

import uuid

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import arrow_map, read_table, saved, texts
from txnrisk.session import scratch_path

#: ASCII white space that is stripped from a line before it is compared.
BLANKS = " \t\n\v\f\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer blanks and ASCII case; None for one that is too short to count."""
    line = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None


class LineRuns:
    """The lines seen so far: runs of ``(key, holder)``, bucketed and sorted by key.

    A new batch merge-joins the runs, which lie ready by key and are not shuffled, and adds a run
    of its own. ``fanout`` runs of one level become a single run of the next, so there are few
    runs however many batches came.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.write.bucketBy(self.buckets, "key").sortBy("key").format("parquet")
         .option("path", scratch_path(self.spark, name)).saveAsTable(name))
        return name

    def _add(self, name: str, level: int = 0) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fanout:
            runs, self.levels[level] = self.levels[level], []
            rows = self.spark.table(runs[0])
            for run in runs[1:]:
                rows = rows.union(self.spark.table(run))
            merged = self._write(rows.filter("not seen").groupBy("key").agg(
                F.min("holder").alias("holder"), F.lit(1).cast("long").alias("docs"), F.lit(False).alias("seen")))
            self._forget(runs)
            self._add(merged, level + 1)

    def _forget(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")

    def repeated(self, keys: DataFrame) -> DataFrame:
        """Adds a batch of distinct ``(key, doc_id)``; returns ``(key, doc_id)`` of lines to drop.

        A line stays only in the batch's smallest id, and nowhere if an earlier batch has it.
        """
        rows = keys.groupBy("key").agg(F.min("doc_id").alias("holder"), F.count("*").alias("docs"))
        seen = F.lit(False)
        for k, run in enumerate(r for level in self.levels for r in level):
            old = self.spark.table(run).filter("not seen").select("key", F.lit(True).alias(f"in_{k}"))
            rows, seen = rows.join(old.hint("merge"), "key", "left"), seen | F.coalesce(F.col(f"in_{k}"), F.lit(False))
        run = self._write(rows.select("key", "holder", "docs", seen.alias("seen")))
        again = self.spark.table(run).filter("seen or docs > 1").select("key", F.when(~F.col("seen"), F.col("holder")).alias("keeper"))
        drops = saved(keys.join(saved(again, "repeated-lines"), "key")
                      .filter("keeper is null or doc_id != keeper").select("key", "doc_id"), "dropped-lines")
        self._add(run)
        return drops

    def close(self) -> None:
        """Forgets the runs' table names. Their files are left to the shared storage's own clean-up."""
        for level in self.levels:
            self._forget(level)
        self.levels = []


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 3, fanout: int = 4) -> DataFrame:
    """``docs`` with ``text`` rid of repeated lines, and ``n_lines`` and ``n_dropped`` (columns of these names are replaced).

    A line found in several documents stays only in the one with the smallest ``doc_id``, there
    with all its repeats. Lines under ``min_chars`` code points always stay. The documents come in
    ``batches`` of ascending ids, as a growing corpus would deliver them. A null or empty text has
    one empty line and becomes an empty text. Rows with one id count as one document; rows without
    an id stay as they are.
    """
    docs = docs.drop("n_lines", "n_dropped")
    edges = docs.select(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)], 1000)).first()[0] or []

    def hash_lines():
        def step(batch):
            found = {(i, key) for i, text in zip(batch.column("doc_id").to_pylist(), texts(batch)) if i is not None
                     for line in text.split("\n") if (key := line_key(line, min_chars))}
            return {"doc_id": [i for i, _ in found], "key": [k for _, k in found]}
        return step

    id_type = docs.schema["doc_id"].dataType.simpleString()
    number = sum((F.when(F.col("doc_id") > e, 1).otherwise(0) for e in sorted(set(edges))), F.lit(0))
    keys = saved(arrow_map(docs.select("doc_id", "text"), hash_lines, f"doc_id {id_type}, key binary")
                 .withColumn("batch", number), "line-keys")
    runs, dropped = LineRuns(docs.sparkSession, fanout), None
    for k in range(len(set(edges)) + 1):
        found = runs.repeated(keys.filter(F.col("batch") == k).select("key", "doc_id").distinct())
        dropped = found if dropped is None else dropped.union(found)
    runs.close()
    by_doc = dropped.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("key").alias("_gone"))

    def rebuild():
        def step(batch):
            out = {name: batch.column(name) for name in batch.schema.names if name != "_gone"}
            kept, counts = [], []
            for text, gone in zip(texts(batch), batch.column("_gone").to_pylist()):
                lines = text.split("\n")
                gone = set(gone or ())
                stay = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
                kept.append("\n".join(stay))
                counts.append((len(lines), len(lines) - len(stay)))
            return out | {"text": kept, "n_lines": [a for a, _ in counts], "n_dropped": [b for _, b in counts]}
        return step

    joined = docs.join(by_doc, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    schema = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    return arrow_map(joined, rebuild, schema)


def line_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeats, and the SHA-256 of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
