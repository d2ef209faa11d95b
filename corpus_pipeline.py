"""Turns the raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each gets the documents that the step before kept, and its
result is written to the shared storage before the next begins, so a lost executor costs one step at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, saved
from txnrisk.llm.decontamination import find_leaks
from txnrisk.llm.line_dedup import drop_repeated_lines
from txnrisk.llm.near_dedup import near_duplicate_groups
from txnrisk.llm.packing import pack, token_pieces
from txnrisk.llm.toxicity import learn_toxicity, score_toxicity


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but those whose id is in ``ids``, which is stored first so that its size decides how it is joined."""
    gone = saved(ids.select(F.col("doc_id").alias("_gone")).distinct(), "rejected")
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by what the labelled ones among them teach."""
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).filter("toxicity < 0.5").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    columns = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return drop_repeated_lines(docs).withColumns(columns).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without(docs, near_duplicate_groups(docs).filter("doc_id != group_id"))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences."""
    from os import environ, path

    return pack(token_pieces(docs, path.join(environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [("toxicity", toxicity), ("line dedup", line_dedup), ("near dedup", near_dedup),
          ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for k, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if k < len(STAGES) - 1:
            docs = saved(docs, name.replace(" ", "-"))
    return docs
