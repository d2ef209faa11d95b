"""The transaction tables and the derived inputs most jobs start from.

Table names (one Parquet dataset each under a data folder):

* ``card_txn``       labelled transactions (``is_fraud``)
* ``txn_unscored``   later, unlabelled transactions
* ``txn_identity``   at most one device / identity record per transaction
* ``score_template`` ids to score, with their output position ``row_pos``
* ``model_scores``   log of model scores, possibly re-scored later
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED = "card_txn"
UNLABELLED = "txn_unscored"
IDENTITY = "txn_identity"
TEMPLATE = "score_template"
SCORES = "model_scores"

ID = "transaction_id"
TIME = "transaction_dt"
AMOUNT = "transaction_amt"
LABEL = "is_fraud"
CARD = "card1"
DEVICE = "device_info"

DEFAULT_VERSION = "gbt_2026_10"
CHALLENGER_VERSION = "gbt_2026_12"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """One table as a DataFrame: ``{name}.parquet`` or, if only that exists, headered ``{name}.csv``.

    CSV columns take ``schema`` when given; otherwise types are inferred, which costs
    one extra pass over the files.
    """
    base = f"{data_dir.rstrip('/')}/{name}"
    if path_exists(spark, f"{base}.parquet") or not path_exists(spark, f"{base}.csv"):
        return spark.read.parquet(f"{base}.parquet")
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(f"{base}.csv")


def write_submission(rows: DataFrame, path: str) -> None:
    """Writes ``(transaction_id, is_fraud)`` as headered CSV under ``path``, in ``row_pos`` order over all files."""
    rows.orderBy("row_pos").select(ID, LABEL).write.mode("overwrite").option("header", True).csv(path)


def distinct_by_id(df: DataFrame, key: str = ID) -> DataFrame:
    """One row per key. Rows that share a key are exact copies, so any survivor is the row.

    A hash shuffle on the key, which is unique up to the copies, so it has no hot group.
    """
    return df.dropDuplicates([key])


def transactions(spark: SparkSession, data_dir: str, table: str = LABELLED) -> DataFrame:
    """Distinct transactions of one transaction table."""
    return distinct_by_id(read_table(spark, data_dir, table))


def with_identity(txn: DataFrame, identity: DataFrame) -> DataFrame:
    """Left join of identity records on the transaction id.

    Both sides are keyed by the id, so the join re-uses the de-duplication's hash
    partitioning. AQE may still broadcast the identity side when its measured
    size is under the broadcast threshold.
    """
    return txn.join(identity, ID, "left")


def transactions_with_identity(spark: SparkSession, data_dir: str, table: str = LABELLED) -> DataFrame:
    return with_identity(transactions(spark, data_dir, table), read_table(spark, data_dir, IDENTITY))


def is_missing(c: Column) -> Column:
    """True for null and NaN."""
    return c.isNull() | F.isnan(c)


def latest_scores(scores: DataFrame, version: str | None = DEFAULT_VERSION,
                  keep_missing: bool = False) -> DataFrame:
    """The latest-``scored_at`` score per (transaction, version).

    ``version=None`` keeps every version. Ties on ``scored_at`` resolve to the larger
    score so reruns agree. Null and NaN latest scores are dropped unless
    ``keep_missing``. Partial aggregation keeps the shuffle to one row per key and task.
    """
    if version is not None:
        scores = scores.where(F.col("model_version") == version)
    latest = (
        scores.groupBy(ID, "model_version")
        .agg(F.max(F.struct("scored_at", "score")).alias("_last"), F.count(F.lit(1)).alias("score_rows"))
        .select(ID, "model_version", F.col("_last.score").alias("score"),
                F.col("_last.scored_at").alias("scored_at"), "score_rows")
    )
    if not keep_missing:
        latest = latest.where(~is_missing(F.col("score")))
    return latest


def labelled_scores(spark: SparkSession, data_dir: str, version: str | None = DEFAULT_VERSION,
                    extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Distinct labelled transactions joined to their latest valid score.

    Columns: transaction_id, model_version, label, score, plus ``extra_cols`` from the
    transaction table. Only the needed columns are read.
    """
    txn = read_table(spark, data_dir, LABELLED).select(ID, LABEL, *extra_cols)
    txn = distinct_by_id(txn)
    scores = latest_scores(read_table(spark, data_dir, SCORES), version)
    return (
        txn.join(scores.select(ID, "model_version", "score"), ID, "inner")
        .select(ID, "model_version", F.col(LABEL).cast("int").alias("label"), "score", *extra_cols)
    )
