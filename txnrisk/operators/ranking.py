"""Exact ranking and threshold metrics, optionally grouped.

ROC-AUC and average precision come from a score histogram: labels are counted
per distinct score (map-side combined), then cumulative positive and negative
counts are taken from the highest score down. No pairwise work and no binning:

* ROC-AUC = sum(neg * (2*cp - pos)) / (2 * P * N), ties counting one half;
* average precision = sum(pos / P * cp / (cp + cn)), a step sum.

``cp`` and ``cn`` include the current score. The cumulative sums run in score
chunks (see ``prefix.running_sums``), so no group needs one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .prefix import running_sums, value_chunks

ALL = "__all__"


def score_histogram(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """(by..., score, pos, neg) with one row per distinct score in each group."""
    return df.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )


def cumulative_histogram(df: DataFrame, by: list[str], score: str = "score", label: str = "label",
                         chunks: int | None = None) -> DataFrame:
    """Histogram with inclusive cumulative ``cum_pos``, ``cum_neg`` from the top score down.

    Rows that already count labels in ``pos`` and ``neg`` are taken as the histogram.
    """
    counted = {"pos", "neg"} <= set(df.columns)
    hist = cut_lineage(df if counted else score_histogram(df, by, score, label))  # read for the chunk edges, their totals and the sums
    if chunks is None:
        chunks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hist = value_chunks(hist, score, chunks, descending=True)
    return running_sums(hist, by, "_chunk", [F.col(score).desc()], ["pos", "neg"])


def ranking_summary(df: DataFrame, by: list[str], score: str = "score", label: str = "label",
                    threshold: float | None = None) -> DataFrame:
    """Per group: P, N, roc_auc (null without both classes), average_precision (null if P = 0).

    With ``threshold``, also tp, fp, tn, fn of ``score >= threshold`` from the same histogram.
    """
    grouped = by or ["_one"]
    src = df if by else df.withColumn("_one", F.lit(1))
    cum = cumulative_histogram(src, grouped, score, label)
    extra = []
    if threshold is not None:
        hit = F.col(score) >= F.lit(threshold)
        extra = [
            F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"),
            F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"),
            F.sum(F.when(hit, 0).otherwise(F.col("neg"))).alias("tn"),
            F.sum(F.when(hit, 0).otherwise(F.col("pos"))).alias("fn"),
        ]
    agg = cum.groupBy(*grouped).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("neg").cast("double") * (2.0 * F.col("cum_pos") - F.col("pos"))).alias("_auc2"),
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("_ap"),
        *extra,
    )
    out = agg.select(
        *grouped, "P", "N", *[c for c in ("tp", "fp", "tn", "fn") if threshold is not None],
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("_auc2") / (F.lit(2.0) * F.col("P").cast("double") * F.col("N").cast("double")))
        .alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("average_precision"),
    )
    return out if by else out.drop("_one")


def with_overall_group(df: DataFrame, col: str) -> DataFrame:
    """Adds an ``ALL`` copy of every row so a grouped metric also yields the overall value."""
    return df.withColumn(col, F.explode(F.array(F.col(col), F.lit(ALL))))


def overall_to_null(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, F.when(F.col(col) == ALL, F.lit(None).cast("string")).otherwise(F.col(col)))


def safe_div(a: Column, b: Column) -> Column:
    """a / b as double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_rates(c: DataFrame) -> DataFrame:
    """Adds precision, recall, specificity, f1 and mcc; zero denominators give 0."""
    tp, tn, fp, fn = (F.col(x).cast("double") for x in ("tp", "tn", "fp", "fn"))
    precision = safe_div(tp, tp + fp)
    recall = safe_div(tp, tp + fn)
    out = c.withColumn("precision", precision).withColumn("recall", recall)
    out = out.withColumn("specificity", safe_div(tn, tn + fp))
    out = out.withColumn("f1", safe_div(2 * F.col("precision") * F.col("recall"),
                                        F.col("precision") + F.col("recall")))
    mcc_den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return out.withColumn("mcc", safe_div(tp * tn - fp * fn, mcc_den))


def threshold_report(df: DataFrame, threshold: float = 0.5, score: str = "score",
                     label: str = "label") -> DataFrame:
    """Confusion counts and rates at one threshold, with ROC-AUC and average precision.

    Everything comes from one score histogram; zero denominators give 0.
    """
    c = confusion_rates(ranking_summary(df, [], score, label, threshold=threshold))
    n_pos = F.col("tp") + F.col("fn")
    n_neg = F.col("tn") + F.col("fp")
    n = n_pos + n_neg
    return c.select(
        *[F.col(x).cast("long").alias(x) for x in ("tp", "tn", "fp", "fn")],
        "precision", "recall", "specificity", "f1", "mcc",
        safe_div(F.col("fp"), n_neg).alias("false_decline_rate"),
        safe_div(F.col("tn") + F.col("fn"), n).alias("approval_rate"),
        safe_div(F.col("tp") + F.col("fp"), n).alias("review_rate"),
        F.coalesce("roc_auc", F.lit(0.0)).alias("roc_auc"),
        F.coalesce("average_precision", F.lit(0.0)).alias("average_precision"),
    )
