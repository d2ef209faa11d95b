"""Calibration jobs: fit on the calibration split, evaluate on the test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.calibration import (IsotonicCalibrator, SigmoidCalibrator, calibration_bins, calibration_error,
                                     collapsed_share, even_grid)
from ..operators.order import split_positions
from ..sources.tables import DEFAULT_VERSION, ID, LABELLED, SCORES, latest_scores, read_table
from .evaluation import LATEST_SCORES_SQL, SCORED_SQL, SPLIT_SQL, _scored

COLLAPSE_SHARE = 0.95


def _cal_test(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> tuple[DataFrame, DataFrame]:
    pos = split_positions(read_table(spark, data_dir, LABELLED)).frame.select(ID, "split")
    df = _scored(spark, data_dir, version).join(pos, ID)
    return df.where(F.col("split") == "calibration"), df.where(F.col("split") == "test")


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic calibration fitted on calibration rows, applied to each test transaction."""
    cal, test = _cal_test(spark, data_dir)
    iso = IsotonicCalibrator.fit(cal)
    return iso.transform(test.select(ID, "score"), "score", "calibrated")


def calibrate_platt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigmoid (Platt) calibration fitted on calibration rows, applied to each test transaction."""
    cal, test = _cal_test(spark, data_dir)
    return SigmoidCalibrator.fit(cal).transform(test.select(ID, "score"), "score", "calibrated")


def calibration_apply(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """A sigmoid calibrator fitted on the labelled calibration split, applied to every latest score
    of the version (labelled or not); output clipped to [1e-15, 1 - 1e-15]."""
    cal, _ = _cal_test(spark, data_dir, version)
    cal_fit = SigmoidCalibrator.fit(cal)
    scores = latest_scores(read_table(spark, data_dir, SCORES), version).select(ID, "score")
    return cal_fit.transform(scores, "score", "calibrated")


def calibration_error_job(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """ECE, MCE and the number of non-empty bins over 10 quantile bins of all labelled scores."""
    return calibration_error(_scored(spark, data_dir, version))


_EDGE_LEVELS = ", ".join(repr(x) for x in even_grid(0.0, 1.0, 11))


def _bins_sql(source: str, score_expr: str, cmp: str) -> str:
    return f"""
s AS (SELECT {score_expr} AS s, label FROM {source}),
e AS (SELECT quantile_cont(s, [{_EDGE_LEVELS}]) AS q FROM s),
b AS (SELECT len(list_filter(q[2:10], lambda x: x {cmp} s)) AS bin, count(*) AS rows, avg(label) AS mean_label,
             avg(s) AS mean_score FROM s, e GROUP BY 1)"""


CALIBRATION_ERROR_SQL = SCORED_SQL + "," + _bins_sql("x", "least(greatest(score, 1e-8), 1 - 1e-8)", "<=") + """
SELECT sum(rows * abs(mean_label - mean_score)) / sum(rows) AS ece, max(abs(mean_label - mean_score)) AS mce,
       count(*)::INTEGER AS bins FROM b"""


def reliability_curve(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Mean label against mean score per non-empty quantile bin, bins (lo, hi], numbered from 0."""
    b = calibration_bins(_scored(spark, data_dir, version), clip_scores=False, right_closed=True)
    # At most ten rows: the numbering window is bounded by the bin count.
    return b.select((F.row_number().over(Window.orderBy("bin")) - 1).cast("int").alias("bin"),
                    "rows", "mean_label", "mean_score")


RELIABILITY_CURVE_SQL = SCORED_SQL + "," + _bins_sql("x", "score", "<") + """
SELECT (row_number() OVER (ORDER BY bin) - 1)::INTEGER AS bin, rows, mean_label, mean_score FROM b"""


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score, ECE and 1st / 50th / 99th percentiles of test scores before and after
    isotonic calibration."""
    cal, test = _cal_test(spark, data_dir)
    after = IsotonicCalibrator.fit(cal).transform(test, "score", "calibrated")
    rows = []
    for stage, frame, col in (("before", test, "score"), ("after", after, "calibrated")):
        brier = F.avg(F.pow(F.col(col) - F.col("label"), 2)).alias("brier")
        q = F.percentile(F.col(col), F.array(F.lit(0.01), F.lit(0.5), F.lit(0.99))).alias("q")
        stats = frame.agg(brier, q)
        ece = calibration_error(frame, col).select("ece")
        one = stats.withColumn("_k", F.lit(1)).join(ece.withColumn("_k", F.lit(1)), "_k")
        rows.append(one.select(F.lit(stage).alias("stage"), "brier", "ece", F.col("q")[0].alias("p01"),
                               F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99")))
    return rows[0].unionByName(rows[1])


CALIBRATION_REPORT_BEFORE_SQL = f"""WITH {SPLIT_SQL.strip()},
{LATEST_SCORES_SQL.strip()},
x AS (SELECT sp.is_fraud AS label, v.score FROM sp JOIN valid v USING (transaction_id)
      WHERE v.model_version = 'gbt_2026_10' AND sp.split = 'test'),""" + _bins_sql(
    "x", "least(greatest(score, 1e-8), 1 - 1e-8)", "<=") + """
SELECT 'before' AS stage, (SELECT avg(pow(score - label, 2)) FROM x) AS brier,
       sum(rows * abs(mean_label - mean_score)) / sum(rows) AS ece,
       (SELECT quantile_cont(score, 0.01) FROM x) AS p01, (SELECT quantile_cont(score, 0.5) FROM x) AS p50,
       (SELECT quantile_cont(score, 0.99) FROM x) AS p99
FROM b"""


def _fit_both(spark: SparkSession, data_dir: str):
    cal, test = _cal_test(spark, data_dir)
    return cal, test, IsotonicCalibrator.fit(cal), SigmoidCalibrator.fit(cal)


def calibration_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic calibration unless over 95% of its calibration-row outputs sit within 1e-8 of 0 or 1;
    then the sigmoid. Reports the collapsed share, the method used and its test ECE."""
    cal, test = _cal_test(spark, data_dir)
    iso = IsotonicCalibrator.fit(cal)
    share = collapsed_share(iso.transform(cal, "score", "_c"), "_c")
    method, chosen = ("isotonic", iso) if share <= COLLAPSE_SHARE else ("platt", SigmoidCalibrator.fit(cal))
    ece = calibration_error(chosen.transform(test, "score", "_c"), "_c")
    return ece.select(F.lit(share).alias("collapsed_share"), F.lit(method).alias("method"), "ece")


def calibration_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ECE of isotonic and sigmoid calibration; isotonic wins only when strictly lower."""
    _, test, iso, sig = _fit_both(spark, data_dir)
    e_iso = calibration_error(iso.transform(test, "score", "_c"), "_c").first()["ece"]
    e_sig = calibration_error(sig.transform(test, "score", "_c"), "_c").first()["ece"]
    winner = "isotonic" if e_iso < e_sig else "platt"
    return spark.createDataFrame([("isotonic", e_iso, winner), ("platt", e_sig, winner)],
                                 "method string, ece double, winner string")
