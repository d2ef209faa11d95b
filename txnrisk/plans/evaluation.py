"""Evaluation and decision jobs over the logged model scores.

Every job here starts from ``labelled_scores``: distinct labelled transactions
joined to the latest valid score of one model version. The SQL constants next
to each job state the same result for DuckDB over the raw tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decisions as D
from ..operators.order import chronological_positions, split_positions
from ..operators.ranking import (overall_to_null, ranking_summary, safe_div, threshold_report,
                                 with_overall_group)
from ..session import scratch_path
from ..sources.tables import (CHALLENGER_VERSION, DEFAULT_VERSION, ID, LABEL, LABELLED, SCORES,
                              TEMPLATE, distinct_by_id, is_missing, labelled_scores, latest_scores,
                              read_table, write_submission)

# DuckDB building blocks shared by the SQL constants below.
LATEST_SCORES_SQL = """
latest AS (
  SELECT transaction_id, model_version, score, scored_at, n_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, model_version
                                 ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn,
              count(*) OVER (PARTITION BY transaction_id, model_version) AS n_rows
    FROM model_scores) WHERE rn = 1),
valid AS (SELECT * FROM latest WHERE score IS NOT NULL AND NOT isnan(score))"""

DISTINCT_TXN_SQL = """
lt AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)"""

SCORED_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()},
{LATEST_SCORES_SQL.strip()},
x AS (SELECT lt.transaction_id, lt.product_cd, lt.transaction_dt, lt.is_fraud AS label, v.score
      FROM lt JOIN valid v USING (transaction_id) WHERE v.model_version = 'gbt_2026_10')"""

HISTOGRAM_SQL = """
c AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn FROM h
      WINDOW w AS (PARTITION BY g ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
m AS (SELECT g, sum(pos) AS P, sum(neg) AS N,
             sum(neg * (2 * cp - pos)) AS auc2, sum(pos * cp / (cp + cn)) AS ap FROM c GROUP BY g)"""


def _scored(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION, extra=()) -> DataFrame:
    return labelled_scores(spark, data_dir, version, extra_cols=tuple(extra))


# ------------------------------------------------------------------ ranking

def roc_auc_by_product(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """ROC-AUC per product code plus an overall row (product_cd null)."""
    df = with_overall_group(_scored(spark, data_dir, version, ["product_cd"]), "product_cd")
    out = ranking_summary(df, ["product_cd"])
    return overall_to_null(out.select("product_cd", "roc_auc"), "product_cd")


ROC_AUC_BY_PRODUCT_SQL = SCORED_SQL + """,
h AS (SELECT g, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM (SELECT product_cd AS g, score, label FROM x UNION ALL SELECT '__all__', score, label FROM x)
      GROUP BY g, score),""" + HISTOGRAM_SQL + """
SELECT CASE WHEN g = '__all__' THEN NULL ELSE g END AS product_cd,
       CASE WHEN P > 0 AND N > 0 THEN auc2 / (2.0 * P * N) END AS roc_auc
FROM m"""


def average_precision_by_product(spark: SparkSession, data_dir: str,
                                 version: str = DEFAULT_VERSION) -> DataFrame:
    """Average precision (step sum) per product code plus an overall row."""
    df = with_overall_group(_scored(spark, data_dir, version, ["product_cd"]), "product_cd")
    out = ranking_summary(df, ["product_cd"])
    return overall_to_null(out.select("product_cd", "average_precision"), "product_cd")


AVERAGE_PRECISION_BY_PRODUCT_SQL = ROC_AUC_BY_PRODUCT_SQL.replace(
    "CASE WHEN P > 0 AND N > 0 THEN auc2 / (2.0 * P * N) END AS roc_auc",
    "CASE WHEN P > 0 THEN ap / P END AS average_precision")


def ranking_metrics_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC, average precision and score mean / population std / min / max per model version."""
    df = _scored(spark, data_dir, None)
    rank = ranking_summary(df, ["model_version"]).select("model_version", "roc_auc", "average_precision")
    dist = df.groupBy("model_version").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("std"),
        F.min("score").alias("min"), F.max("score").alias("max"))
    return rank.join(dist, "model_version")


RANKING_METRICS_BY_VERSION_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()},
{LATEST_SCORES_SQL.strip()},
x AS (SELECT v.model_version AS g, lt.is_fraud AS label, v.score FROM lt JOIN valid v USING (transaction_id)),
h AS (SELECT g, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM x GROUP BY g, score),""" + HISTOGRAM_SQL + """,
d AS (SELECT g, avg(score) AS mean, stddev_pop(score) AS std, min(score) AS mn, max(score) AS mx FROM x GROUP BY g)
SELECT m.g AS model_version,
       CASE WHEN P > 0 AND N > 0 THEN auc2 / (2.0 * P * N) END AS roc_auc,
       CASE WHEN P > 0 THEN ap / P END AS average_precision,
       d.mean, d.std, d.mn AS min, d.mx AS max
FROM m JOIN d USING (g)"""


def threshold_metrics(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                      threshold: float = 0.5) -> DataFrame:
    """Confusion counts, rates, ROC-AUC and average precision at one threshold."""
    return threshold_report(_scored(spark, data_dir, version), threshold)


THRESHOLD_METRICS_SQL = SCORED_SQL + """,
h AS (SELECT 1 AS g, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM x GROUP BY score),""" + HISTOGRAM_SQL + """,
k AS (SELECT count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn,
             count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn FROM x),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0 END AS precision,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0 END AS recall FROM k)
SELECT tp, tn, fp, fn, precision, recall,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp)::DOUBLE ELSE 0 END AS specificity,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
            THEN (tp::DOUBLE * tn - fp::DOUBLE * fn)
                 / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc,
       CASE WHEN tn + fp > 0 THEN fp / (tn + fp)::DOUBLE ELSE 0 END AS false_decline_rate,
       (tn + fn) / (tp + tn + fp + fn)::DOUBLE AS approval_rate,
       (tp + fp) / (tp + tn + fp + fn)::DOUBLE AS review_rate,
       coalesce((SELECT CASE WHEN P > 0 AND N > 0 THEN auc2 / (2.0 * P * N) END FROM m), 0) AS roc_auc,
       coalesce((SELECT CASE WHEN P > 0 THEN ap / P END FROM m), 0) AS average_precision
FROM r"""


def champion_challenger(spark: SparkSession, data_dir: str, champion: str = DEFAULT_VERSION,
                        challenger: str = CHALLENGER_VERSION) -> DataFrame:
    """Both versions on the transactions that both scored: rows, AUC, AP, recall in the top 1%."""
    both = _scored(spark, data_dir, None).where(F.col("model_version").isin(champion, challenger))
    common = both.groupBy(ID).agg(F.countDistinct("model_version").alias("k")).where("k = 2").select(ID)
    df = both.join(common, ID, "left_semi")
    rank = ranking_summary(df, ["model_version"])
    # Top ceil(1%) per version: highest score first, ties to the lower id.
    n = common.count()
    k = -(-n // 100)
    per = []
    for v in (champion, challenger):
        sub = df.where(F.col("model_version") == v).select(ID, "label", (-F.col("score")).alias("_neg"))
        top = _top_k_by(sub, "_neg", k)
        per.append(top.agg(F.sum("label").alias("top_fraud")).select(F.lit(v).alias("model_version"),
                                                                       "top_fraud"))
    tops = per[0].unionByName(per[1])
    return rank.join(tops, "model_version").select(
        "model_version", (F.col("P") + F.col("N")).alias("rows"), "roc_auc", "average_precision",
        safe_div(F.col("top_fraud"), F.col("P")).alias("recall_at_1pct"))


def _top_k_by(df: DataFrame, order_col: str, k: int) -> DataFrame:
    """Rows at positions < k in ``(order_col, id)`` order, using chunked positions."""
    pos = chronological_positions(df, time=order_col, key=ID).frame
    return df.join(pos.where(F.col("r") < k).select(ID), ID, "left_semi")


CHAMPION_CHALLENGER_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()},
{LATEST_SCORES_SQL.strip()},
x0 AS (SELECT v.model_version AS g, lt.transaction_id, lt.is_fraud AS label, v.score
       FROM lt JOIN valid v USING (transaction_id) WHERE v.model_version IN ('gbt_2026_10', 'gbt_2026_12')),
both_ids AS (SELECT transaction_id FROM x0 GROUP BY 1 HAVING count(DISTINCT g) = 2),
x AS (SELECT * FROM x0 WHERE transaction_id IN (SELECT transaction_id FROM both_ids)),
h AS (SELECT g, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM x GROUP BY g, score),""" + HISTOGRAM_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY g ORDER BY score DESC, transaction_id) AS rk FROM x),
t AS (SELECT g, sum(label) FILTER (WHERE rk <= ceil(0.01 * (SELECT count(*) FROM both_ids))) AS top_fraud
      FROM ranked GROUP BY g)
SELECT m.g AS model_version, P + N AS rows,
       CASE WHEN P > 0 AND N > 0 THEN auc2 / (2.0 * P * N) END AS roc_auc,
       CASE WHEN P > 0 THEN ap / P END AS average_precision,
       CASE WHEN P > 0 THEN coalesce(top_fraud, 0) / P::DOUBLE ELSE 0 END AS recall_at_1pct
FROM m JOIN t USING (g)"""


# ------------------------------------------------------------------ decisions

def three_tier_decision(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                        low: float = 0.2, high: float = 0.7) -> DataFrame:
    """Approve / review / block for every transaction with a valid latest score."""
    D.check_tiers(low, high)
    s = latest_scores(read_table(spark, data_dir, SCORES), version)
    dec = D.tier(F.col("score"), low, high)
    return s.select(ID, "score", dec.alias("decision"), D.tier_code(dec).alias("code"))


THREE_TIER_DECISION_SQL = f"""WITH {LATEST_SCORES_SQL.strip()}
SELECT transaction_id, score,
       CASE WHEN score >= 0.7 THEN 'block' WHEN score >= 0.2 THEN 'review' ELSE 'approve' END AS decision,
       CASE WHEN score >= 0.7 THEN 1 WHEN score >= 0.2 THEN -1 ELSE 0 END AS code
FROM valid WHERE model_version = 'gbt_2026_10'"""


def binary_decision(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                    threshold: float = 0.5) -> DataFrame:
    """0/1 prediction at ``score >= threshold`` per transaction with a valid latest score."""
    s = latest_scores(read_table(spark, data_dir, SCORES), version)
    return s.select(ID, (F.col("score") >= threshold).cast("int").alias("prediction"))


BINARY_DECISION_SQL = f"""WITH {LATEST_SCORES_SQL.strip()}
SELECT transaction_id, CAST(score >= 0.5 AS INTEGER) AS prediction
FROM valid WHERE model_version = 'gbt_2026_10'"""


def _rates(spark, data_dir, version, low, high, by=None) -> DataFrame:
    return D.tier_rates(D.tier_counts(_scored(spark, data_dir, version, ["transaction_dt"] if by else []),
                                      low, high, by=by))


def three_tier_metrics(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                       low: float = 0.2, high: float = 0.7) -> DataFrame:
    """Tier rates, fraud caught per tier, capture, false-decline and reviewed-legit rates."""
    r = _rates(spark, data_dir, version, low, high)
    return r.select("approve_rate", "review_rate", "block_rate", "fraud_approved", "fraud_reviewed",
                    "fraud_blocked", "capture_rate", "false_decline_rate", "legit_review_rate")


TIER_COUNTS_SQL = SCORED_SQL + """,
k AS (SELECT count(*) AS nr,
             count(*) FILTER (WHERE score < 0.2) AS approved,
             count(*) FILTER (WHERE score >= 0.2 AND score < 0.7) AS reviewed,
             count(*) FILTER (WHERE score >= 0.7) AS blocked,
             count(*) FILTER (WHERE score < 0.2 AND label = 1) AS fraud_approved,
             count(*) FILTER (WHERE score >= 0.2 AND score < 0.7 AND label = 1) AS fraud_reviewed,
             count(*) FILTER (WHERE score >= 0.7 AND label = 1) AS fraud_blocked,
             count(*) FILTER (WHERE score >= 0.2 AND score < 0.7 AND label <> 1) AS legit_reviewed,
             count(*) FILTER (WHERE score >= 0.7 AND label <> 1) AS legit_blocked,
             greatest(count(*) FILTER (WHERE label = 1), 1)::DOUBLE AS P,
             greatest(count(*) FILTER (WHERE label <> 1), 1)::DOUBLE AS N
      FROM x)"""

THREE_TIER_METRICS_SQL = TIER_COUNTS_SQL + """
SELECT approved / nr::DOUBLE AS approve_rate, reviewed / nr::DOUBLE AS review_rate, blocked / nr::DOUBLE AS block_rate,
       fraud_approved, fraud_reviewed, fraud_blocked, fraud_blocked / P AS capture_rate,
       legit_blocked / N AS false_decline_rate, legit_reviewed / N AS legit_review_rate
FROM k"""


def decision_report(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                    low: float = 0.2, high: float = 0.7) -> DataFrame:
    """One (metric, value) row per figure of a three-tier policy, utility included."""
    r = _rates(spark, data_dir, version, low, high).withColumn("utility", D.utility())
    metrics = ["approve_rate", "review_rate", "block_rate", "approved", "reviewed", "blocked",
               "fraud_approved", "fraud_reviewed", "fraud_blocked", "capture_rate", "false_decline_rate",
               "legit_review_rate", "total_recall", "utility"]
    return r.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("kv")).select("kv.metric", "kv.value")


DECISION_REPORT_SQL = TIER_COUNTS_SQL + """,
r AS (SELECT *, reviewed / nr::DOUBLE AS review_rate, legit_blocked / N AS false_decline_rate FROM k)
SELECT metric, value FROM r, LATERAL (VALUES
  ('approve_rate', approved / nr::DOUBLE), ('review_rate', review_rate), ('block_rate', blocked / nr::DOUBLE),
  ('approved', approved::DOUBLE), ('reviewed', reviewed::DOUBLE), ('blocked', blocked::DOUBLE),
  ('fraud_approved', fraud_approved::DOUBLE), ('fraud_reviewed', fraud_reviewed::DOUBLE),
  ('fraud_blocked', fraud_blocked::DOUBLE), ('capture_rate', fraud_blocked / P),
  ('false_decline_rate', false_decline_rate), ('legit_review_rate', legit_reviewed / N),
  ('total_recall', (fraud_blocked + fraud_reviewed) / P),
  ('utility', 10 * fraud_blocked + 2 * fraud_reviewed - 200 * false_decline_rate - 50 * review_rate)
) AS t(metric, value)"""


def policy_utility(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION, low: float = 0.2,
                   high: float = 0.7, w_fraud_blocked: float = 10.0, w_legit_blocked: float = -2.0,
                   w_fraud_approved: float = -8.0, w_reviewed: float = -0.5) -> DataFrame:
    """Weighted utility of the tier outcomes."""
    c = D.tier_counts(_scored(spark, data_dir, version), low, high)
    return c.select(D.policy_utility(c, w_fraud_blocked, w_legit_blocked, w_fraud_approved, w_reviewed)
                    .cast("double").alias("utility"))


POLICY_UTILITY_SQL = TIER_COUNTS_SQL + """
SELECT (10 * fraud_blocked - 2 * legit_blocked - 8 * fraud_approved - 0.5 * reviewed)::DOUBLE AS utility FROM k"""


def weekly_decision_backtest(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                             low: float = 0.2, high: float = 0.7) -> DataFrame:
    """Per week of transaction time: rows, fraud, block and review rates, recall, false declines."""
    df = _scored(spark, data_dir, version, ["transaction_dt"]).withColumn(
        "week", F.floor(F.col("transaction_dt") / 604800).cast("long"))
    r = D.tier_rates(D.tier_counts(df, low, high, by=["week"]))
    return r.select("week", "rows", F.col("P").alias("fraud"), "block_rate", "review_rate", "total_recall",
                    "false_decline_rate")


WEEKLY_DECISION_BACKTEST_SQL = SCORED_SQL + """
SELECT floor(transaction_dt / 604800)::BIGINT AS week, count(*) AS rows,
       count(*) FILTER (WHERE label = 1) AS fraud,
       count(*) FILTER (WHERE score >= 0.7) / count(*)::DOUBLE AS block_rate,
       count(*) FILTER (WHERE score >= 0.2 AND score < 0.7) / count(*)::DOUBLE AS review_rate,
       count(*) FILTER (WHERE score >= 0.2 AND label = 1)
         / greatest(count(*) FILTER (WHERE label = 1), 1)::DOUBLE AS total_recall,
       count(*) FILTER (WHERE score >= 0.7 AND label <> 1)
         / greatest(count(*) FILTER (WHERE label <> 1), 1)::DOUBLE AS false_decline_rate
FROM x GROUP BY 1"""


# ------------------------------------------------------------------ threshold searches

def best_threshold(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                   metric: str = "f_beta", beta: float = 2.0) -> DataFrame:
    """The even-grid threshold that maximises F-beta (or f1 / precision / recall)."""
    return D.best_threshold(_scored(spark, data_dir, version), metric=metric, beta=beta)


_GRID_0199 = ", ".join(repr(x) for x in D.even_grid(0.01, 0.99, 100))

BEST_THRESHOLD_SQL = SCORED_SQL + f""",
g AS (SELECT unnest([{_GRID_0199}]::DOUBLE[]) AS t),
c AS (SELECT t, count(*) FILTER (WHERE score >= t AND label = 1) AS tp,
             count(*) FILTER (WHERE score >= t AND label <> 1) AS fp,
             (SELECT count(*) FILTER (WHERE label = 1) FROM x) AS P
      FROM g, x GROUP BY t),
r AS (SELECT t, CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0 END AS p,
                CASE WHEN P > 0 THEN tp / P::DOUBLE ELSE 0 END AS r FROM c)
SELECT t AS threshold, 5 * p * r / (4 * p + r + 1e-10) AS value FROM r
ORDER BY value DESC, t LIMIT 1"""


def _validation_scores(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Validation rows of the four-way time split, with their latest valid score."""
    txn = read_table(spark, data_dir, LABELLED)
    pos = split_positions(txn).frame.where(F.col("split") == "validation").select(ID)
    return _scored(spark, data_dir, version).join(pos, ID, "left_semi")


def thresholds_balanced(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Review / block thresholds fitted on validation scores (balanced objective within caps)."""
    return D.thresholds_balanced(_validation_scores(spark, data_dir, version))


_LEVELS_5_95 = ", ".join(repr(x) for x in D.quantile_levels_5_95())

SPLIT_SQL = f"""
lt AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
pos AS (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS r,
               count(*) OVER () AS n_all FROM lt),
sp AS (SELECT *, CASE WHEN r < floor(0.7::DOUBLE * n_all) THEN 'train'
                      WHEN r < floor(0.85::DOUBLE * n_all) THEN 'validation'
                      WHEN r < floor(0.925::DOUBLE * n_all) THEN 'calibration'
                      ELSE 'test' END AS split FROM pos)"""

PAIRS_SQL = """
cand AS (SELECT DISTINCT round(unnest(quantile_cont(score, [{levels}])), 12) AS c FROM x),
ge AS (SELECT c, count(*) FILTER (WHERE score >= c AND label = 1) AS pge,
              count(*) FILTER (WHERE score >= c AND label <> 1) AS nge FROM cand, x GROUP BY c),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label <> 1) AS N FROM x),
pairs AS (SELECT lo.c AS low, hi.c AS high,
                 lo.pge / P::DOUBLE AS recall, hi.nge / N::DOUBLE AS false_decline,
                 (lo.pge + lo.nge - hi.pge - hi.nge) / (P + N)::DOUBLE AS review_rate
          FROM ge lo JOIN ge hi ON lo.c < hi.c, tot)""".replace("{levels}", _LEVELS_5_95)

THRESHOLDS_BALANCED_SQL = f"""WITH {SPLIT_SQL.strip()},
{LATEST_SCORES_SQL.strip()},
x AS (SELECT sp.is_fraud AS label, v.score FROM sp JOIN valid v USING (transaction_id)
      WHERE v.model_version = 'gbt_2026_10' AND sp.split = 'validation'),
{PAIRS_SQL.strip()},
o AS (SELECT *, 100 * recall - 400 * false_decline - 50 * review_rate AS objective,
             review_rate <= 0.25 AND false_decline <= 0.025 AS constraints_met FROM pairs)
SELECT low, high, objective, constraints_met FROM o
ORDER BY constraints_met DESC, objective DESC, low, high LIMIT 1"""


def thresholds_max_recall(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Highest-recall (low, high) on the quantile grid within recall, review and decline caps."""
    return D.thresholds_max_recall(_scored(spark, data_dir, version))


THRESHOLDS_MAX_RECALL_SQL = SCORED_SQL + "," + PAIRS_SQL + """,
best AS (SELECT low, high, recall, review_rate, true AS feasible FROM pairs
         WHERE recall >= 0.6 AND review_rate <= 0.2 AND false_decline <= 0.02
         ORDER BY recall DESC, review_rate, low, high LIMIT 1)
SELECT b.low, b.high, b.recall, b.review_rate, coalesce(b.feasible, false) AS feasible
FROM (SELECT 1) one LEFT JOIN best b ON true"""


def thresholds_min_cost(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """(low, high) minimising fraud-loss cost under a 2% false-decline cap."""
    return D.thresholds_min_cost(_scored(spark, data_dir, version))


_LEVELS_0_1_200 = ", ".join(repr(x) for x in D.even_grid(0.0, 1.0, 200))

THRESHOLDS_MIN_COST_SQL = SCORED_SQL + f""",
y AS (SELECT least(greatest(score, 1e-8), 1 - 1e-8) AS score, label FROM x),
d AS (SELECT DISTINCT score FROM y),
cand AS (SELECT score AS c FROM d WHERE (SELECT count(*) FROM d) <= 200
         UNION
         SELECT DISTINCT round(unnest(quantile_cont(score, [{_LEVELS_0_1_200}])), 12) FROM d
         WHERE (SELECT count(*) FROM d) > 200),
ge AS (SELECT c, count(*) FILTER (WHERE score >= c AND label = 1) AS pge,
              count(*) FILTER (WHERE score >= c AND label <> 1) AS nge FROM cand, y GROUP BY c),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label <> 1) AS N FROM y),
pairs AS (SELECT lo.c AS low, hi.c AS high,
                 (10.0 * (P - hi.pge) + hi.nge + 0.25 * (lo.pge + lo.nge - hi.pge - hi.nge))::DOUBLE AS cost,
                 hi.nge / N::DOUBLE AS false_decline
          FROM ge lo JOIN ge hi ON lo.c < hi.c, tot),
best AS (SELECT low, high, cost FROM pairs WHERE false_decline <= 0.02 ORDER BY cost, low, high LIMIT 1)
SELECT b.low, b.high, b.cost FROM (SELECT 1) one LEFT JOIN best b ON true"""


# ------------------------------------------------------------------ score log checks

def validate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: coverage of the labelled transactions and quality of their latest scores."""
    txn = distinct_by_id(read_table(spark, data_dir, LABELLED).select(ID, LABEL))
    latest = latest_scores(read_table(spark, data_dir, SCORES), None, keep_missing=True)
    versions = latest.select("model_version").distinct()
    labelled = txn.agg(F.count(F.lit(1)).alias("labelled"),
                       F.bool_and(F.coalesce(F.col(LABEL).isin(0, 1), F.lit(False))).alias("labels_ok"))
    j = txn.select(ID).join(latest, ID, "inner")
    s = F.col("score")
    missing = is_missing(s)
    per = j.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(missing).alias("missing_score"),
        F.count_if(~missing & ((s < 0) | (s > 1))).alias("out_of_range"),
        F.coalesce(F.bool_and(F.when(~missing, s.isin(0.0, 1.0))), F.lit(True)).alias("binary_only"),
        F.count_if(F.col("score_rows") > 1).alias("rescored"),
    )
    out = versions.join(per, "model_version", "left").withColumn("_k", F.lit(1)).join(
        labelled.withColumn("_k", F.lit(1)), "_k").drop("_k")
    return out.select("model_version", "labelled", F.coalesce("scored", F.lit(0)).alias("scored"),
                      F.coalesce("missing_score", F.lit(0)).alias("missing_score"),
                      F.coalesce("out_of_range", F.lit(0)).alias("out_of_range"),
                      F.coalesce("binary_only", F.lit(True)).alias("binary_only"),
                      F.coalesce("rescored", F.lit(0)).alias("rescored"), "labels_ok")


VALIDATE_SCORES_SQL = f"""WITH {DISTINCT_TXN_SQL.strip()},
{LATEST_SCORES_SQL.strip()}
SELECT l.model_version, (SELECT count(*) FROM lt) AS labelled, count(*) AS scored,
       count(*) FILTER (WHERE score IS NULL OR isnan(score)) AS missing_score,
       count(*) FILTER (WHERE NOT (score IS NULL OR isnan(score)) AND (score < 0 OR score > 1)) AS out_of_range,
       coalesce(bool_and(score IN (0, 1)) FILTER (WHERE NOT (score IS NULL OR isnan(score))), true) AS binary_only,
       count(*) FILTER (WHERE n_rows > 1) AS rescored,
       (SELECT coalesce(bool_and(coalesce(is_fraud IN (0, 1), false)), true) FROM lt) AS labels_ok
FROM latest l JOIN lt USING (transaction_id) GROUP BY l.model_version"""


def template_align(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                   path: str | None = None) -> DataFrame:
    """Template rows in ``row_pos`` order with the latest score of each id (null if none), also written as CSV under ``path``."""
    tpl = read_table(spark, data_dir, TEMPLATE).select("row_pos", ID)
    s = latest_scores(read_table(spark, data_dir, SCORES), version).select(ID, F.col("score").alias(LABEL))
    out = tpl.join(s, ID, "left").select("row_pos", ID, LABEL)
    write_submission(out, path or scratch_path(spark, "template-csv"))
    return out.orderBy("row_pos")


TEMPLATE_ALIGN_SQL = f"""WITH {LATEST_SCORES_SQL.strip()}
SELECT t.row_pos, t.transaction_id, v.score AS is_fraud
FROM score_template t LEFT JOIN valid v ON v.transaction_id = t.transaction_id AND v.model_version = 'gbt_2026_10'
ORDER BY t.row_pos"""
