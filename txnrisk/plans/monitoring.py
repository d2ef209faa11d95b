"""Drift and monitoring jobs: PSI, label-free business metrics, performance trend,
and an adversarial check between the labelled and unlabelled periods."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import numeric_columns
from ..operators.drift import PSI_LEVELS, psi_by_column, severity
from ..operators.order import chronological_positions, hash_sample
from ..operators.ranking import ranking_summary
from ..sources.tables import (AMOUNT, DEFAULT_VERSION, ID, LABELLED, SCORES, TIME, UNLABELLED,
                              latest_scores, read_table, transactions)
from .evaluation import LATEST_SCORES_SQL, SCORED_SQL, _scored


def _periods(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return transactions(spark, data_dir, LABELLED), transactions(spark, data_dir, UNLABELLED)


def psi_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of transaction amounts, labelled period as reference, unlabelled as current."""
    ref, cur = _periods(spark, data_dir)
    return psi_by_column(ref.select(AMOUNT), cur.select(AMOUNT), [AMOUNT]).select("psi")


def _psi_sql(col: str) -> str:
    levels = ", ".join(repr(x) for x in PSI_LEVELS)
    return f"""
r_{col} AS (SELECT {col}::DOUBLE AS v FROM r WHERE {col} IS NOT NULL AND NOT isnan({col}::DOUBLE)),
c_{col} AS (SELECT {col}::DOUBLE AS v FROM c WHERE {col} IS NOT NULL AND NOT isnan({col}::DOUBLE)),
e_{col} AS (SELECT list_sort(list_distinct(quantile_cont(v, [{levels}]))) AS e FROM r_{col}),
b_{col} AS (SELECT unnest(range(0, len(e) + 1)) AS bin FROM e_{col}),
rb_{col} AS (SELECT len(list_filter(e, lambda x: x <= v)) AS bin, count(*) AS k FROM r_{col}, e_{col} GROUP BY 1),
cb_{col} AS (SELECT len(list_filter(e, lambda x: x <= v)) AS bin, count(*) AS k FROM c_{col}, e_{col} GROUP BY 1),
s_{col} AS (SELECT (coalesce(rb.k, 0) + 1e-10) / ((SELECT count(*) FROM r_{col}) + 1e-10) AS rs,
                   (coalesce(cb.k, 0) + 1e-10) / ((SELECT count(*) FROM c_{col}) + 1e-10) AS cs
            FROM b_{col} b LEFT JOIN rb_{col} rb USING (bin) LEFT JOIN cb_{col} cb USING (bin)),
p_{col} AS (SELECT '{col}' AS "column",
                   CASE WHEN (SELECT count(*) FROM r_{col}) = 0 OR (SELECT count(*) FROM c_{col}) = 0 THEN 0
                        ELSE (SELECT sum((cs - rs) * ln(cs / rs)) FROM s_{col}) END AS psi)"""


_PERIODS_SQL = """r AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
c AS (SELECT * FROM txn_unscored QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)"""

PSI_SQL = f"WITH {_PERIODS_SQL},{_psi_sql('transaction_amt')}\nSELECT psi FROM p_transaction_amt"


def _shared_numeric(ref: DataFrame, cur: DataFrame, exclude: tuple[str, ...]) -> list[str]:
    cur_cols = set(numeric_columns(cur))
    return [c for c in numeric_columns(ref, exclude) if c in cur_cols]


def feature_drift(spark: SparkSession, data_dir: str, threshold: float = 0.25) -> DataFrame:
    """PSI, drifted flag and severity for every numeric column shared by both periods."""
    ref, cur = _periods(spark, data_dir)
    cols = _shared_numeric(ref, cur, (ID,))
    p = psi_by_column(ref, cur, cols)
    return p.select("column", "psi", (F.col("psi") >= threshold).alias("drifted"), severity(F.col("psi")).alias("severity"))


def top_drifted_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` numeric features with the highest PSI (rank 1 highest, ties by name)."""
    ref, cur = _periods(spark, data_dir)
    cols = _shared_numeric(ref, cur, (ID, TIME))
    p = psi_by_column(ref, cur, cols)
    top = p.orderBy(F.col("psi").desc(), "column").limit(k)
    # At most k rows: the single-partition window is bounded by the report size.
    return top.select(F.row_number().over(Window.orderBy(F.col("psi").desc(), "column")).cast("int").alias("rank"),
                      "column", "psi")


def _drift_sql_columns(exclude: set[str]) -> list[str]:
    base = ["transaction_dt", "transaction_amt", "card1", "card2", "card3", "card5", "addr1", "addr2", "dist1"]
    base += [f"c{i}" for i in range(1, 9)] + [f"d{i}" for i in range(1, 7)] + [f"v{i}" for i in range(1, 13)]
    return [c for c in base if c not in exclude]


def _drift_sql(cols: list[str], select: str) -> str:
    parts = ",".join(_psi_sql(c) for c in cols)
    union = "\nUNION ALL ".join(f"SELECT * FROM p_{c}" for c in cols)
    return f"WITH {_PERIODS_SQL},{parts},\nallp AS ({union})\n{select}"


FEATURE_DRIFT_SQL = _drift_sql(_drift_sql_columns(set()), """SELECT "column", psi, psi >= 0.25 AS drifted,
       CASE WHEN psi < 0.10 THEN 'low' WHEN psi < 0.25 THEN 'medium' ELSE 'high' END AS severity FROM allp""")

TOP_DRIFTED_FEATURES_SQL = _drift_sql(_drift_sql_columns({"transaction_dt"}), """SELECT
       (row_number() OVER (ORDER BY psi DESC, "column"))::INTEGER AS rank, "column", psi
FROM allp ORDER BY psi DESC, "column" LIMIT 10""")


def performance_trend(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                      block_size: int = 1000) -> DataFrame:
    """Average precision per full block of consecutive scored rows in time order, plus
    the overall value (block -1) and, with two or more blocks, their mean (-2) and population std (-3)."""
    df = _scored(spark, data_dir, version, [TIME])
    p = chronological_positions(df)
    full = (p.n // block_size) * block_size
    blocks = (df.join(p.frame.select(ID, "r"), ID).where(F.col("r") < full)
              .withColumn("block", F.floor(F.col("r") / block_size).cast("long")))
    per = ranking_summary(blocks, ["block"]).select("block", "average_precision")
    overall = ranking_summary(df, []).select(F.lit(-1).cast("long").alias("block"), "average_precision")
    out = per.unionByName(overall)
    if p.n // block_size >= 2:
        stats = per.agg(F.avg("average_precision").alias("m"), F.stddev_pop("average_precision").alias("s"))
        out = out.unionByName(stats.select(F.lit(-2).cast("long").alias("block"), F.col("m").alias("average_precision")))
        out = out.unionByName(stats.select(F.lit(-3).cast("long").alias("block"), F.col("s").alias("average_precision")))
    return out


PERFORMANCE_TREND_SQL = SCORED_SQL + """,
o AS (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS r, count(*) OVER () AS n FROM x),
b AS (SELECT floor(r / 1000)::BIGINT AS g, score, label FROM o WHERE r < (n // 1000) * 1000
      UNION ALL SELECT -1, score, label FROM o),
h AS (SELECT g, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM b GROUP BY g, score),
c AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn FROM h
      WINDOW w AS (PARTITION BY g ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
m AS (SELECT g AS block, CASE WHEN sum(pos) > 0 THEN sum(pos * cp / (cp + cn)) / sum(pos) END AS average_precision
      FROM c GROUP BY g)
SELECT * FROM m
UNION ALL SELECT -2, avg(average_precision) FROM m WHERE block >= 0 HAVING count(*) >= 2
UNION ALL SELECT -3, stddev_pop(average_precision) FROM m WHERE block >= 0 HAVING count(*) >= 2"""


def business_monitor(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                     threshold: float = 0.5) -> DataFrame:
    """Per calendar day of scoring: volume, approval and decline rates, mean / max / min score."""
    s = latest_scores(read_table(spark, data_dir, SCORES), version)
    return s.groupBy(F.to_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.avg((F.col("score") < threshold).cast("double")).alias("approval_rate"),
        F.avg((F.col("score") >= threshold).cast("double")).alias("decline_rate"),
        F.avg("score").alias("mean_score"), F.max("score").alias("max_score"), F.min("score").alias("min_score"))


BUSINESS_MONITOR_SQL = f"""WITH {LATEST_SCORES_SQL.strip()}
SELECT scored_at::DATE AS day, count(*) AS total, avg((score < 0.5)::INTEGER) AS approval_rate,
       avg((score >= 0.5)::INTEGER) AS decline_rate, avg(score) AS mean_score, max(score) AS max_score,
       min(score) AS min_score
FROM valid WHERE model_version = 'gbt_2026_10' GROUP BY 1"""


def monitoring_report(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Feature drift, label-free daily business metrics and the labelled performance trend as
    (section, key, metric, value) rows."""
    drift = feature_drift(spark, data_dir).select(
        F.lit("feature_drift").alias("section"), F.col("column").alias("key"),
        F.lit("psi").alias("metric"), F.col("psi").alias("value"))
    biz = business_monitor(spark, data_dir, version)
    biz_long = biz.select(F.col("day").cast("string").alias("key"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("total", "approval_rate", "decline_rate", "mean_score", "max_score", "min_score")])).alias("kv"))
    biz_long = biz_long.select(F.lit("business").alias("section"), "key", "kv.metric", "kv.value")
    trend = performance_trend(spark, data_dir, version).select(
        F.lit("performance").alias("section"), F.col("block").cast("string").alias("key"),
        F.lit("average_precision").alias("metric"), F.col("average_precision").alias("value"))
    return drift.unionByName(biz_long).unionByName(trend)


def adversarial_validation(spark: SparkSession, data_dir: str, cap: int = 20_000, seed: int = 42) -> DataFrame:
    """Can a balanced logistic regression tell the two periods apart? In-sample ROC-AUC, side sizes
    and the ten largest absolute coefficients under their features' names."""
    ref, cur = _periods(spark, data_dir)
    cols = _shared_numeric(ref, cur, (ID, TIME))

    def side(df: DataFrame, label: int) -> DataFrame:
        pick = hash_sample(df, cap, seed)
        clean = [F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")) | (F.abs(F.col(c)) == math.inf),
                        0.0).otherwise(F.col(c).cast("double")).alias(c) for c in cols]
        return pick.select(F.lit(label).cast("double").alias("label"), *clean)

    data = side(ref, 0).unionByName(side(cur, 1))
    counts = {r["label"]: r["count"] for r in data.groupBy("label").count().collect()}
    n0, n1 = counts.get(0.0, 0), counts.get(1.0, 0)
    n = n0 + n1
    w0, w1 = (n / (2 * n0) if n0 else 0.0), (n / (2 * n1) if n1 else 0.0)
    data = data.withColumn("w", F.when(F.col("label") == 1, w1).otherwise(w0))
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(data)
    lr = LogisticRegression(weightCol="w", regParam=1.0 / max(n, 1), elasticNetParam=0.0, maxIter=200,
                            standardization=False)
    model = lr.fit(vec)
    scored = model.transform(vec).select("label", F.element_at(vector_to_array("probability"), 2).alias("score"))
    auc = ranking_summary(scored, []).select(F.lit("roc_auc").alias("item"), F.col("roc_auc").alias("value"))
    coefs = sorted(zip(cols, model.coefficients.toArray().tolist()), key=lambda t: (-abs(t[1]), t[0]))[:10]
    rest = spark.createDataFrame(
        [("source_rows", float(n0)), ("target_rows", float(n1))] + [(c, float(v)) for c, v in coefs],
        "item string, value double")
    return auc.unionByName(rest)
