"""Jobs around the people and versions behind a decision: the analysts' daily queue and shadow runs of a new model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import rules as R
from ..operators.decisions import check_tiers, tier
from ..sources.tables import (AMOUNT, CARD, CHALLENGER_VERSION, DEFAULT_VERSION, ID, LABEL, SCORES, TIME, UNLABELLED,
                              distinct_by_id, read_table, transactions)
from .rules import rule_input

DAY = 86_400


def _number(name: str) -> Column:
    """The column with NaN as null."""
    return F.nanvl(F.col(name), F.lit(None).cast("double")).alias(name)


def _scores_by_version(spark: SparkSession, data_dir: str, **versions: str) -> DataFrame:
    """One row per transaction with the latest score of each version, under the argument's name; no number is null.

    Of several scores made at the same time the highest counts. All versions share one aggregation.
    """
    log = read_table(spark, data_dir, SCORES).where(F.col("model_version").isin(*versions.values()))
    last = [F.max(F.when(F.col("model_version") == version, F.struct("scored_at", "score")))["score"].alias(name)
            for name, version in versions.items()]
    return log.select(ID, "model_version", "scored_at", _number("score")).groupBy(ID).agg(*last)


def shadow_run(spark: SparkSession, data_dir: str, current: str = DEFAULT_VERSION, candidate: str = CHALLENGER_VERSION,
               low: float = 0.2, high: float = 0.7, hours: int = 48) -> DataFrame:
    """How often, and over what amounts, a candidate model decides unlike the current one on unlabelled traffic.

    One row per period of ``hours`` and pair of decisions that occurs. A version without a usable score decides 'none'.
    """
    check_tiers(low, high)
    txn = distinct_by_id(read_table(spark, data_dir, UNLABELLED).select(ID, TIME, AMOUNT))
    both = txn.join(_scores_by_version(spark, data_dir, old=current, new=candidate), ID, "left")
    decided = [F.when(F.col(v).isNull(), "none").otherwise(tier(F.col(v), low, high)).alias(f"{v}_decision") for v in ("old", "new")]
    return both.groupBy(F.floor(F.col(TIME) / (3600 * hours)).alias("period"), *decided).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("amount"))


def review_queue(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION, low: float = 0.2, high: float = 0.7,
                 capacity_percent: int = 20) -> DataFrame:
    """Each day's transactions for manual review, most suspicious first, with the rules that fired and the card's history.

    ``in_capacity`` marks those within ``capacity_percent`` of the day's transactions. Positions are counted per
    score first and then within a score, so no task has to sort a whole day.
    """
    check_tiers(low, high)
    txn = rule_input(spark, data_dir, UNLABELLED)
    txn = txn.withColumns({c: _number(c) for c in (AMOUNT, "card3", "addr2")}).withColumn("day", F.floor(F.col(TIME) / DAY))
    scores = _scores_by_version(spark, data_dir, score=version).where((F.col("score") >= low) & (F.col("score") < high))
    queued = R.evaluate(txn, R.default_rules()).join(scores, ID).select(
        "day", ID, "score", AMOUNT, F.col("fired").alias("reasons"), CARD)

    days = distinct_by_id(read_table(spark, data_dir, UNLABELLED).select(ID, TIME)).select(ID, F.floor(F.col(TIME) / DAY).alias("day"))
    per_score = days.join(scores, ID, "left").groupBy("day", "score").agg(F.count(F.lit(1)).alias("_n"))
    day = Window.partitionBy("day")
    before = per_score.select("day", "score", F.sum("_n").over(day).alias("_of_day"),
                              (F.sum("_n").over(day.orderBy(F.desc_nulls_last("score"))) - F.col("_n")).alias("_before"))

    among_equals = Window.partitionBy("day", "score").orderBy(F.desc_nulls_last(AMOUNT), ID)
    placed = queued.join(before, ["day", "score"]).withColumn("position", F.col("_before") + F.row_number().over(among_equals))
    cards = transactions(spark, data_dir).groupBy(CARD).agg(F.count(F.lit(1)).alias("card_rows"), F.avg(LABEL).alias("card_fraud_rate"))
    return placed.join(cards, CARD, "left").select(
        "day", "position", ID, "score", AMOUNT, (100 * F.col("position") <= capacity_percent * F.col("_of_day")).alias("in_capacity"),
        "reasons", "card_rows", "card_fraud_rate")


# The latest score of each transaction and version; NaN is no number.
LAST_NUMBER_SQL = """
ls AS (SELECT transaction_id, model_version, CASE WHEN NOT isnan(score) THEN score END AS score FROM model_scores
       QUALIFY row_number() OVER (PARTITION BY transaction_id, model_version
                                  ORDER BY scored_at DESC, CASE WHEN NOT isnan(score) THEN score END DESC NULLS LAST) = 1),
u AS (SELECT * FROM txn_unscored QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)"""

SHADOW_RUN_SQL = f"""WITH {LAST_NUMBER_SQL.strip()},
d AS (SELECT u.transaction_dt // 172800 AS period, transaction_amt,
        CASE WHEN o.score IS NULL THEN 'none' WHEN o.score >= 0.7 THEN 'block' WHEN o.score >= 0.2 THEN 'review'
             ELSE 'approve' END AS old_decision,
        CASE WHEN n.score IS NULL THEN 'none' WHEN n.score >= 0.7 THEN 'block' WHEN n.score >= 0.2 THEN 'review'
             ELSE 'approve' END AS new_decision
      FROM u LEFT JOIN ls o ON o.transaction_id = u.transaction_id AND o.model_version = 'gbt_2026_10'
             LEFT JOIN ls n ON n.transaction_id = u.transaction_id AND n.model_version = 'gbt_2026_12')
SELECT period, old_decision, new_decision, count(*) AS rows, coalesce(sum(transaction_amt), 0) AS amount
FROM d GROUP BY ALL"""

REVIEW_QUEUE_SQL = f"""WITH {LAST_NUMBER_SQL.strip()},
h AS (SELECT *, count(*) OVER (PARTITION BY card1 ORDER BY transaction_dt RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)
             - count(*) OVER (PARTITION BY card1, transaction_dt)
             + row_number() OVER (PARTITION BY card1, transaction_dt ORDER BY transaction_id) - 1 AS earlier,
             count(*) OVER (PARTITION BY transaction_dt // 86400) AS of_day FROM u),
f AS (SELECT h.*, lower(device_info) AS device, s.score,
             row_number() OVER (PARTITION BY transaction_dt // 86400
                                ORDER BY s.score DESC, transaction_amt DESC NULLS LAST, transaction_id) AS position
      FROM h LEFT JOIN txn_identity USING (transaction_id) JOIN ls s USING (transaction_id)
      WHERE s.model_version = 'gbt_2026_10' AND s.score >= 0.2 AND s.score < 0.7),
c AS (SELECT card1, count(*) AS card_rows, avg(is_fraud) AS card_fraud_rate
      FROM (SELECT DISTINCT transaction_id, card1, is_fraud FROM card_txn) GROUP BY card1)
SELECT transaction_dt // 86400 AS day, position, transaction_id, score, transaction_amt, 5 * position <= of_day AS in_capacity,
       list_filter([CASE WHEN transaction_amt > 1000 THEN 'high_amount' END,
                    CASE WHEN card3 <> addr2 AND transaction_amt > 500 THEN 'cross_border' END,
                    CASE WHEN earlier > 10 THEN 'velocity' END,
                    CASE WHEN device IS NULL AND p_emaildomain IS NULL THEN 'missing_identity' END,
                    CASE WHEN regexp_matches(device, 'unknown|root|debug|test') THEN 'suspicious_device' END],
                   lambda x: x IS NOT NULL) AS reasons, card_rows, card_fraud_rate
FROM f LEFT JOIN c USING (card1)"""
