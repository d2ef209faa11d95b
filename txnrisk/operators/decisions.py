"""Approve / review / block decisions and the threshold searches that choose them.

A threshold search never rescans the data per candidate. Rows are bucketed once
by how many grid values they reach (a JVM binary search over a literal grid),
labels are counted per bucket, and suffix sums over at most ``len(grid) + 1``
buckets give the positives and negatives at or above every grid value. Each
(low, high) pair's metrics are then differences of two such counts, evaluated
on a grid-sized table with the tie-break in the ``orderBy``.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranking import safe_div

BLOCK, REVIEW, APPROVE = "block", "review", "approve"
CANDIDATE_DECIMALS = 12


def check_tiers(low: float, high: float) -> None:
    if not (0 <= low < high <= 1):
        raise ValueError(f"thresholds must satisfy 0 <= low < high <= 1, got {low}, {high}")


def tier(score: Column, low: float, high: float) -> Column:
    """Decision name: block at ``>= high``, review at ``>= low``, else approve."""
    return (F.when(score >= F.lit(high), F.lit(BLOCK))
            .when(score >= F.lit(low), F.lit(REVIEW))
            .otherwise(F.lit(APPROVE)))


def tier_code(decision: Column) -> Column:
    """1 for block, -1 for review, 0 for approve."""
    return F.when(decision == BLOCK, 1).when(decision == REVIEW, -1).otherwise(0).cast("int")


def tier_counts(df: DataFrame, low: float, high: float, score: str = "score", label: str = "label",
                by: list[str] | None = None) -> DataFrame:
    """Per group: rows and fraud in each tier, plus P and N. One map-side-combined aggregate."""
    check_tiers(low, high)
    s, y = F.col(score), F.col(label) == 1
    blk = s >= F.lit(high)
    rev = (s >= F.lit(low)) & ~blk
    app = ~(s >= F.lit(low))
    return df.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(app).alias("approved"), F.count_if(rev).alias("reviewed"), F.count_if(blk).alias("blocked"),
        F.count_if(app & y).alias("fraud_approved"), F.count_if(rev & y).alias("fraud_reviewed"),
        F.count_if(blk & y).alias("fraud_blocked"),
        F.count_if(rev & ~y).alias("legit_reviewed"), F.count_if(blk & ~y).alias("legit_blocked"),
        F.count_if(y).alias("P"), F.count_if(~y).alias("N"),
    )


def tier_rates(counts: DataFrame) -> DataFrame:
    """Adds rates; P and N are floored at 1 as divisors."""
    p = F.greatest(F.col("P"), F.lit(1)).cast("double")
    n = F.greatest(F.col("N"), F.lit(1)).cast("double")
    rows = F.col("rows").cast("double")
    return counts.select(
        "*",
        safe_div(F.col("approved"), rows).alias("approve_rate"),
        safe_div(F.col("reviewed"), rows).alias("review_rate"),
        safe_div(F.col("blocked"), rows).alias("block_rate"),
        (F.col("fraud_blocked") / p).alias("capture_rate"),
        (F.col("legit_blocked") / n).alias("false_decline_rate"),
        (F.col("legit_reviewed") / n).alias("legit_review_rate"),
        ((F.col("fraud_blocked") + F.col("fraud_reviewed")) / p).alias("total_recall"),
    )


def utility() -> Column:
    """10 x blocked fraud + 2 x reviewed fraud - 200 x false-decline rate - 50 x review rate."""
    return (10 * F.col("fraud_blocked") + 2 * F.col("fraud_reviewed")
            - 200 * F.col("false_decline_rate") - 50 * F.col("review_rate"))


def policy_utility(counts: DataFrame, w_fraud_blocked: float = 10.0, w_legit_blocked: float = -2.0,
                   w_fraud_approved: float = -8.0, w_reviewed: float = -0.5) -> Column:
    """Weighted sum of tier outcomes (weights are per row)."""
    return (F.lit(w_fraud_blocked) * F.col("fraud_blocked") + F.lit(w_legit_blocked) * F.col("legit_blocked")
            + F.lit(w_fraud_approved) * F.col("fraud_approved") + F.lit(w_reviewed) * F.col("reviewed"))


# ---------------------------------------------------------------- grid counting

def even_grid(start: float, stop: float, num: int) -> list[float]:
    """``num`` evenly spaced values from ``start`` to ``stop`` inclusive (linspace)."""
    if num == 1:
        return [start]
    step = (stop - start) / (num - 1)
    vals = [i * step + start for i in range(num)]
    vals[-1] = stop
    return vals


def quantile_levels_5_95() -> list[float]:
    """The 100 evenly spaced quantile levels 0.05 .. 0.95 used for threshold candidates."""
    return even_grid(0.05, 0.95, 100)


def grid_suffix_counts(df: DataFrame, grid: list[float], score: str = "score",
                       label: str = "label") -> tuple[list[int], list[int], int, int]:
    """(pos_ge, neg_ge, P, N): positives and negatives with ``score >= grid[j]`` for each j.

    ``grid`` must be strictly increasing. The aggregate returns at most
    ``len(grid) + 1`` rows, the only data that reaches the driver.
    """
    splits = [-float("inf")] + [float(g) for g in grid] + [float("inf")]
    b = Bucketizer(splits=splits, inputCol="_s", outputCol="_b", handleInvalid="keep")
    binned = b.transform(df.select(F.col(score).cast("double").alias("_s"), F.col(label).alias("_y")))
    rows = binned.groupBy("_b").agg(F.count_if(F.col("_y") == 1).alias("p"),
                                    F.count_if(F.col("_y") != 1).alias("n")).collect()
    m = len(grid)
    pos_b, neg_b = [0] * (m + 1), [0] * (m + 1)
    for r in rows:
        i = int(r["_b"])
        pos_b[i] += r["p"]
        neg_b[i] += r["n"]
    pos_ge, neg_ge = [0] * m, [0] * m
    acc_p = acc_n = 0
    for j in range(m, 0, -1):  # bucket j holds grid[j-1] <= s < grid[j]
        acc_p += pos_b[j]
        acc_n += neg_b[j]
        pos_ge[j - 1], neg_ge[j - 1] = acc_p, acc_n
    return pos_ge, neg_ge, sum(pos_b), sum(neg_b)


def one_row_or_nulls(best: DataFrame) -> DataFrame:
    """Exactly one row: ``best``'s single row, or nulls when it is empty."""
    anchor = best.sparkSession.range(1).select(F.lit(1).alias("_k"))
    return anchor.join(best.withColumn("_k", F.lit(1)), "_k", "left").drop("_k")


def _array(values, typ: str) -> Column:
    return F.array(*[F.lit(v).cast(typ) for v in values])


def pair_table(spark: SparkSession, cands: list[float], pos_ge: list[int], neg_ge: list[int],
               P: int, N: int) -> DataFrame:
    """One row per candidate pair low < high with tier counts and rates (grid-sized)."""
    m = len(cands)
    c_arr, p_arr, n_arr = _array(cands, "double"), _array(pos_ge, "long"), _array(neg_ge, "long")
    pairs = (spark.range(max(m - 1, 0)).select((F.col("id") + 1).cast("int").alias("i"))
             .select("i", F.explode(F.sequence(F.col("i") + 1, F.lit(m))).alias("j")))
    at = F.element_at
    n_rows = float(P + N)
    out = pairs.select(
        at(c_arr, F.col("i")).alias("low"), at(c_arr, F.col("j")).alias("high"),
        at(p_arr, F.col("i")).alias("pos_ge_low"), at(n_arr, F.col("i")).alias("neg_ge_low"),
        at(p_arr, F.col("j")).alias("fraud_blocked"), at(n_arr, F.col("j")).alias("legit_blocked"),
    )
    out = out.withColumn("fraud_reviewed", F.col("pos_ge_low") - F.col("fraud_blocked"))
    out = out.withColumn("reviewed", F.col("pos_ge_low") + F.col("neg_ge_low")
                         - F.col("fraud_blocked") - F.col("legit_blocked"))
    return out.select(
        "*",
        safe_div(F.col("pos_ge_low"), F.lit(P)).alias("recall"),
        safe_div(F.col("legit_blocked"), F.lit(N)).alias("false_decline"),
        safe_div(F.col("reviewed"), F.lit(n_rows)).alias("review_rate"),
    )


def quantile_candidates(df: DataFrame, levels: list[float], score: str = "score") -> list[float]:
    """Distinct linear-interpolation quantiles of ``score``, rounded to 12 decimals."""
    vals = df.agg(F.percentile(F.col(score), F.array(*[F.lit(x) for x in levels]))).first()[0] or []
    return sorted({round(float(v), CANDIDATE_DECIMALS) for v in vals if v is not None})


def thresholds_balanced(df: DataFrame, max_review_rate: float = 0.25, max_false_decline: float = 0.025,
                        score: str = "score", label: str = "label") -> DataFrame:
    """Best (low, high) for 100*recall - 400*false_decline - 50*review_rate within caps.

    Candidates are the distinct 5%..95% score quantiles. If no pair meets both caps,
    the best pair over all pairs is returned with ``constraints_met`` false.
    One-class input gives (0.3, 0.5) and fewer than two candidates (0.2, 0.4).
    """
    spark = df.sparkSession
    schema = "low double, high double, objective double, constraints_met boolean"
    cands = quantile_candidates(df, quantile_levels_5_95(), score)
    pos_ge, neg_ge, P, N = grid_suffix_counts(df, cands, score, label) if cands else ([], [], 0, 0)
    if P == 0 or N == 0:
        return spark.createDataFrame([(0.3, 0.5, None, False)], schema)
    if len(cands) < 2:
        return spark.createDataFrame([(0.2, 0.4, None, False)], schema)
    pairs = pair_table(spark, cands, pos_ge, neg_ge, P, N)
    pairs = pairs.withColumn("objective", 100 * F.col("recall") - 400 * F.col("false_decline")
                             - 50 * F.col("review_rate"))
    pairs = pairs.withColumn("constraints_met", (F.col("review_rate") <= max_review_rate)
                             & (F.col("false_decline") <= max_false_decline))
    best = pairs.orderBy(F.col("constraints_met").desc(), F.col("objective").desc(), "low", "high").limit(1)
    return best.select("low", "high", "objective", "constraints_met")


def thresholds_max_recall(df: DataFrame, min_recall: float = 0.60, max_review_rate: float = 0.20,
                          max_false_decline: float = 0.02, score: str = "score",
                          label: str = "label") -> DataFrame:
    """Highest-recall pair on the 5%..95% quantile grid within recall, review and decline caps."""
    spark = df.sparkSession
    schema = "low double, high double, recall double, review_rate double, feasible boolean"
    cands = quantile_candidates(df, quantile_levels_5_95(), score)
    if len(cands) < 2:
        return spark.createDataFrame([(None, None, None, None, False)], schema)
    pos_ge, neg_ge, P, N = grid_suffix_counts(df, cands, score, label)
    pairs = pair_table(spark, cands, pos_ge, neg_ge, P, N)
    ok = pairs.where((F.col("recall") >= min_recall) & (F.col("review_rate") <= max_review_rate)
                     & (F.col("false_decline") <= max_false_decline))
    best = ok.orderBy(F.col("recall").desc(), "review_rate", "low", "high").limit(1).select(
        "low", "high", "recall", "review_rate", F.lit(True).alias("feasible"))
    out = one_row_or_nulls(best)
    return out.withColumn("feasible", F.coalesce("feasible", F.lit(False)))


def thresholds_min_cost(df: DataFrame, max_false_decline: float = 0.02, max_candidates: int = 200,
                        score: str = "score", label: str = "label") -> DataFrame:
    """(low, high) minimising 10*missed fraud + blocked legit + 0.25*reviews under a decline cap.

    Scores are clipped to [1e-8, 1-1e-8]. Candidates are the distinct clipped scores or,
    when there are more than ``max_candidates``, that many quantiles of the distinct values.
    """
    spark = df.sparkSession
    clipped = df.select(F.least(F.greatest(F.col(score), F.lit(1e-8)), F.lit(1 - 1e-8)).alias("score"),
                        F.col(label).alias("label"))
    distinct = clipped.select("score").distinct()
    n_distinct = distinct.count()
    if n_distinct > max_candidates:
        cands = quantile_candidates(distinct, even_grid(0.0, 1.0, max_candidates), "score")
    else:
        cands = sorted(float(r[0]) for r in distinct.collect())
    schema = "low double, high double, cost double"
    if len(cands) < 2:
        return spark.createDataFrame([(None, None, None)], schema)
    pos_ge, neg_ge, P, N = grid_suffix_counts(clipped, cands, "score", "label")
    pairs = pair_table(spark, cands, pos_ge, neg_ge, P, N)
    pairs = pairs.withColumn("cost", 10.0 * (F.lit(P) - F.col("fraud_blocked")) + F.col("legit_blocked")
                             + 0.25 * F.col("reviewed"))
    ok = pairs.where(F.col("false_decline") <= max_false_decline)
    return one_row_or_nulls(ok.orderBy("cost", "low", "high").limit(1).select("low", "high", "cost"))


def best_threshold(df: DataFrame, metric: str = "f_beta", beta: float = 2.0, start: float = 0.01,
                   stop: float = 0.99, steps: int = 100, score: str = "score",
                   label: str = "label") -> DataFrame:
    """Grid threshold maximising f_beta, f1, precision or recall of ``score >= t``; lowest on ties."""
    spark = df.sparkSession
    grid = even_grid(start, stop, steps)
    pos_ge, neg_ge, P, _ = grid_suffix_counts(df, grid, score, label)
    g = spark.range(len(grid)).select((F.col("id") + 1).cast("int").alias("k"))
    at = F.element_at
    g = g.select(at(_array(grid, "double"), F.col("k")).alias("threshold"),
                 at(_array(pos_ge, "long"), F.col("k")).alias("tp"),
                 at(_array(neg_ge, "long"), F.col("k")).alias("fp"))
    prec = safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = safe_div(F.col("tp"), F.lit(P))
    g = g.withColumn("p", prec).withColumn("r", rec)
    if metric == "f_beta":
        b2 = beta * beta
        value = (1 + b2) * F.col("p") * F.col("r") / (b2 * F.col("p") + F.col("r") + 1e-10)
    elif metric == "f1":
        value = safe_div(2 * F.col("p") * F.col("r"), F.col("p") + F.col("r"))
    elif metric == "precision":
        value = F.col("p")
    elif metric == "recall":
        value = F.col("r")
    else:
        raise ValueError(f"unknown metric {metric}")
    return g.withColumn("value", value).orderBy(F.col("value").desc(), "threshold").limit(1).select(
        "threshold", "value")


def floor_frac(frac: float, n: int) -> int:
    return int(math.floor(frac * n))
