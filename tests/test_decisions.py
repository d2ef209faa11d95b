"""Three-tier decisions and threshold search, checked by brute force over the same candidates."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.decisions import (check_tiers, quantile_candidates, quantile_levels_5_95, tier,
                                         tier_counts, thresholds_balanced)


def _frame(spark, seed=1, n=500):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rnd.random() < 0.1 else 0
        rows.append((i, y, round(min(1.0, max(0.0, rnd.gauss(0.7 if y else 0.3, 0.2))), 3)))
    return rows, spark.createDataFrame(rows, "id long, label int, score double")


def test_tier_boundaries_are_inclusive(spark):
    df = spark.createDataFrame([(0.2999,), (0.3,), (0.6999,), (0.7,), (None,)], "score double")
    got = [r[0] for r in df.select(tier(F.col("score"), 0.3, 0.7)).collect()]
    assert got == ["approve", "review", "review", "block", "approve"]


def test_check_tiers_rejects_bad_order():
    with pytest.raises(ValueError):
        check_tiers(0.7, 0.3)


def test_tier_counts_sum_to_rows(spark):
    rows, df = _frame(spark)
    c = tier_counts(df, 0.4, 0.8).collect()[0]
    assert c["approved"] + c["reviewed"] + c["blocked"] == len(rows)
    assert c["fraud_approved"] + c["fraud_reviewed"] + c["fraud_blocked"] == c["P"]


def test_thresholds_balanced_is_best_feasible_pair(spark):
    rows, df = _frame(spark, seed=9)
    best = thresholds_balanced(df, max_review_rate=0.25, max_false_decline=0.025).collect()[0]
    cands = quantile_candidates(df, quantile_levels_5_95())
    P = sum(y for _, y, _ in rows)
    N = len(rows) - P
    scored = []
    for lo in cands:
        for hi in cands:
            if lo >= hi:
                continue
            caught = sum(1 for _, y, s in rows if y == 1 and s >= lo)
            declined = sum(1 for _, y, s in rows if y == 0 and s >= hi)
            reviewed = sum(1 for _, _, s in rows if lo <= s < hi)
            recall, fd, rr = caught / P, declined / N, reviewed / len(rows)
            ok = rr <= 0.25 and fd <= 0.025
            scored.append((ok, 100 * recall - 400 * fd - 50 * rr, lo, hi))
    top = max(s[1] for s in scored if s[0])
    assert best["constraints_met"]
    assert best["objective"] == pytest.approx(top, abs=1e-9)
