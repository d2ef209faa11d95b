"""Exact ROC-AUC and average precision against pairwise brute force, with tied scores."""

from __future__ import annotations

import random

import pytest

from txnrisk.operators.ranking import ranking_summary, threshold_report


def _data(seed=3, n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rnd.random() < 0.2 else 0
        s = round(min(1.0, max(0.0, rnd.gauss(0.6 if y else 0.4, 0.2))), 2)  # two decimals: many ties
        rows.append((i, "A" if i % 3 else "B", y, s))
    return rows


def _auc(rows):
    pos = [s for _, _, y, s in rows if y == 1]
    neg = [s for _, _, y, s in rows if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def _ap(rows):
    # step-sum over distinct thresholds, highest first
    P = sum(y for _, _, y, _ in rows)
    total, prev_recall = 0.0, 0.0
    for t in sorted({s for *_, s in rows}, reverse=True):
        hit = [y for *_, y, s in rows if s >= t]
        tp = sum(hit)
        recall = tp / P
        total += (recall - prev_recall) * (tp / len(hit))
        prev_recall = recall
    return total


def test_auc_and_ap_exact(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "id long, product_cd string, label int, score double")
    got = {r["product_cd"]: r for r in ranking_summary(df, ["product_cd"]).collect()}
    for g in ("A", "B"):
        sub = [r for r in rows if r[1] == g]
        assert got[g]["roc_auc"] == pytest.approx(_auc(sub), abs=1e-12)
        assert got[g]["average_precision"] == pytest.approx(_ap(sub), abs=1e-12)
    overall = ranking_summary(df, []).collect()[0]
    assert overall["roc_auc"] == pytest.approx(_auc(rows), abs=1e-12)


def test_single_class_gives_null_auc(spark):
    df = spark.createDataFrame([(1, 0, 0.3), (2, 0, 0.7)], "id long, label int, score double")
    r = ranking_summary(df, []).collect()[0]
    assert r["roc_auc"] is None and r["average_precision"] is None


def test_threshold_report_counts(spark):
    rows = _data(seed=5)
    df = spark.createDataFrame(rows, "id long, product_cd string, label int, score double")
    r = threshold_report(df, threshold=0.5).collect()[0]
    tp = sum(1 for *_, y, s in rows if y == 1 and s >= 0.5)
    fp = sum(1 for *_, y, s in rows if y == 0 and s >= 0.5)
    assert (r["tp"], r["fp"]) == (tp, fp)
    assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == len(rows)


def test_auc_of_a_hundred_billion_rows(spark):
    rows = spark.createDataFrame([(0.9, 2_000_000_000, 10_000_000_000), (0.5, 1_000_000_000, 40_000_000_000),
                                  (0.1, 500_000_000, 50_000_000_000)], "score double, pos long, neg long")
    got = ranking_summary(rows, []).first()
    above = 10 * (2 / 2) + 40 * (2 + 1 / 2) + 50 * (3 + 0.5 / 2)  # positives above each negative, ties count half
    assert got["roc_auc"] == pytest.approx(above / (3.5 * 100))
