"""Trees grown from sums over blocks of rows: they match a plain search over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from txnrisk.operators import models
from txnrisk.operators.models import GbtParams, fraud_probability, train_gbt
from txnrisk.operators.ranking import ranking_summary
from txnrisk.operators.trees import add_margins, grow, in_blocks, opened, staged_auc

BINS, LEAST = 9, 15


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, BINS, (600, 3))
    label = (codes[:, 0] * codes[:, 1] + rng.normal(0, 8, 600) > 20).astype(int)
    return codes, label, np.where(label == 1, 2.5, 1.0)


@pytest.fixture(scope="module")
def blocks(spark, table):
    codes, label, weight = table
    rows = spark.createDataFrame([(c.astype(float).tolist(), int(y), float(w)) for c, y, w in zip(*table)], "f array<double>, y int, w double")
    return in_blocks(rows.repartition(5).select(array_to_vector("f").alias("features"), "y", "w"), "y", "w", BINS).persist()


def searched(codes, target, weight, depth):
    """The best tree as nested tuples, by trying every cut on the rows themselves."""
    left_open = lambda rows: (weight[rows] * (target[rows] - np.average(target[rows], weights=weight[rows])) ** 2).sum()
    every = np.ones(len(target), bool)
    cuts = [(left_open(left) + left_open(~left), f, c) for f in range(codes.shape[1]) for c in range(BINS)
            if min((left := codes[:, f] <= c).sum(), (~left).sum()) >= LEAST] if depth else []
    best = min(cuts, default=(np.inf,))
    if not best[0] < left_open(every) - 1e-6:
        return round(np.average(target, weights=weight), 5)
    side = codes[:, best[1]] <= best[2]
    return best[1:], *(searched(codes[s], target[s], weight[s], depth - 1) for s in (side, ~side))


def told(trees, t, node=1):
    if trees.feature[t, node] < 0:
        return round(trees.value[t, node], 5)
    return (trees.feature[t, node], trees.cut[t, node]), told(trees, t, 2 * node), told(trees, t, 2 * node + 1)


def test_trees_match_a_search_over_all_rows(table, blocks):
    codes, label, weight = table
    trees = grow(blocks, 2, 0, 3, BINS, True, 4, 1.0, 1.0, LEAST, 1)
    assert told(trees, 0) == told(trees, 1) == searched(codes, 2.0 * label - 1, weight, 4)
    gradient = {1: 2.0, 0: -2.0}  # twice as steep at a margin of 0
    later = grow(blocks, 1, 1, 3, BINS, True, 3, 1.0, 1.0, LEAST, 1)
    assert told(later, 0) == searched(codes, np.array([gradient[y] for y in label]), weight, 3)


def test_margins_and_areas_match_the_rows(blocks):
    trees = grow(blocks, 2, 0, 3, BINS, True, 3, 0.7, 0.7, LEAST, 1)
    after = [x for batch in add_margins(blocks, trees, 0.5, BINS).toArrow().to_batches() for x in opened(batch, BINS)]
    margin, label = (np.concatenate([x[k] for x in after]) for k in (4, 2))
    ahead = margin[label == 1][:, None] - margin[label == 0]
    assert staged_auc(blocks, trees, 0.5, BINS)[1] == pytest.approx(((ahead > 0) + (ahead == 0) / 2).mean(), abs=1e-4)


def test_training_on_many_rows_stores_them_once(spark, monkeypatch):
    rows = spark.range(900).selectExpr("id as transaction_id", "id % 30 as a", "cast(id % 30 + id % 7 > 20 as int) as is_fraud", "id % 3 > 0 as t", "id % 3 = 0 as v")
    stored, cut = [], models.cut_lineage
    monkeypatch.setattr(models, "cut_lineage", lambda df: stored.append(1) or cut(df))
    monkeypatch.setattr(models, "MANY_ROWS", 600)
    model = train_gbt(rows, ["a"], "t", "v", GbtParams(max_depth=2, min_instances_per_node=20, max_iter=31, patience=50), weight=None)
    assert len(stored) == 4  # features and bins, for training and validation, however many rounds follow
    scored = fraud_probability(model, rows.where("v")).selectExpr("is_fraud as label", "score")
    assert ranking_summary(scored, []).first()["roc_auc"] > 0.9
