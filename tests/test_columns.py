"""Cleaning, column filters, model inputs and baselines on small rows and against plain numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from txnrisk.functions.columns import sanitize, sentinel_impute
from txnrisk.operators.models import fit_forest, fit_logistic, fraud_probability
from txnrisk.plans import encoding as en
from txnrisk.plans import models as md

INF, NAN = math.inf, math.nan


def test_missing_and_infinite_numbers_are_replaced(spark):
    df = spark.createDataFrame([(None, None, None), (NAN, 3, "a"), (INF, -1, ""), (-INF, 0, "b"), (2.5, 7, "c")],
                               "x double, n int, s string")
    assert [tuple(r) for r in sanitize(df).collect()] == [(0, 0, None), (0, 3, "a"), (0, -1, ""), (0, 0, "b"), (2.5, 7, "c")]
    assert sanitize(df).dtypes == df.dtypes
    assert [tuple(r) for r in sentinel_impute(df).collect()] == [
        (-999, None, None), (-999, 3, "a"), (INF, -1, ""), (-INF, 0, "b"), (2.5, 7, "c")]


def test_static_features_hold_the_single_jobs_columns(spark, small_dir):
    together = en.static_features(spark, small_dir).toPandas().set_index("transaction_id").sort_index()
    for job in (en.entity_stats_join, en.deviation_features, en.interaction_encode):
        alone = job(spark, small_dir).toPandas().set_index("transaction_id").sort_index()
        shared = [c for c in alone.columns if c in together.columns]
        assert shared and len(alone) == len(together)
        for c in shared:
            if alone[c].dtype.kind in "ifb":
                np.testing.assert_allclose(together[c].astype(float), alone[c].astype(float), rtol=1e-9, err_msg=c)
            else:
                assert together[c].tolist() == alone[c].tolist(), c


def test_baselines_learn_what_there_is(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(800, 2))
    y = (rng.random(800) < 1 / (1 + np.exp(-(2 * x[:, 0] - x[:, 1] - 1)))).astype(float)
    weight = np.where(y == 1, 2.0, 0.5)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(w)) for (a, b), c, w in zip(x, y, weight)],
                               "a double, b double, is_fraud double, w double")
    model = fit_logistic(df, ["a", "b"], "w", reg=1 / weight.sum()).stages[-1]
    one, beta = np.column_stack([x, np.ones(800)]), np.zeros(3)
    ridge = np.diag([1.0, 1.0, 0.0])
    for _ in range(50):  # Newton's steps to the same optimum
        p = 1 / (1 + np.exp(-one @ beta))
        beta += np.linalg.solve((one * (weight * p * (1 - p))[:, None]).T @ one + ridge, one.T @ (weight * (y - p)) - ridge @ beta)
    assert [*model.coefficients, model.intercept] == pytest.approx(beta.tolist(), abs=1e-4)
    forest = fraud_probability(fit_forest(df, ["a", "b"], "w", num_trees=10, max_depth=4), df).toPandas()
    assert forest.score[y == 1].mean() > forest.score[y == 0].mean() + 0.25


def test_majority_baseline_predicts_the_common_class(spark, small_dir):
    got = md.baseline_majority(spark, small_dir).first()
    labels = md._split_frame(spark, small_dir, False).where("split = 'validation'").toPandas().is_fraud
    assert (got["predicted"], got["roc_auc"]) == (0, 0.5)
    assert (got["average_precision"], got["accuracy"]) == pytest.approx((labels.mean(), 1 - labels.mean()))


def test_model_inputs_are_built_without_gathering_rows_in_an_aggregate(spark, tmp_path):
    """Almost every transaction has its own id, so an aggregate would hold all rows of a task in memory."""
    rows = spark.range(50).selectExpr("id as transaction_id", "id as transaction_dt", "if(id = 3, null, id / 2) as amount", "cast(id % 2 as int) as is_fraud")
    rows.union(rows).write.parquet(f"{tmp_path}/card_txn.parquet")
    got = en.feature_matrix(spark, str(tmp_path))
    assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
    found = {r["transaction_id"]: (r["label"], r["features"]) for r in got.collect()}
    assert got.count() == len(found) == 50 and found[5] == (1, [2.5]) and math.isnan(found[3][1][0])
