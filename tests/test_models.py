"""Boosted-tree training: when it stops and which rounds it keeps."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.ml.feature import VectorAssembler

from txnrisk.operators import models
from txnrisk.operators.models import FeatureSpec, GbtParams, best_round, build_features, fit_features, fraud_probability, gain_importance, load_bundle, save_bundle, train_gbt
from txnrisk.operators.ranking import ranking_summary
from txnrisk.session import compile_wide_rows

from .test_order import joined_columns


def test_training_goes_on_past_weak_rounds_and_keeps_the_best():
    assert best_round([0.5, 0.6, 0.55, 0.59, 0.7, 0.7, 0.6, 0.6], patience=3) == (5, True)
    assert best_round([0.5, 0.6, 0.55, 0.59, 0.7, 0.7], patience=3) == (5, False)
    assert best_round([0.7, 0.6, 0.6, 0.6, 0.9], patience=3) == (1, True)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = []
    for k in range(3000):
        a, b, c = rng.random(), rng.random(), rng.random()
        rows.append((k, a, b, c, int(a * b + rng.gauss(0, 0.15) > 0.5), k % 3 > 0))
    df = spark.createDataFrame(rows, "transaction_id long, a double, b double, unused double, is_fraud int, t boolean")
    return df.selectExpr("*", "not t as v")


PARAMS = GbtParams(step_size=0.3, max_depth=3, min_instances_per_node=20, max_iter=40, patience=6)


def auc(model, rows):
    return ranking_summary(fraud_probability(model, rows).selectExpr("is_fraud as label", "score"), []).first()["roc_auc"]


def test_kept_trees_score_best_on_validation(spark, labelled, tmp_path, monkeypatch):
    seen = []
    watched = models.best_round
    monkeypatch.setattr(models, "best_round", lambda values, patience: seen.append(values[:]) or watched(values, patience))
    model = train_gbt(labelled, ["a", "b", "unused"], "t", "v", PARAMS, weight=None)
    valid, staged = labelled.where("v"), seen[-1]
    kept = model.stages[-1].getNumTrees
    assert len(staged) <= 40 and kept == staged.index(max(staged)) + 1 > 1
    assert auc(model, valid) == pytest.approx(max(staged), abs=1e-4) and max(staged) > 0.85
    assert [len(s) for s in seen] == [10 * (k + 1) for k in range(len(seen))]  # each round was fitted once
    assert list(gain_importance(model, ["a", "b", "unused"])) == ["a", "b", "unused"]

    path = f"file://{tmp_path}/bundle"
    save_bundle(path, model, FeatureSpec([], spark.createDataFrame([("x",)], "c string"), False, ["a", "b", "unused"]), {})
    assert auc(load_bundle(spark, path)[0], valid) == auc(model, valid)


def test_margins_carry_over_between_steps(labelled, monkeypatch):
    """Storing the margins after every second round gives the trees that storing them once gives."""
    params = GbtParams(step_size=0.3, max_depth=2, min_instances_per_node=20, max_iter=6)
    monkeypatch.setattr(models, "ROUNDS_PER_STEP", 6)
    at_once = train_gbt(labelled, ["a", "b"], "t", None, params, weight=None).stages[-1].toDebugString
    monkeypatch.setattr(models, "ROUNDS_PER_STEP", 2)
    assert rounded(train_gbt(labelled, ["a", "b"], "t", None, params, weight=None).stages[-1].toDebugString) == rounded(at_once)


def rounded(trees):
    return re.sub(r"-?\d+\.\d+(E-?\d+)?", lambda m: f"{float(m.group()):.9f}", trees)


def test_model_does_not_depend_on_partitions(labelled, monkeypatch):
    params = GbtParams(max_depth=3, min_instances_per_node=20, max_iter=4)
    few, many = (train_gbt(labelled.repartition(n, "a"), ["a", "b", "unused"], "t", None, params, weight=None) for n in (2, 13))
    assert rounded(few.stages[-1].toDebugString) == rounded(many.stages[-1].toDebugString)


def test_stored_bins_are_small_and_unchanged(spark):
    rows = spark.range(2000).selectExpr("id", *[f"cast((id * {k + 3}) % 61 as double) as f{k}" for k in range(40)])
    names = [f"f{k}" for k in range(40)]
    bins = models.fit_bins(rows, names, 64)
    binned = VectorAssembler(inputCols=bins.getOutputCols(), outputCol="features").transform(bins.transform(rows)).select("id", "features")
    stored = models.stored_bins(binned)
    assert stored.schema["features"].metadata == binned.schema["features"].metadata != {}
    assert sorted(stored.collect()) == sorted(binned.collect())
    assert "array<smallint>" in stored._jdf.queryExecution().optimizedPlan().collectLeaves().head().schema().toDDL().lower()


def test_encodings_are_joined_to_packed_rows(spark):
    rows = spark.range(100).selectExpr("id as transaction_id", "if(id < 25, 'x', 'y') as kind", *[f"if(id = {k}, null, id) as n{k}" for k in range(40)],
                                       "if(id < 50, null, 'z') as other")
    got = build_features(rows, fit_features(rows, history=False))
    assert got.columns == ["transaction_id", *[f"n{k}" for k in range(40)], "kind_freq", "other_freq"]
    assert got.where("transaction_id = 3").first() == (3, *[0 if k == 3 else 3 for k in range(40)], 0.25, 0.0)
    assert max(joined_columns(got)) < 10


def test_wide_rows_are_compiled_unless_the_session_has_a_limit_of_its_own(spark):
    own, limit = spark.newSession(), "spark.sql.codegen.hugeMethodLimit"
    own.conf.set(limit, "65535")
    compile_wide_rows(own)
    assert own.conf.get(limit) == "8000"
    own.conf.set(limit, "9000")
    compile_wide_rows(own)
    assert own.conf.get(limit) == "9000"
