"""Calibrators with answers known by hand, and the calibration jobs against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from txnrisk.plans import calibration as ca

from .sql_compare import assert_same, duck


def values(df, column):
    return [r[column] for r in df.orderBy("score").collect()]


def scores(spark, *x):
    return spark.createDataFrame([(v,) for v in x], "score double")


def error(score, label):
    """Expected calibration error over ten quantile bins."""
    s = np.clip(score, 1e-8, 1 - 1e-8)
    inner = np.quantile(s, np.arange(1, 10) / 10)
    bins = (s[:, None] >= inner - 1e-15).sum(1)
    return sum(abs(label[bins == b].mean() - s[bins == b].mean()) * (bins == b).mean() for b in set(bins))


def test_jobs_agree_with_numpy(spark, small_dir):
    cal, test = (df.select("transaction_id", "score", "label").toPandas() for df in ca._cal_test(spark, small_dir))
    z, y = (np.log(cal.score / (1 - cal.score)), cal.label) if cal.score.between(1e-9, 1 - 1e-9).all() else (None, None)
    x, w = np.column_stack([z, np.ones(len(z))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    sigmoid = lambda s: 1 / (1 + np.exp(-(w[0] * np.log(s / (1 - s)) + w[1])))
    platt = ca.calibrate_platt(spark, small_dir).toPandas().merge(test[["transaction_id", "label"]], on="transaction_id")
    assert len(platt) == len(test)
    np.testing.assert_allclose(platt.calibrated, sigmoid(platt.score), atol=1e-5)
    every = ca.calibration_apply(spark, small_dir).toPandas()
    assert len(every) > len(test) + len(cal)
    np.testing.assert_allclose(every.calibrated, sigmoid(every.score), atol=1e-5)

    isotonic = ca.calibrate_isotonic(spark, small_dir).toPandas().merge(test[["transaction_id", "label"]], on="transaction_id")
    ordered = isotonic.sort_values("score").calibrated.to_numpy()
    assert (np.diff(ordered) >= -1e-12).all() and ordered[0] < ordered[-1]
    errors = {"isotonic": error(isotonic.calibrated.to_numpy(), isotonic.label.to_numpy()),
              "platt": error(platt.calibrated.to_numpy(), platt.label.to_numpy())}
    compared = {r["method"]: r for r in ca.calibration_compare(spark, small_dir).collect()}
    for method, e in errors.items():
        assert compared[method]["ece"] == pytest.approx(e, abs=1e-6)
        assert compared[method]["winner"] == min(errors, key=errors.get)
    collapse = ca.calibration_collapse(spark, small_dir).first()
    assert collapse["ece"] == pytest.approx(errors[collapse["method"]], abs=1e-6)
    assert (collapse["collapsed_share"] > 0.95) == (collapse["method"] == "platt")

    report = ca.calibration_report(spark, small_dir)
    assert_same(report.where("stage = 'before'"), duck(small_dir), ca.CALIBRATION_REPORT_BEFORE_SQL)
    after = report.where("stage = 'after'").first()
    assert after["brier"] == pytest.approx(((isotonic.calibrated - isotonic.label)**2).mean())
    assert after["ece"] == pytest.approx(errors["isotonic"], abs=1e-6)
    assert after["p50"] == pytest.approx(isotonic.calibrated.median())
