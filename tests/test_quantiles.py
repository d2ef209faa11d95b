"""Distributed exact quantiles equal linear-interpolation percentiles, with ties and tiny groups."""

from __future__ import annotations

import random

import numpy as np
import pytest

from txnrisk.operators.quantiles import grouped_quantiles

LEVELS = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("max_buffered", [1_000_000, 0])
def test_matches_numpy(spark, max_buffered):
    rnd = random.Random(8)
    rows = [("a", float(rnd.randint(0, 50))) for _ in range(500)]          # many ties
    rows += [("b", rnd.gauss(0, 1)) for _ in range(333)]
    rows += [("c", 7.5), ("d", 1.0), ("d", 2.0), ("e", None)]
    df = spark.createDataFrame(rows, "column string, value double")
    got = {(r["column"], r["level"]): r["q"] for r in grouped_quantiles(df, "column", "value", LEVELS,
                                                                    max_buffered=max_buffered).collect()}
    for g in ("a", "b", "c", "d"):
        vals = np.array([v for c, v in rows if c == g and v is not None])
        for i, q in enumerate(LEVELS):
            assert got[(g, i)] == pytest.approx(float(np.quantile(vals, q)), abs=1e-12)
    assert not any(k[0] == "e" for k in got)
