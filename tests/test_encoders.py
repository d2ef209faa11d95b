"""Encoders are fitted on train rows only; unseen values get the unknown code."""

from __future__ import annotations

import pytest

from txnrisk.operators.encoders import count_encode, frequency_encode, ordinal_encode, pair_encode


def test_fitted_on_train_only(spark):
    train = spark.createDataFrame([(1, "a", 10), (2, "a", 20), (3, "b", 30), (4, None, 40)],
                                  "transaction_id long, c string, transaction_dt long")
    other = spark.createDataFrame([(5, "a", 50), (6, "z", 60), (7, None, 70)],
                                  "transaction_id long, c string, transaction_dt long")
    freq = {r["transaction_id"]: r for r in frequency_encode(train, other, ["c"]).collect()}
    cnt = {r["transaction_id"]: r for r in count_encode(train, other, ["c"]).collect()}
    ords = {r["transaction_id"]: r for r in ordinal_encode(train, other, ["c"]).collect()}
    # share among non-null train values: two of three
    assert freq[5]["c_freq"] == pytest.approx(2 / 3) and freq[6]["c_freq"] == 0.0 and "c" not in freq[5].asDict()
    assert cnt[5]["c_count"] == 2 and cnt[6]["c_count"] == 0
    # codes follow code-point order of the train values, with null coded as a value of its own
    assert (ords[5]["c"], ords[6]["c"], ords[7]["c"]) == (1, -1, 0)


def test_pair_codes_follow_first_appearance(spark):
    train = spark.createDataFrame([(1, 5, "x", 30), (2, 5, "y", 10), (3, 6, None, 20), (4, 5, "y", 40)],
                                  "transaction_id long, a long, b string, transaction_dt long")
    out = pair_encode(train, train, [("a", "b")], "transaction_dt", "transaction_id")
    got = {r["transaction_id"]: r["a_b_code"] for r in out.collect()}
    assert got == {2: 0, 3: 1, 1: 2, 4: 0}
