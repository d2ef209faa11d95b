"""Per-card history windows against a brute-force evaluation on small built tables.

The tables include same-second ties, a null card, a burst, a hot card and a
missing amount, and the hot-card chunking must give the same answer as a
single window partition.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import types as T

from txnrisk.operators.history import entity_history

SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("transaction_dt", T.LongType()),
    T.StructField("card1", T.LongType()),
    T.StructField("transaction_amt", T.DoubleType()),
    T.StructField("device_info", T.StringType()),
])


def _rows(seed: int = 7, n: int = 400) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    tid = 0
    for _ in range(n):
        tid += 1
        card = rnd.choice([1, 1, 1, 1, 2, 3, None])
        dt = rnd.randrange(0, 20_000)
        amt = None if rnd.random() < 0.05 else round(rnd.uniform(1, 500), 2)
        dev = rnd.choice(["a", "b", None])
        rows.append((tid, dt, card, amt, dev))
    # a burst of same-second rows and a row exactly one hour later
    for k in range(6):
        tid += 1
        rows.append((tid, 5_000, 2, 10.0 + k, "b"))
    tid += 1
    rows.append((tid, 8_600, 2, 99.0, "c"))
    rnd.shuffle(rows)
    return rows


def _brute(rows, w: int):
    by_card: dict = {}
    for r in rows:
        by_card.setdefault(r[2], []).append(r)
    out = {}
    for card, rs in by_card.items():
        rs.sort(key=lambda r: (r[1], r[0]))
        for i, r in enumerate(rs):
            if card is None:
                out[r[0]] = (0, 0.0, 0.0, 0.0, 0, 0)
                continue
            prior = [p for p in rs[:i] if p[1] >= r[1] - w]
            amts = [p[3] for p in prior if p[3] is not None]
            mean = sum(amts) / len(amts) if amts else 0.0
            std = math.sqrt(sum((a - mean) ** 2 for a in amts) / len(amts)) if amts else 0.0
            mx = max(amts) if amts else 0.0
            since = r[1] - rs[i - 1][1] if i else 0
            devices = len({p[4] for p in rs[: i + 1]})
            out[r[0]] = (len(prior), mean, std, mx, since, devices)
    return out


@pytest.mark.parametrize("hot_rows", [5_000, 20])
def test_history_matches_brute_force(spark, hot_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = entity_history(df, count_windows=(3600,), stat_windows=(3600,), stats=("mean", "std", "max"),
                         since_last="since", device="device_info", devices="devices", hot_rows=hot_rows).collect()
    want = _brute(rows, 3600)
    assert len(got) == len(rows)
    for r in got:
        w = want[r["transaction_id"]]
        assert r["cnt_3600"] == w[0]
        assert r["amt_mean_3600"] == pytest.approx(w[1], abs=1e-9)
        assert r["amt_std_3600"] == pytest.approx(w[2], abs=1e-6)
        assert r["amt_max_3600"] == pytest.approx(w[3], abs=1e-9)
        assert r["since"] == w[4]
        if r["card1"] is not None:
            assert r["devices"] == w[5]


@pytest.mark.parametrize("hot_rows", [5_000, 20, 3])
def test_counts_match_brute_force_in_chunks_shorter_than_the_window(spark, hot_rows):
    rows = _rows(seed=3)
    want = {w: _brute(rows, w) for w in (60, 3600, 12_000)}
    got = entity_history(spark.createDataFrame(rows, SCHEMA), count_windows=(60, 3600, 12_000), stat_windows=(60,),
                         stats=("max",), since_last="since", position="position", hot_rows=hot_rows).collect()
    assert len(got) == len(rows)
    for r in got:
        k = r["transaction_id"]
        assert [r[f"cnt_{w}"] for w in want] == [want[w][k][0] for w in want]
        assert (r["amt_max_60"], r["since"]) == (want[60][k][3], want[60][k][4])


def test_appending_later_rows_leaves_earlier_features(spark):
    rows = _rows(seed=11)
    cut = 12_000
    early = [r for r in rows if r[1] < cut]
    a = entity_history(spark.createDataFrame(early, SCHEMA), count_windows=(3600,), since_last="since")
    b = entity_history(spark.createDataFrame(rows, SCHEMA), count_windows=(3600,), since_last="since")
    left = {r["transaction_id"]: (r["cnt_3600"], r["since"]) for r in a.collect()}
    right = {r["transaction_id"]: (r["cnt_3600"], r["since"]) for r in b.collect()}
    assert all(right[k] == v for k, v in left.items())


def test_same_second_rows_count_in_id_order(spark):
    rows = [(1, 100, 5, 1.0, None), (2, 100, 5, 2.0, None), (3, 100, 5, 3.0, None), (4, 3_700, 5, 4.0, None),
            (5, 3_701, 5, 5.0, None)]
    got = {r["transaction_id"]: r["cnt_3600"] for r in
           entity_history(spark.createDataFrame(rows, SCHEMA), count_windows=(3600,)).collect()}
    # row 4 is exactly one hour after the burst, so all three burst rows count
    assert got == {1: 0, 2: 1, 3: 2, 4: 3, 5: 1}


def test_amount_windows_meet_blocks_of_any_length(spark):
    """Windows of several lengths, rows at their edges and a time before zero."""
    rows = _rows(seed=5) + [(9_000 + k, t, 9, 1.5 * k, None) for k, t in enumerate([-70, -60, -1, 0, 59, 60, 61, 119, 120, 120, 180])]
    want = {w: _brute(rows, w) for w in (1, 60, 7_000)}
    got = entity_history(spark.createDataFrame(rows, SCHEMA), count_windows=(60,), stat_windows=(1, 60, 7_000)).collect()
    assert len(got) == len(rows)
    for r in got:
        k = r["transaction_id"]
        assert r["cnt_60"] == want[60][k][0]
        for w in want:
            assert [r[f"amt_{s}_{w}"] for s in ("mean", "std", "max")] == pytest.approx(want[w][k][1:4], abs=1e-6)
