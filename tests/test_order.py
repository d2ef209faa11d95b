"""Positions in time order, and samples by hash."""

from __future__ import annotations

import random

from txnrisk.operators.order import attach_split, chronological_positions, chunk_ordered, distinct_rows, hash_sample


def test_positions_are_exact_with_thousands_of_rows_in_one_second(spark):
    rng = random.Random(1)
    rows = [(k, 500 if k % 3 else rng.randrange(1000)) for k in rng.sample(range(100_000), 6000)]
    df = spark.createDataFrame(rows + rows[:50], "transaction_id long, transaction_dt long").repartition(7)
    got = chronological_positions(df)
    assert got.n == len(rows)
    assert {r["transaction_id"]: r["r"] for r in got.frame.collect()} == {
        i: k for k, (i, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    sizes = [r["count"] for r in chunk_ordered(df, chunks=8).groupBy("_chunk").count().collect()]
    assert max(sizes) < 0.3 * len(rows)  # the hot second alone holds two thirds


def test_hash_sample_is_the_lowest_hashes_whatever_the_cutoff(spark):
    ids = spark.range(50_000).withColumnRenamed("id", "transaction_id")
    by_hash = [r[0] for r in ids.selectExpr("transaction_id", "xxhash64(7, transaction_id) h").orderBy("h").collect()]
    for rows in (1, 300, 49_900, 60_000):
        assert {r[0] for r in hash_sample(ids, rows, 7).collect()} == set(by_hash[:rows])
    assert hash_sample(ids.limit(0), 10, 7).count() == 0


def joined_columns(df):
    """How many columns each join of the plan of ``df`` hands on."""
    def walk(plan):
        own = [plan.output().size()] if plan.nodeName() == "Join" else []
        return own + [n for k in range(plan.children().size()) for n in walk(plan.children().apply(k))]
    return walk(df._jdf.queryExecution().optimizedPlan())


def test_wide_rows_are_joined_packed_and_come_out_unchanged(spark):
    numbers = [f"if(id % 7 = {k % 7}, null, id * {k}) as n{k}" for k in range(40)]
    rows = spark.range(200).selectExpr(numbers[0], "id as transaction_id", "if(id % 3 = 0, null, 'a') as s", "1000 - id as transaction_dt",
                                       *numbers[1:])
    assert sorted(map(str, distinct_rows(rows.union(rows)).collect())) == sorted(map(str, rows.collect()))
    got = attach_split(rows.union(rows.limit(50)))
    assert got.columns == ["transaction_id", *[c for c in rows.columns if c != "transaction_id"], "r", "split"]
    assert sorted(map(str, got.select(*rows.columns).collect())) == sorted(map(str, rows.collect()))
    assert {r["transaction_id"]: r["r"] for r in got.collect()} == {k: 199 - k for k in range(200)}
    assert max(joined_columns(got)) < 10
