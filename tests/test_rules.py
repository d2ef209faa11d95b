"""Rule evaluation: null comparisons never fire, order of fired names, Python rules."""

from __future__ import annotations

from pyspark.sql import types as T

from txnrisk.operators.rules import default_rules, evaluate, python_rule, sql_rule

SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("transaction_amt", T.DoubleType()),
    T.StructField("card3", T.DoubleType()),
    T.StructField("addr2", T.DoubleType()),
    T.StructField("cnt_3600", T.LongType()),
    T.StructField("device_info", T.StringType()),
    T.StructField("p_emaildomain", T.StringType()),
])

ROWS = [
    (1, 1500.0, 150.0, 87.0, 0, "SM-G900", "a.com"),     # high amount and cross border
    (2, None, None, 87.0, None, None, None),              # only missing identity can fire
    (3, 20.0, 150.0, 150.0, 11, " Rooted-Test ", "b.com"),  # velocity and suspicious device
    (4, 600.0, 150.0, None, 10, "iPhone", None),          # nothing: null country, limit not passed
]


def test_default_rules(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["transaction_id"]: r for r in evaluate(df, default_rules()).collect()}
    assert got[1]["fired"] == ["high_amount", "cross_border"] and got[1]["confidence"] == 0.5
    assert got[1]["first_rule"] == "high_amount"
    assert got[2]["fired"] == ["missing_identity"]
    assert got[3]["fired"] == ["velocity", "suspicious_device"] and got[3]["confidence"] == 0.6
    assert got[4]["fired"] == [] and not got[4]["flagged"] and got[4]["first_rule"] == "none"


def test_sql_and_python_rules(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)

    def big(row):
        return row["transaction_amt"] > 100  # raises on a null amount: that row must not fire

    rules = [sql_rule("odd_id", "transaction_id % 2 = 1", 0.2),
             python_rule("big", big, ["transaction_amt"], 0.7)]
    got = {r["transaction_id"]: r["fired"] for r in evaluate(df, rules).collect()}
    assert got == {1: ["odd_id", "big"], 2: [], 3: ["odd_id"], 4: ["big"]}
