"""Time-ordered splits, folds and their sanity reports for the labelled transactions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.order import (FOUR_WAY, THREE_WAY, attach_split, chronological_positions, hash_sample, split_label,
                               split_positions, split_rank)
from ..sources.tables import (ID, IDENTITY, LABEL, LABELLED, TIME, UNLABELLED, distinct_by_id, read_table,
                              transactions)
from .evaluation import SPLIT_SQL


def labelled_split(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Distinct labelled transactions with their four-way ``split`` and position ``r``."""
    txn = read_table(spark, data_dir, LABELLED)
    if cols is not None:
        txn = txn.select(*dict.fromkeys([ID, TIME, *cols]))
    return attach_split(txn)


def split_four_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / calibration / test by position in (time, id) order."""
    return split_positions(read_table(spark, data_dir, LABELLED)).frame.select(ID, TIME, "r", "split")


SPLIT_FOUR_WAY_SQL = f"WITH {SPLIT_SQL.strip()}\nSELECT transaction_id, transaction_dt, r, split FROM sp"


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 split of the joined tables, projected back to one row per (table, transaction)."""
    txn = read_table(spark, data_dir, LABELLED)
    pos = split_positions(txn, THREE_WAY).frame.select(ID, "split")
    ident = read_table(spark, data_dir, IDENTITY).select(ID, F.lit(True).alias("has_identity"))
    joined = pos.join(ident, ID, "left").withColumn("has_identity", F.coalesce("has_identity", F.lit(False)))
    return joined.select(F.explode(F.array(F.lit("transaction"), F.lit("identity"))).alias("table"),
                         ID, "split", "has_identity")


SPLIT_THREE_WAY_SQL = f"""WITH {SPLIT_SQL.strip()},
s3 AS (SELECT transaction_id, CASE WHEN r < floor(0.7::DOUBLE * n_all) THEN 'train'
                                   WHEN r < floor(0.85::DOUBLE * n_all) THEN 'validation' ELSE 'test' END AS split
       FROM pos)
SELECT t."table", s3.transaction_id, s3.split, i.transaction_id IS NOT NULL AS has_identity
FROM s3 LEFT JOIN txn_identity i USING (transaction_id), (VALUES ('transaction'), ('identity')) t("table")"""


def split_embargo(spark: SparkSession, data_dir: str, train_ratio: float = 0.7, val_ratio: float = 0.15,
                  test_ratio: float = 0.15, gap: float = 0.0) -> DataFrame:
    """Quantile cuts of time with an embargo gap; rows inside a gap are dropped, equal times stay together."""
    for r in (train_ratio, val_ratio, test_ratio):
        if not 0 < r < 1:
            raise ValueError("each ratio must lie in (0, 1)")
    if abs(train_ratio + val_ratio + test_ratio - 1.0) > 1e-9:
        raise ValueError("ratios must sum to 1")
    if gap < 0:
        raise ValueError("the embargo gap must be >= 0")
    txn = distinct_by_id(read_table(spark, data_dir, LABELLED).select(ID, TIME))
    a, b = txn.agg(F.percentile(F.col(TIME), F.array(F.lit(train_ratio), F.lit(train_ratio + val_ratio)))
                   ).first()[0]
    t = F.col(TIME)
    split = (F.when(t <= a, "train").when((t > a + gap) & (t <= b), "validation")
             .when(t > b + gap, "test"))
    out = txn.select(ID, split.alias("split")).where(F.col("split").isNotNull())
    present = {r[0] for r in out.select("split").distinct().collect()}
    missing = {"train", "validation", "test"} - present
    if missing:
        raise ValueError(f"empty split(s): {sorted(missing)}")
    return out


SPLIT_EMBARGO_SQL = """WITH lt AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
q AS (SELECT quantile_cont(transaction_dt, 0.7) AS a, quantile_cont(transaction_dt, 0.85) AS b FROM lt)
SELECT transaction_id, CASE WHEN transaction_dt <= a THEN 'train'
                            WHEN transaction_dt > a AND transaction_dt <= b THEN 'validation'
                            ELSE 'test' END AS split
FROM lt, q"""


def _positions(spark: SparkSession, data_dir: str):
    return chronological_positions(read_table(spark, data_dir, LABELLED))


def cv_expanding(spark: SparkSession, data_dir: str, k_max: int = 5, window: float = 0.1,
                 gap: float = 0.0) -> DataFrame:
    """Expanding-window folds: fold k trains on the first k*v rows and validates on the next v
    rows that lie more than ``gap`` seconds after the last train row."""
    if gap < 0:
        raise ValueError("gap must be >= 0")
    p = _positions(spark, data_dir)
    v = int(math.floor(p.n * window))
    if v == 0:
        raise ValueError("validation window holds no rows")
    ends = [k * v - 1 for k in range(1, k_max + 1) if k * v - 1 < p.n]
    last_dt = {r["r"]: r[TIME] for r in p.frame.where(F.col("r").isin(ends)).select("r", TIME).collect()}
    cutoffs = [last_dt[e] + gap for e in ends]
    starts = p.frame.agg(*[F.count_if(F.col(TIME) <= c).alias(f"s{i}") for i, c in enumerate(cutoffs)]).first()
    folds = []
    for i, e in enumerate(ends):
        start = starts[f"s{i}"]
        if start + v > p.n:
            break
        folds.append((i + 1, e + 1, start))
    if not folds:
        raise ValueError("no complete fold")
    r = F.col("r")
    roles = []
    for k, train_end, start in folds:
        roles.append(F.when(r < train_end, F.struct(F.lit(k).alias("fold"), F.lit("train").alias("role"))))
        roles.append(F.when((r >= start) & (r < start + v),
                            F.struct(F.lit(k).alias("fold"), F.lit("validation").alias("role"))))
    out = p.frame.select(ID, F.explode(F.filter(F.array(*roles), lambda x: x.isNotNull())).alias("f"))
    return out.select(F.col("f.fold").cast("int").alias("fold"), "f.role", ID)


CV_EXPANDING_SQL = f"""WITH {SPLIT_SQL.strip()},
v AS (SELECT floor(0.1::DOUBLE * max(n_all))::BIGINT AS v, max(n_all) AS n FROM pos),
f AS (SELECT k, k * v AS te, v, n FROM v, range(1, 6) t(k)),
c AS (SELECT f.*, (SELECT transaction_dt FROM pos WHERE r = f.te - 1) AS cut FROM f WHERE f.te - 1 < f.n),
s AS (SELECT c.*, (SELECT count(*) FROM pos WHERE transaction_dt <= c.cut) AS st FROM c),
ok AS (SELECT * FROM s WHERE k < coalesce((SELECT min(k) FROM s WHERE st + v > n), 999))
SELECT k::INTEGER AS fold, 'train' AS role, transaction_id FROM ok JOIN pos ON r < te
UNION ALL
SELECT k::INTEGER, 'validation', transaction_id FROM ok JOIN pos ON r >= st AND r < st + v"""


def cv_rolling_folds(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Fold i trains on the first floor((0.5+0.1i)n) rows and validates on the next floor(0.1n)."""
    p = _positions(spark, data_dir)
    v = int(math.floor(0.1 * p.n))
    r = F.col("r")
    roles = []
    for i in range(folds):
        cut = int(math.floor((0.5 + 0.1 * i) * p.n))
        roles.append(F.when(r < cut, F.struct(F.lit(i).alias("fold"), F.lit("train").alias("role"))))
        roles.append(F.when((r >= cut) & (r < cut + v),
                            F.struct(F.lit(i).alias("fold"), F.lit("validation").alias("role"))))
    out = p.frame.select(ID, F.explode(F.filter(F.array(*roles), lambda x: x.isNotNull())).alias("f"))
    return out.select(F.col("f.fold").cast("int").alias("fold"), "f.role", ID)


CV_ROLLING_FOLDS_SQL = f"""WITH {SPLIT_SQL.strip()},
f AS (SELECT unnest([0, 1, 2]) AS fold)
SELECT fold, 'train' AS role, transaction_id FROM pos, f WHERE r < floor((0.5 + 0.1 * fold)::DOUBLE * n_all)
UNION ALL
SELECT fold, 'validation', transaction_id FROM pos, f
WHERE r >= floor((0.5 + 0.1 * fold)::DOUBLE * n_all)
  AND r < floor((0.5 + 0.1 * fold)::DOUBLE * n_all) + floor(0.1::DOUBLE * n_all)"""


def tail_holdout(spark: SparkSession, data_dir: str, holdout: float = 0.1) -> DataFrame:
    """The latest ``holdout`` share of labelled rows is held out for early stopping."""
    p = _positions(spark, data_dir)
    cut = int(math.floor((1 - holdout) * p.n))
    return p.frame.select(ID, F.when(F.col("r") < cut, "train").otherwise("holdout").alias("role"))


TAIL_HOLDOUT_SQL = f"""WITH {SPLIT_SQL.strip()}
SELECT transaction_id, CASE WHEN r < floor(0.9::DOUBLE * n_all) THEN 'train' ELSE 'holdout' END AS role FROM pos"""


def _split_stats(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    p = split_positions(read_table(spark, data_dir, LABELLED))
    return p.frame, p.n


def validate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, null times, time bounds, and whether it ends strictly before the next begins."""
    frame, _ = _split_stats(spark, data_dir)
    per = frame.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(TIME).isNull()).alias("null_times"),
        F.min(TIME).alias("min_dt"), F.max(TIME).alias("max_dt"))
    # Four rows: a single-partition window here is bounded by the number of splits.
    nxt = Window.orderBy(split_rank())
    per = per.withColumn("_next_min", F.lead("min_dt").over(nxt))
    ok = ((F.col("rows") > 0) & (F.col("null_times") == 0)
          & (F.col("_next_min").isNull() | (F.col("max_dt") < F.col("_next_min"))))
    return per.select("split", "rows", "null_times", "min_dt", "max_dt", ok.alias("ok"))


VALIDATE_TIMELINE_SQL = f"""WITH {SPLIT_SQL.strip()},
g AS (SELECT split, count(*) AS rows, count(*) FILTER (WHERE transaction_dt IS NULL) AS null_times,
             min(transaction_dt) AS min_dt, max(transaction_dt) AS max_dt,
             CASE split WHEN 'train' THEN 0 WHEN 'validation' THEN 1 WHEN 'calibration' THEN 2 ELSE 3 END AS k
      FROM sp GROUP BY split)
SELECT split, rows, null_times, min_dt, max_dt,
       rows > 0 AND null_times = 0 AND (lead(min_dt) OVER (ORDER BY k) IS NULL
                                        OR max_dt < lead(min_dt) OVER (ORDER BY k)) AS ok
FROM g"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, share of all rows, first and last time."""
    frame, n = _split_stats(spark, data_dir)
    return frame.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min(TIME).alias("first_dt"), F.max(TIME).alias("last_dt")
    ).select("split", "rows", (F.col("rows") / F.lit(float(n))).alias("share"), "first_dt", "last_dt")


SPLIT_SUMMARY_SQL = f"""WITH {SPLIT_SQL.strip()}
SELECT split, count(*) AS rows, count(*) / any_value(n_all)::DOUBLE AS share,
       min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM sp GROUP BY split"""


def _label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    s = labelled_split(spark, data_dir, [LABEL])
    return s.groupBy("split").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col(LABEL) == 1).alias("fraud"),
        F.count_if(F.col(LABEL) == 0).alias("legit"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and legitimate counts and rates per split."""
    d = _label_rates(spark, data_dir)
    return d.select("split", "total", "fraud", "legit", (F.col("fraud") / F.col("total")).alias("fraud_rate"),
                    (F.col("legit") / F.col("total")).alias("legit_rate"))


LABEL_DISTRIBUTION_SQL = f"""WITH {SPLIT_SQL.strip()}
SELECT split, count(*) AS total, count(*) FILTER (WHERE is_fraud = 1) AS fraud,
       count(*) FILTER (WHERE is_fraud = 0) AS legit,
       count(*) FILTER (WHERE is_fraud = 1) / count(*)::DOUBLE AS fraud_rate,
       count(*) FILTER (WHERE is_fraud = 0) / count(*)::DOUBLE AS legit_rate
FROM sp GROUP BY split"""


def label_shift(spark: SparkSession, data_dir: str, alert_at: float = 0.02) -> DataFrame:
    """Largest fraud-rate change between adjacent splits, with an alert flag."""
    s = labelled_split(spark, data_dir, [LABEL])
    rates = s.groupBy("split").agg(F.avg(LABEL).alias("rate"))
    # At most four rows: the single-partition window is bounded by the split count.
    w = Window.orderBy(split_rank())
    d = rates.withColumn("d", F.abs(F.col("rate") - F.lag("rate").over(w)))
    return d.agg(F.max("d").alias("max_shift")).select(
        "max_shift", (F.col("max_shift") > alert_at).alias("alert"))


LABEL_SHIFT_SQL = f"""WITH {SPLIT_SQL.strip()},
g AS (SELECT split, avg(is_fraud) AS rate,
             CASE split WHEN 'train' THEN 0 WHEN 'validation' THEN 1 WHEN 'calibration' THEN 2 ELSE 3 END AS k
      FROM sp GROUP BY split),
d AS (SELECT abs(rate - lag(rate) OVER (ORDER BY k)) AS d FROM g)
SELECT max(d) AS max_shift, max(d) > 0.02 AS alert FROM d"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class weight N/P on train, and balanced weights n/(2P), n/(2N)."""
    s = labelled_split(spark, data_dir, [LABEL]).where(F.col("split") == "train")
    c = s.agg(F.count_if(F.col(LABEL) == 1).alias("P"), F.count_if(F.col(LABEL) != 1).alias("N"))
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    return c.select(
        F.when(F.col("P") == 0, 1.0).otherwise(N / P).alias("pos_weight"),
        F.when(F.col("P") > 0, (P + N) / (2 * P)).alias("w_pos"),
        F.when(F.col("N") > 0, (P + N) / (2 * N)).alias("w_neg"))


CLASS_WEIGHTS_SQL = f"""WITH {SPLIT_SQL.strip()},
c AS (SELECT count(*) FILTER (WHERE is_fraud = 1)::DOUBLE AS P, count(*) FILTER (WHERE is_fraud <> 1)::DOUBLE AS N
      FROM sp WHERE split = 'train')
SELECT CASE WHEN P = 0 THEN 1.0 ELSE N / P END AS pos_weight,
       CASE WHEN P > 0 THEN (P + N) / (2 * P) END AS w_pos,
       CASE WHEN N > 0 THEN (P + N) / (2 * N) END AS w_neg FROM c"""


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """All labelled and unlabelled rows by column name (copies kept), tagged with their origin."""
    lab = read_table(spark, data_dir, LABELLED).withColumn("origin", F.lit("labelled"))
    unl = read_table(spark, data_dir, UNLABELLED).withColumn("origin", F.lit("unlabelled"))
    u = lab.unionByName(unl, allowMissingColumns=True)
    return u.select("origin", *[c for c in lab.columns if c != "origin"])


UNION_SPLITS_SQL = """SELECT 'labelled' AS origin, * FROM card_txn
UNION ALL BY NAME
SELECT 'unlabelled' AS origin, * FROM txn_unscored"""


def capped_sample(spark: SparkSession, data_dir: str, cap: int = 20_000, seed: int = 42) -> DataFrame:
    """Seeded uniform sample without replacement of at most ``cap`` distinct rows per period.

    Rows are ranked by a seeded hash of the id, so the choice does not depend on partitioning.
    """
    out = None
    for side, table in (("source", LABELLED), ("target", UNLABELLED)):
        ids = transactions(spark, data_dir, table).select(ID)
        pick = hash_sample(ids, cap, seed).select(F.lit(side).alias("side"), ID)
        out = pick if out is None else out.unionByName(pick)
    return out
