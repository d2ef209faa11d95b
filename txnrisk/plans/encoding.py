"""Train-fitted encoders, entity statistics and column filters over the labelled table.

All jobs fit on the train split of the four-way time split and apply the fit to
every distinct transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import log_amount, time_parts
from ..operators.encoders import count_encode, frequency_encode, ordinal_encode, pair_encode
from ..operators.entity_stats import attach_entity_stats, deviation_columns
from ..operators.order import one_row_each
from ..operators.selection import constant_filter, feature_array, numeric_feature_columns, variance_filter
from ..session import cut_lineage
from ..sources.tables import AMOUNT, CARD, ID, LABEL, LABELLED, TIME, read_table, transactions
from .evaluation import SPLIT_SQL
from .features import split_deciles
from .splits import labelled_split

CATEGORICAL = ["product_cd", "card4", "card6", "p_emaildomain", "r_emaildomain"]
STAT_ENTITIES = ["card1", "card2", "addr1"]
PAIRS = [("card1", "addr1"), ("card1", "p_emaildomain"), ("card1", "r_emaildomain"),
         ("card2", "addr1"), ("addr1", "p_emaildomain")]
NON_FEATURES = (ID, TIME, LABEL)


def _split(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """All transactions and the train ones. With ``cols`` they are stored, as every fit and every join reads them again."""
    s = labelled_split(spark, data_dir, cols)
    if cols is not None:
        s = cut_lineage(s)
    return s, s.where(F.col("split") == "train")


def frequency_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """String columns replaced by their train frequency (0 for null or unseen)."""
    s, train = _split(spark, data_dir, CATEGORICAL)
    out = frequency_encode(train, s, CATEGORICAL)
    return out.select(ID, *[f"{c}_freq" for c in CATEGORICAL])


def _fit_sql(select: str) -> str:
    return f"WITH {SPLIT_SQL.strip()},\ntrain AS (SELECT * FROM sp WHERE split = 'train')\n{select}"


FREQUENCY_ENCODE_SQL = _fit_sql("SELECT sp.transaction_id, " + ", ".join(
    f"CASE WHEN sp.{c} IS NULL THEN 0 ELSE (SELECT count(*) FILTER (WHERE t.{c} = sp.{c}) / count(t.{c})::DOUBLE "
    f"FROM train t) END AS {c}_freq" for c in CATEGORICAL) + " FROM sp")


def count_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """String columns replaced by their train row count (0 for null or unseen)."""
    s, train = _split(spark, data_dir, CATEGORICAL)
    return count_encode(train, s, CATEGORICAL).select(ID, *[f"{c}_count" for c in CATEGORICAL])


COUNT_ENCODE_SQL = _fit_sql("SELECT sp.transaction_id, " + ", ".join(
    f"coalesce((SELECT count(*) FROM train t WHERE t.{c} = sp.{c}), 0) AS {c}_count" for c in CATEGORICAL)
    + " FROM sp")


def ordinal_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """String columns replaced by codes in code-point order of train values (null as 'MISSING')."""
    s, train = _split(spark, data_dir, CATEGORICAL)
    return ordinal_encode(train, s, CATEGORICAL).select(ID, *CATEGORICAL)


ORDINAL_ENCODE_SQL = _fit_sql(
    ", ".join([""] + [f"v_{c} AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS code "
                      f"FROM (SELECT DISTINCT coalesce({c}, 'MISSING') AS v FROM train))" for c in CATEGORICAL])
    + "\nSELECT sp.transaction_id, " + ", ".join(
        f"coalesce((SELECT code FROM v_{c} WHERE v = coalesce(sp.{c}, 'MISSING')), -1) AS {c}"
        for c in CATEGORICAL) + " FROM sp")


def interaction_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity pairs coded by the order of their first train appearance (-1 if unseen)."""
    s, train = _split(spark, data_dir, sorted({c for p in PAIRS for c in p}))
    out = pair_encode(train, s, PAIRS, TIME, ID)
    return out.select(ID, *[f"{a}_{b}_code" for a, b in PAIRS])


INTERACTION_ENCODE_SQL = _fit_sql(
    ", ".join([""] + [
        f"p{i} AS (SELECT {a}, {b}, (row_number() OVER (ORDER BY min(r)) - 1) AS code FROM train GROUP BY {a}, {b})"
        for i, (a, b) in enumerate(PAIRS)])
    + "\nSELECT sp.transaction_id, " + ", ".join(
        f"coalesce((SELECT code FROM p{i} WHERE p{i}.{a} IS NOT DISTINCT FROM sp.{a} "
        f"AND p{i}.{b} IS NOT DISTINCT FROM sp.{b}), -1) AS {a}_{b}_code" for i, (a, b) in enumerate(PAIRS))
    + " FROM sp")


def entity_stats_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-only amount mean, std, median, count, max and min per card1, card2 and addr1."""
    s, train = _split(spark, data_dir, [AMOUNT, *STAT_ENTITIES])
    out = s
    for e in STAT_ENTITIES:
        out = attach_entity_stats(out, train, e, AMOUNT)
    return out.select(ID, "split", *[f"{e}_amt_{st}" for e in STAT_ENTITIES
                                     for st in ("mean", "std", "median", "count", "max", "min")])


ENTITY_STATS_JOIN_SQL = _fit_sql(
    ", ".join([""] + [
        f"s_{e} AS (SELECT {e} AS k, avg(transaction_amt) AS mean, stddev_samp(transaction_amt) AS std, "
        f"median(transaction_amt) AS median, count(transaction_amt) AS cnt, max(transaction_amt) AS mx, "
        f"min(transaction_amt) AS mn FROM train WHERE {e} IS NOT NULL GROUP BY {e})" for e in STAT_ENTITIES])
    + "\nSELECT sp.transaction_id, sp.split, " + ", ".join(
        f"s_{e}.mean AS {e}_amt_mean, coalesce(s_{e}.std, 0) AS {e}_amt_std, s_{e}.median AS {e}_amt_median, "
        f"coalesce(s_{e}.cnt, 0) AS {e}_amt_count, s_{e}.mx AS {e}_amt_max, s_{e}.mn AS {e}_amt_min"
        for e in STAT_ENTITIES)
    + " FROM sp " + " ".join(f"LEFT JOIN s_{e} ON s_{e}.k = sp.{e}" for e in STAT_ENTITIES))


def deviation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amount against its card's train-only mean, sample std and median."""
    s, train = _split(spark, data_dir, [AMOUNT, CARD])
    st = attach_entity_stats(s, train, CARD, AMOUNT, name="_{stat}", fill_spread=False)
    rm, z, rmed = deviation_columns(F.col(AMOUNT), F.col("_mean"), F.col("_std"), F.col("_median"))
    return st.select(ID, rm.alias("card1_amt_ratio_mean"), z.alias("card1_amt_z"),
                     rmed.alias("card1_amt_ratio_median"))


def _fin(expr: str, fill: str) -> str:
    return f"CASE WHEN ({expr}) IS NULL OR isnan({expr}) OR isinf({expr}) THEN {fill} ELSE {expr} END"


DEVIATION_FEATURES_SQL = _fit_sql(
    """, s AS (SELECT card1 AS k, avg(transaction_amt) AS mean, stddev_samp(transaction_amt) AS std,
              median(transaction_amt) AS median FROM train WHERE card1 IS NOT NULL GROUP BY card1),
j AS (SELECT sp.transaction_id, sp.transaction_amt AS x, s.mean, s.std, s.median FROM sp LEFT JOIN s ON s.k = sp.card1)
SELECT transaction_id, """ + _fin("x / (mean + 1e-6)", "1") + " AS card1_amt_ratio_mean, "
    + _fin("(x - mean) / (std + 1e-6)", "0") + " AS card1_amt_z, "
    + _fin("x / (median + 1e-6)", "1") + " AS card1_amt_ratio_median FROM j")


def static_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full static feature set per transaction: clock parts, log amount, amount decile within
    the split, train-only entity statistics, card deviations and pair codes."""
    pair_cols = sorted({c for p in PAIRS for c in p})
    # The split frame feeds eight train-only fits and the deciles: materialise it once.
    s, train = _split(spark, data_dir, [AMOUNT, *STAT_ENTITIES, *pair_cols])
    # Each join may shuffle all rows, so the ones that add least come first and what needs no join comes last.
    out = s.join(split_deciles(s).select(ID, "decile"), ID, "left")
    out = pair_encode(train, out, PAIRS, TIME, ID)
    for e in STAT_ENTITIES:
        out = attach_entity_stats(out, train, e, AMOUNT, fill_spread=False)
    joined = [c for c in out.columns if c not in s.columns]
    codes = [f"{a}_{b}_code" for a, b in PAIRS]
    out = time_parts(out, TIME).withColumn("log_amt", log_amount(F.col(AMOUNT)))
    clock = [c for c in out.columns if c not in s.columns and c not in joined]
    for e in ("card1", "card2"):
        rm, z, rmed = deviation_columns(F.col(AMOUNT), F.col(f"{e}_amt_mean"), F.col(f"{e}_amt_std"),
                                        F.col(f"{e}_amt_median"))
        out = out.withColumns({f"{e}_amt_ratio_mean": rm, f"{e}_amt_z": z, f"{e}_amt_ratio_median": rmed})
    deviations = [c for c in out.columns if c not in s.columns and c not in joined and c not in clock]
    for e in STAT_ENTITIES:
        out = out.withColumns({f"{e}_amt_std": F.coalesce(f"{e}_amt_std", F.lit(0.0)),
                               f"{e}_amt_count": F.coalesce(f"{e}_amt_count", F.lit(0)).cast("long")})
    stats = [c for c in joined if c != "decile" and c not in codes]
    return out.select(ID, *[c for c in s.columns if c not in (ID, "r")], *clock, *stats, *deviations, *codes, "decile")


def drop_constant(spark: SparkSession, data_dir: str, threshold: float = 0.999) -> DataFrame:
    """Per candidate column: share of its commonest train value and whether it is dropped."""
    s, train = _split(spark, data_dir)
    cols = [c for c in transactions(spark, data_dir).columns if c not in NON_FEATURES]
    return constant_filter(train, cols, threshold)


def drop_low_variance(spark: SparkSession, data_dir: str, threshold: float = 1e-5) -> DataFrame:
    """Per numeric candidate column: train sample variance and whether it is dropped."""
    s, train = _split(spark, data_dir)
    cols = numeric_feature_columns(transactions(spark, data_dir), NON_FEATURES)
    return variance_filter(train, cols, threshold)


def feature_matrix(spark: SparkSession, data_dir: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """transaction_id, label and the numeric features (table order) as array<double>, NaN for missing."""
    txn = read_table(spark, data_dir, LABELLED)
    cols = numeric_feature_columns(txn, NON_FEATURES + tuple(drop))
    return one_row_each(txn.select(ID, F.col(LABEL).cast("int").alias("label"), feature_array(txn, cols).alias("features")))
