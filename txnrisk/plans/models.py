"""Model jobs: boosted-tree training and scoring, baselines, feature selection, the
train-and-decide pipeline, batch scoring into a template, the rule-then-model cascade
and the rolling backtest."""

from __future__ import annotations

import hashlib
import math
import os
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import NUMERIC
from ..operators import decisions as D
from ..operators import rules as R
from ..operators.calibration import SigmoidCalibrator
from ..operators.models import (GbtParams, add_class_weight, build_features, feature_columns,
                                fit_features, fit_forest, fit_logistic, fraud_probability, gain_importance,
                                load_bundle, save_bundle, split_counts, train_gbt)
from ..operators.order import attach_split, distinct_rows, split_positions
from ..operators.ranking import confusion_rates, ranking_summary, safe_div
from ..operators.selection import constant_filter, variance_filter
from ..session import cut_lineage, scratch_path, storage_root
from ..sources.tables import (ID, IDENTITY, LABEL, LABELLED, TEMPLATE, TIME, UNLABELLED, read_table,
                              path_exists, transactions, with_identity, write_submission)
from .rules import rule_input

NON_FEATURES = (ID, TIME, LABEL)


def _split_frame(spark: SparkSession, data_dir: str, identity: bool) -> DataFrame:
    txn = read_table(spark, data_dir, LABELLED)
    if identity:
        txn = with_identity(txn, read_table(spark, data_dir, IDENTITY))
    return attach_split(txn)  # counts repeated transactions once


def _fit(spark: SparkSession, data_dir: str, identity: bool = False, history: bool = False,
         params: GbtParams = GbtParams()):
    """Trains on the train split with early stopping on validation; returns (model, spec, features frame)."""
    df = _split_frame(spark, data_dir, identity)
    spec = fit_features(df.where(F.col("split") == "train").drop("r", "split"), history)
    feats = cut_lineage(build_features(df, spec))
    spec.feature_cols = feature_columns(feats)
    feats = feats.withColumn("_train", F.col("split") == "train").withColumn("_valid", F.col("split") == "validation")
    feats, _ = add_class_weight(feats, F.col("_train"))
    model = train_gbt(feats, spec.feature_cols, "_train", "_valid", params)
    return model, spec, feats


def _scores(model, feats: DataFrame) -> DataFrame:
    return fraud_probability(model, feats).select(ID, "split", F.col(LABEL).cast("int").alias("label"), "score")


def gbt_train(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Boosted trees on frequency-encoded transaction columns; ROC-AUC and average precision on
    validation and test. The model is saved with its feature names."""
    model, spec, feats = _fit(spark, data_dir)
    save_bundle(path or scratch_path(spark, "gbt"), model, spec, {})
    s = _scores(model, feats).where(F.col("split").isin("validation", "test"))
    return ranking_summary(s, ["split"]).select("split", "roc_auc", "average_precision")


def model_score(spark: SparkSession, data_dir: str, calibrate: bool = False) -> DataFrame:
    """Scores every distinct labelled and unlabelled transaction with the trained model
    (optionally through a sigmoid calibrator fitted on the calibration split)."""
    model, spec, feats = _fit(spark, data_dir)
    unl = distinct_rows(read_table(spark, data_dir, UNLABELLED))
    unl_feats = build_features(unl, spec)
    cols = spec.feature_cols
    both = feats.select(ID, *cols).unionByName(unl_feats.select(ID, *cols))
    out = fraud_probability(model, both).select(ID, "score")
    if calibrate:
        cal = _scores(model, feats).where(F.col("split") == "calibration")
        out = SigmoidCalibrator.fit(cal).transform(out, "score", "score")
    return out


def feature_importance(spark: SparkSession, data_dir: str, kind: str = "gain") -> DataFrame:
    """Every feature of the trained model by importance (gain share, or split count), rank from 1."""
    model, spec, _ = _fit(spark, data_dir)
    imp = gain_importance(model, spec.feature_cols) if kind == "gain" else \
        {k: float(v) for k, v in split_counts(model, spec.feature_cols).items()}
    ranked = sorted(((c.removesuffix("_freq"), v) for c, v in imp.items()), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


# ---------------------------------------------------------------- feature selection

def _importance_by_splits(spark: SparkSession, train: DataFrame, cols: list[str], top_k: int,
                          n_trees: int = 200) -> list[tuple[str, float]]:
    """Split counts of a 200-tree model (depth 6, rate 0.05, row / column fraction 0.8), top ``top_k``."""
    spec = fit_features(train.select(*cols, LABEL), history=False, exclude=(LABEL,))
    feats = build_features(train.select(ID, *cols, LABEL), spec)
    fcols = [c for c in feature_columns(feats) if c != ID]
    feats = feats.withColumn("_train", F.lit(True))
    params = GbtParams(step_size=0.05, max_depth=6, subsampling_rate=0.8, feature_fraction=0.8,
                       min_instances_per_node=1, max_iter=n_trees)
    model = train_gbt(feats, fcols, "_train", None, params, weight=None)
    counts = split_counts(model, fcols)
    named = {c[:-len("_freq")] if c.endswith("_freq") else c: float(v) for c, v in counts.items()}
    return sorted(named.items(), key=lambda t: (-t[1], t[0]))[:top_k]


def select_by_importance(spark: SparkSession, data_dir: str, top_k: int = 150) -> DataFrame:
    """The features a boosted-tree model on train splits on most often (top ``top_k``)."""
    df = _split_frame(spark, data_dir, False)
    train = df.where(F.col("split") == "train")
    cols = [c for c in transactions(spark, data_dir).columns if c not in NON_FEATURES]
    top = _importance_by_splits(spark, train, cols, top_k)
    return spark.createDataFrame([(c, v, i + 1) for i, (c, v) in enumerate(top)],
                                 "column string, importance double, rank int")


def select_features(spark: SparkSession, data_dir: str, top_k: int = 150) -> DataFrame:
    """Constant filter, then variance filter, then importance; the stage each candidate stopped at."""
    df = _split_frame(spark, data_dir, False)
    train = df.where(F.col("split") == "train")
    cols = [c for c in transactions(spark, data_dir).columns if c not in NON_FEATURES]
    const = {r["column"] for r in constant_filter(train, cols).where("dropped").collect()}
    kinds = {f.name: f.dataType for f in train.schema.fields}
    numeric = [c for c in cols if c not in const and isinstance(kinds[c], NUMERIC)]
    low_var = {r["column"] for r in variance_filter(train, numeric).where("dropped").collect()} if numeric else set()
    rest = [c for c in cols if c not in const and c not in low_var]
    kept = {c for c, _ in _importance_by_splits(spark, train, rest, top_k)} if rest else set()
    stage = {c: "constant" if c in const else "variance" if c in low_var else "kept" if c in kept else "importance"
             for c in cols}
    return spark.createDataFrame(sorted(stage.items()), "column string, stage string")


# ---------------------------------------------------------------- baselines

def _baseline_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    df = _split_frame(spark, data_dir, False)
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in NON_FEATURES
            and f.name != "r"]
    # Missing values (and the rare infinities, which no linear model accepts) become -999.
    clean = [F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")) | (F.abs(F.col(c)) == math.inf), -999.0)
             .otherwise(F.col(c).cast("double")).alias(c) for c in cols]
    return df.select(ID, "split", F.col(LABEL).cast("double").alias(LABEL), *clean), cols


def _balanced(df: DataFrame) -> tuple[DataFrame, float]:
    c = df.where(F.col("split") == "train").agg(F.count_if(F.col(LABEL) == 1).alias("P"),
                                                F.count_if(F.col(LABEL) != 1).alias("N")).first()
    n = c["P"] + c["N"]
    wp = n / (2 * c["P"]) if c["P"] else 0.0
    wn = n / (2 * c["N"]) if c["N"] else 0.0
    return df.withColumn("w", F.when(F.col(LABEL) == 1, wp).otherwise(wn)), wp * c["P"] + wn * c["N"]


def _validation_metrics(model, df: DataFrame, name: str) -> DataFrame:
    s = fraud_probability(model, df.where(F.col("split") == "validation")).select(
        F.col(LABEL).cast("int").alias("label"), "score")
    return ranking_summary(s, []).select(F.lit(name).alias("model"), "roc_auc", "average_precision")


def baseline_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train's commonest class as a constant prediction, scored on validation."""
    df = _split_frame(spark, data_dir, False)
    c = df.groupBy("split").agg(F.count_if(F.col(LABEL) == 1).alias("P"), F.count(F.lit(1)).alias("n"))
    t = c.where(F.col("split") == "train").select(F.when(F.col("P") * 2 > F.col("n"), 1).otherwise(0).alias("pred"))
    v = c.where(F.col("split") == "validation")
    j = t.withColumn("_k", F.lit(1)).join(v.withColumn("_k", F.lit(1)), "_k")
    return j.select(F.col("pred").cast("int").alias("predicted"), F.lit(0.5).alias("roc_auc"),
                    (F.col("P") / F.col("n")).alias("average_precision"),
                    F.when(F.col("pred") == 1, F.col("P") / F.col("n"))
                    .otherwise(1 - F.col("P") / F.col("n")).alias("accuracy"))


def baseline_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced L2 logistic regression (C = 1) on -999-imputed numeric columns."""
    df, cols = _baseline_frame(spark, data_dir)
    df, wsum = _balanced(df)
    model = fit_logistic(df.where(F.col("split") == "train"), cols, "w", reg=1.0 / wsum)
    return _validation_metrics(model, df, "logistic").drop("model")


def baseline_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 class-weighted trees of depth 15 (at least 10 rows per leaf) on -999-imputed columns."""
    df, cols = _baseline_frame(spark, data_dir)
    df, _ = _balanced(df)
    model = fit_forest(df.where(F.col("split") == "train"), cols, "w")
    return _validation_metrics(model, df, "forest").drop("model")


def baseline_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority, logistic and forest baselines on the same validation rows."""
    maj = baseline_majority(spark, data_dir).select(F.lit("majority").alias("model"), "roc_auc", "average_precision")
    return maj.unionByName(baseline_logistic(spark, data_dir).select(F.lit("logistic").alias("model"), "*")) \
              .unionByName(baseline_forest(spark, data_dir).select(F.lit("forest").alias("model"), "*"))


# ---------------------------------------------------------------- end-to-end jobs

def _long(df: DataFrame, split: str, metrics: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[F.struct(F.lit(split).alias("split"), F.lit(m).alias("metric"),
                                                  F.col(m).cast("double").alias("value")) for m in metrics]))
                     .alias("kv")).select("kv.*")


def train_and_decide(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Trains on the time split (identity and card history included), fits review / block
    thresholds on validation scores and reports their effect on test.

    Saves the model, encodings and thresholds, and writes (transaction_id, split, label, score)
    for validation and test under ``path``.
    """
    path = path or scratch_path(spark, "train-and-decide")
    model, spec, feats = _fit(spark, data_dir, identity=True, history=True)
    scores = _scores(model, feats).where(F.col("split").isin("validation", "test"))
    scores.write.mode("overwrite").parquet(os.path.join(path, "scores"))
    scores = spark.read.parquet(os.path.join(path, "scores"))
    val, test = scores.where(F.col("split") == "validation"), scores.where(F.col("split") == "test")
    th = D.thresholds_balanced(val, max_review_rate=1.0, max_false_decline=1.0).first()
    low, high = float(th["low"]), float(th["high"])
    save_bundle(os.path.join(path, "bundle"), model, spec, {"review_threshold": low, "block_threshold": high})
    rank = ranking_summary(val, []).select("roc_auc", "average_precision")
    rates = D.tier_rates(D.tier_counts(test, low, high)).withColumnRenamed("capture_rate", "fraud_blocked_rate")
    fit = spark.createDataFrame([("fit", "review_threshold", low), ("fit", "block_threshold", high)],
                                "split string, metric string, value double")
    return (_long(rank, "validation", ["roc_auc", "average_precision"])
            .unionByName(_long(rates, "test", ["approve_rate", "review_rate", "block_rate", "fraud_blocked_rate",
                                               "false_decline_rate", "total_recall"]))
            .unionByName(fit))


def batch_score_submission(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Trains on all labelled history (its latest 10% only for early stopping) and scores the
    unlabelled transactions on one shared timeline, aligned to the template's rows and order.

    Writes a headered CSV (transaction_id, is_fraud) in ``row_pos`` order under ``path``.
    """
    path = path or scratch_path(spark, "submission")
    ident = read_table(spark, data_dir, IDENTITY)
    lab = with_identity(distinct_rows(read_table(spark, data_dir, LABELLED)), ident).withColumn("origin", F.lit("labelled"))
    unl = with_identity(distinct_rows(read_table(spark, data_dir, UNLABELLED)), ident).withColumn("origin", F.lit("unlabelled"))
    timeline = lab.unionByName(unl, allowMissingColumns=True)
    lab_pos = split_positions(lab.select(ID, TIME), cuts=(("train", 0.9),)).frame.select(
        ID, (F.col("split") != "train").alias("_holdout"))
    spec = fit_features(lab.drop("origin"), history=True)
    feats = build_features(timeline, spec, timeline=timeline)
    spec.feature_cols = feature_columns(feats)
    feats = cut_lineage(feats.join(lab_pos, ID, "left"))
    feats = feats.withColumn("_train", (F.col("origin") == "labelled") & ~F.col("_holdout")) \
                 .withColumn("_valid", (F.col("origin") == "labelled") & F.col("_holdout"))
    feats, _ = add_class_weight(feats, F.col("_train"))
    model = train_gbt(feats, spec.feature_cols, "_train", "_valid")
    scored = fraud_probability(model, feats.where(F.col("origin") == "unlabelled")).select(ID, "score")
    tpl = read_table(spark, data_dir, TEMPLATE).select("row_pos", ID)
    out = tpl.join(scored, ID, "left").select("row_pos", ID, F.col("score").cast("double").alias(LABEL))
    write_submission(out, os.path.join(path, "submission_csv"))
    return out.orderBy("row_pos").select(ID, LABEL)


def _cascade_model(spark: SparkSession, data_dir: str):
    model, spec, feats = _fit(spark, data_dir)
    val = _scores(model, feats).where(F.col("split") == "validation")
    best = D.best_threshold(val, metric="f_beta", beta=2.0).first()
    return model, spec, feats, val, float(best["threshold"]), float(best["value"])


def _cascade_path(spark: SparkSession, data_dir: str) -> str:
    """Where the cascade's model for one data folder is kept unless a path is given."""
    return os.path.join(storage_root(spark), "cascade", hashlib.sha256(data_dir.encode()).hexdigest()[:16])


def cascade_train(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Second-tier model of the cascade and its F2-optimal threshold on validation, saved together for ``cascade_score``."""
    model, spec, _, val, th, f2 = _cascade_model(spark, data_dir)
    save_bundle(path or _cascade_path(spark, data_dir), model, spec, {"threshold": th})
    auc = ranking_summary(val, []).select("roc_auc")
    return auc.select(F.lit(th).alias("threshold"), F.lit(f2).alias("f2"), "roc_auc")


def _cascade_bundle(spark: SparkSession, data_dir: str, path: str | None):
    """The saved model of the cascade, which is trained only if none has been saved completely."""
    path = path or _cascade_path(spark, data_dir)
    if not path_exists(spark, os.path.join(path, "meta", "_SUCCESS")):
        cascade_train(spark, data_dir, path)
    return load_bundle(spark, path)


def _cascade_rows(spark: SparkSession, data_dir: str, path: str | None) -> DataFrame:
    model, spec, meta = _cascade_bundle(spark, data_dir, path)
    th, feats = meta["threshold"], build_features(distinct_rows(read_table(spark, data_dir, LABELLED)), spec)
    ev = R.evaluate(rule_input(spark, data_dir), R.default_rules()).select(ID, "flagged", "fired")
    flagged = ev.where("flagged").join(feats, ID)
    scored = fraud_probability(model, flagged).select(
        ID, F.lit(2).alias("tier"), "flagged", F.col("fired").alias("reasons"), "score",
        (F.col("score") >= th).cast("int").alias("prediction"))
    passed = ev.where(~F.col("flagged")).select(
        ID, F.lit(1).alias("tier"), "flagged", F.col("fired").alias("reasons"), F.lit(0.0).alias("score"),
        F.lit(0).alias("prediction"))
    return scored.unionByName(passed)


def cascade_score(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rules first; only flagged transactions reach the saved model and its threshold.

    The model is trained only if none has been saved yet.
    """
    return _cascade_rows(spark, data_dir, path)


def cascade_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rows ending at each tier and their shares, and the cascade's final confusion metrics and ROC-AUC."""
    rows = _cascade_rows(spark, data_dir, path).join(transactions(spark, data_dir).select(ID, LABEL), ID)
    y, p = F.col(LABEL) == 1, F.col("prediction") == 1
    c = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("tier") == 1).alias("tier1_rows"),
                 F.count_if(F.col("tier") == 2).alias("tier2_rows"), F.count_if(p & y).alias("tp"),
                 F.count_if(~p & ~y).alias("tn"), F.count_if(p & ~y).alias("fp"), F.count_if(~p & y).alias("fn"))
    c = confusion_rates(c).withColumn("tier1_share", safe_div(F.col("tier1_rows"), F.col("n"))) \
                          .withColumn("tier2_share", safe_div(F.col("tier2_rows"), F.col("n")))
    auc = ranking_summary(rows.select(F.col(LABEL).alias("label"), "score"), []).select(
        F.coalesce("roc_auc", F.lit(0.0)).alias("roc_auc"))
    c = c.withColumn("_k", F.lit(1)).join(auc.withColumn("_k", F.lit(1)), "_k")
    metrics = ["tier1_rows", "tier2_rows", "tier1_share", "tier2_share", "tp", "tn", "fp", "fn", "precision",
               "recall", "specificity", "f1", "roc_auc"]
    return _long(c, "", metrics).select("metric", "value")


def cascade_ablation(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """What each tier of the saved cascade contributes: its counts with both tiers, the model alone and the rules alone.

    Without the model, flagged rows stay undecided. Every row is scored once and all settings come from one aggregation.
    """
    model, spec, meta = _cascade_bundle(spark, data_dir, path)
    txn = distinct_rows(read_table(spark, data_dir, LABELLED))
    flags = R.evaluate(rule_input(spark, data_dir), R.default_rules()).select(ID, "flagged")
    rows = fraud_probability(model, build_features(txn, spec)).select(ID, (F.col("score") >= meta["threshold"]).alias("hit")) \
        .join(flags, ID).join(txn.select(ID, (F.col(LABEL) == 1).alias("fraud")), ID)
    flagged, hit, fraud, none = F.col("flagged"), F.col("hit"), F.col("fraud"), F.lit(False)
    settings = {"both": (flagged, none, flagged & hit), "model_only": (F.lit(True), none, hit), "rules_only": (none, flagged, none)}
    counts = [F.struct(F.lit(name).alias("setting"), F.count(F.lit(1)).alias("rows"), F.count_if(reached).alias("model_rows"),
                       F.count_if(undecided).alias("undecided_rows"), F.count_if(undecided & fraud).alias("undecided_fraud"),
                       F.count_if(~undecided & positive & fraud).alias("tp"), F.count_if(~undecided & positive & ~fraud).alias("fp"),
                       F.count_if(~undecided & ~positive & ~fraud).alias("tn"), F.count_if(~undecided & ~positive & fraud).alias("fn"))
              for name, (reached, undecided, positive) in settings.items()]
    return rows.agg(F.array(*counts).alias("settings")).select(F.inline("settings"))


def rolling_backtest(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Expanding folds (train on the first 50/60/70% of rows, validate on the next 10%); per fold
    ROC-AUC, average precision, precision, recall and F1 at 0.5, plus their mean and population std."""
    txn = distinct_rows(read_table(spark, data_dir, LABELLED))
    p = split_positions(txn.select(ID, TIME), cuts=()).frame.select(ID, "r")
    n = p.count()
    if n < 100:
        raise ValueError("the backtest needs at least 100 transactions")
    v = int(math.floor(0.1 * n))
    df = cut_lineage(txn.join(p, ID))
    params = GbtParams(step_size=0.05, max_depth=6, min_instances_per_node=200, subsampling_rate=0.8,
                       feature_fraction=0.75, max_iter=500, patience=25)

    def evaluate(i: int) -> DataFrame:
        cut = int(math.floor((0.5 + 0.1 * i) * n))
        fold = df.where(F.col("r") < cut + v).withColumn("_train", F.col("r") < cut).withColumn(
            "_valid", F.col("r") >= cut)
        spec = fit_features(fold.where("_train").drop("r", "_train", "_valid"), history=False)
        feats = cut_lineage(build_features(fold, spec))
        spec.feature_cols = [c for c in feature_columns(feats) if c not in ("_train", "_valid")]
        model = train_gbt(feats, spec.feature_cols, "_train", "_valid", params, weight=None)
        s = fraud_probability(model, feats.where("_valid")).select(F.col(LABEL).cast("int").alias("label"), "score")
        m = confusion_rates(ranking_summary(s, [], threshold=0.5))
        return cut_lineage(m.select(F.lit(str(i)).alias("fold"), "roc_auc", "average_precision", "precision", "recall", "f1"))

    # Folds do not depend on each other: training them at the same time fills the gaps between one fold's short jobs.
    with ThreadPool(folds) as pool:
        allf = reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(spark)(evaluate), range(folds)))
    metrics = ["roc_auc", "average_precision", "precision", "recall", "f1"]
    per = allf.select("fold", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                                  for m in metrics])).alias("kv")).select("fold", "kv.*")
    summary = per.groupBy("metric").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    summ = summary.select(F.explode(F.array(F.struct(F.lit("mean").alias("fold"), F.col("mean").alias("value")),
                                            F.struct(F.lit("std").alias("fold"), F.col("std").alias("value"))))
                          .alias("kv"), "metric").select("kv.fold", "metric", "kv.value")
    return per.unionByName(summ)


def model_save_load(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Saves a trained model with its feature list, encodings, calibrator and thresholds, reloads
    everything and re-scores the test rows: both scores per transaction (they must agree)."""
    path = path or scratch_path(spark, "model-bundle")
    model, spec, feats = _fit(spark, data_dir)
    scores = _scores(model, feats)
    cal = SigmoidCalibrator.fit(scores.where(F.col("split") == "calibration"))
    val = scores.where(F.col("split") == "validation")
    th = D.thresholds_balanced(val).first()
    save_bundle(path, model, spec, {"calibrator": {"a": cal.a, "b": cal.b},
                                    "review_threshold": th["low"], "block_threshold": th["high"]})
    model2, spec2, meta = load_bundle(spark, path)
    test = _split_frame(spark, data_dir, False).where(F.col("split") == "test")
    again = fraud_probability(model2, build_features(test, spec2)).select(ID, F.col("score").alias("reloaded_score"))
    cal2 = SigmoidCalibrator(meta["calibrator"]["a"], meta["calibrator"]["b"])
    again = cal2.transform(again, "reloaded_score", "reloaded_calibrated")
    first = scores.where(F.col("split") == "test").select(ID, "score")
    return first.join(again, ID).select(ID, "score", "reloaded_score", "reloaded_calibrated")

