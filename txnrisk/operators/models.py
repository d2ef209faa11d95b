"""Model features, MLlib training and scoring.

Features are built as DataFrame columns (train-fitted frequency encodings,
per-card history windows, sanitised numerics) and assembled into one vector.
Boosted trees are MLlib regression trees, fitted to what the trees before leave open. At
small learning rates a few trees are fitted side by side, each to its own sample of rows, so
that they share their passes over the data. MLlib grows them level by level and has no
leaf-count cap or L1/L2 penalty. Each row's margin is stored every few rounds, so no tree is
fitted twice and a lost executor costs a few rounds at most. Large tables are boosted in the
same way by ``trees``, which stores the rows once and adds up fewer of them. Training ends when validation
ROC-AUC has not improved for a number of rounds, and the trees up to the best round are kept.
Rows are dealt by a hash of their id and sampled by their place, so a model does not depend
on the cluster.
"""

from __future__ import annotations

import json
import math
import os
import re
from dataclasses import dataclass, field
from itertools import islice

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import NUMERIC, pack_numbers, sanitize, unpack_numbers
from ..session import compile_wide_rows, cut_lineage
from ..sources.tables import CARD, DEVICE, ID, LABEL, TIME
from . import trees as blockwise
from .encoders import apply_mapping, fit_value_counts
from .history import HISTORY_COUNT_WINDOWS, entity_history

SCORE_CLIP = 1e-8
#: Start of the names of binned features.
BINNED = "_bin_"
#: Boosting rounds after which the rows' margins are stored and validation is looked at.
ROUNDS_PER_STEP = 10
#: Trees whose learning rates add up to this much are fitted side by side.
SHARED_STEP = 0.3
#: From so many training rows on, trees grow from sums over blocks of rows. Below, MLlib's shorter jobs take less time.
MANY_ROWS = 1_000_000


@dataclass
class GbtParams:
    """Boosting settings. ``max_iter`` bounds the rounds; ``patience`` rounds without a better validation AUC end them earlier.

    Each tree sees a share of the rows (``subsampling_rate``), and each of its nodes a share of the features
    (``feature_fraction``). A round adds one tree.
    """

    step_size: float = 0.03
    max_depth: int = 6
    subsampling_rate: float = 0.7
    feature_fraction: float = 0.7
    min_instances_per_node: int = 100
    max_iter: int = 1000
    patience: int = 50
    seed: int = 42
    max_bins: int = 64


def string_features(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in exclude]


def numeric_features(df: DataFrame, exclude: tuple[str, ...]) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


@dataclass
class FeatureSpec:
    """How raw transactions become model inputs; the fitted encodings live in ``encodings``."""

    string_cols: list[str]
    encodings: DataFrame
    history: bool
    feature_cols: list[str] = field(default_factory=list)


def fit_features(train: DataFrame, history: bool, exclude: tuple[str, ...] = (ID, TIME, LABEL)) -> FeatureSpec:
    """Frequency encodings of every string column, fitted on ``train`` only."""
    cols = string_features(train, exclude)
    # The fitted table is small (distinct values per column) and joined once per column:
    # materialise it once so each join plans as a broadcast of a known-size scan.
    return FeatureSpec(cols, cut_lineage(fit_value_counts(train, cols)), history)


def build_features(df: DataFrame, spec: FeatureSpec, timeline: DataFrame | None = None) -> DataFrame:
    """Encoded, history-enriched, sanitised rows of ``df``.

    History features come from ``timeline`` (default ``df``), so rows to be scored
    can see earlier labelled history on a shared timeline.
    """
    compile_wide_rows(df.sparkSession)
    out = apply_mapping(pack_numbers(df), spec.encodings, spec.string_cols, "freq", "_freq", 0.0, drop_source=True)
    out = unpack_numbers(out, [*[c for c in df.columns if c not in spec.string_cols], *[f"{c}_freq" for c in spec.string_cols]])
    if spec.history:
        src = (timeline if timeline is not None else df)
        dev = DEVICE if DEVICE in src.columns else None
        hist = entity_history(src.select(*[c for c in (ID, CARD, TIME, "transaction_amt", dev) if c]),
                              device=dev, count_windows=HISTORY_COUNT_WINDOWS, stat_windows=HISTORY_COUNT_WINDOWS,
                              since_last="secs_since_last", devices="devices" if dev else None)
        out = out.join(hist.drop(CARD), ID, "left")
    return sanitize(out)


def feature_columns(df: DataFrame, exclude: tuple[str, ...] = (ID, TIME, LABEL, "r", "split", "origin", "w",
                                                                "_holdout")) -> list[str]:
    return numeric_features(df, exclude)


def add_class_weight(df: DataFrame, train_filter, label: str = LABEL) -> tuple[DataFrame, float]:
    """Weight column ``w``: N/P for positives (1 if P = 0), 1 for negatives, from the train rows."""
    c = df.where(train_filter).agg(F.count_if(F.col(label) == 1).alias("P"),
                                   F.count_if(F.col(label) != 1).alias("N")).first()
    pw = (c["N"] / c["P"]) if c["P"] else 1.0
    return df.withColumn("w", F.when(F.col(label) == 1, F.lit(pw)).otherwise(F.lit(1.0))), pw


def fit_rows(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` stored for repeated reading, dealt by a hash of ``by`` (all columns if none is given).

    How many partitions there are depends on the number of rows alone, so a fit is the same on any cluster.
    Small tables get few partitions, as trees run a job for each level; large ones have at most 500,000 rows in each.
    """
    compile_wide_rows(rows.sparkSession)
    n = rows.count()
    parts = max(4, min(math.ceil(n / 20_000), max(64, math.ceil(n / 500_000))))
    place = F.xxhash64(*(by or rows.columns))
    return cut_lineage(rows.repartition(parts, place).sortWithinPartitions(place))


def ensemble(trees: list[DecisionTreeRegressionModel], weights: list[float]) -> GBTClassificationModel:
    """A classifier whose margin is the weighted sum of ``trees``."""
    sc = SparkContext.getOrCreate()
    classes = sc._jvm.org.apache.spark.ml
    own = sc._gateway.new_array(classes.regression.DecisionTreeRegressionModel, len(trees))
    shares = sc._gateway.new_array(sc._gateway.jvm.double, len(trees))
    for k, (tree, weight) in enumerate(zip(trees, weights)):
        own[k], shares[k] = tree._java_obj, weight
    return GBTClassificationModel(classes.classification.GBTClassificationModel(f"boosted-{len(trees)}", own, shares))


def add_margin(rows: DataFrame, trees: list[DecisionTreeRegressionModel], weights: list[float]) -> DataFrame:
    """``rows`` with what ``trees`` add to their ``margin``."""
    if not trees:
        return rows
    scored = ensemble(trees, weights).setPredictionCol("").setProbabilityCol("").setRawPredictionCol("_raw").transform(rows)
    return scored.withColumn("margin", F.col("margin") + F.element_at(vector_to_array("_raw"), 2)).drop("_raw")


def staged_auc(rows: DataFrame, trees: list[DecisionTreeRegressionModel], weights: list[float], label: str = LABEL) -> list[float]:
    """ROC-AUC on ``rows`` after each of ``trees``, 0 where they lack a class.

    Scores count to five decimals, so however many rows there are, a round has at most 100,001 of them.
    """
    margin, scores = F.col("margin"), []
    for k, (tree, weight) in enumerate(zip(trees, weights)):
        rows = tree.setPredictionCol(f"_tree{k}").transform(rows)
        margin = margin + weight * F.col(f"_tree{k}")
        scores.append(F.round(1 / (1 + F.exp(-2 * margin)), 5))
    counts = rows.select(label, F.posexplode(F.array(*scores)).alias("round", "score")).groupBy("round", "score").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    above = F.sum("pos").over(Window.partitionBy("round").orderBy(F.desc("score"))) - F.col("pos") / 2
    auc = counts.withColumn("_won", F.col("neg") * above).groupBy("round").agg(
        (F.sum("_won") / F.nullif(F.sum("pos").cast("double") * F.sum("neg"), F.lit(0.0))).alias("auc"))
    found = {r["round"]: r["auc"] or 0.0 for r in auc.collect()}
    return [found.get(k, 0.0) for k in range(len(trees))]


def best_round(auc: list[float], patience: int) -> tuple[int, bool]:
    """The first round, from 1, that the next ``patience`` rounds do not beat, and whether there were that many."""
    best = 0
    for k, value in enumerate(auc):
        if value > auc[best]:
            best = k
        elif k - best >= patience:
            return best + 1, True
    return best + 1, False


def fit_bins(rows: DataFrame, features: list[str], bins: int) -> Bucketizer:
    """Cuts every feature into about ``bins`` equal shares once, so that no tree has to look for them again."""
    edges = rows.select(*[F.col(c).cast("double") for c in features]).approxQuantile(features, [k / (bins - 1) for k in range(bins - 1)], 0.004)
    splits = [[-math.inf, *sorted({v for v in own if math.isfinite(v)} or {0.0}), math.inf] for own in edges]
    return Bucketizer(splitsArray=splits, inputCols=features, outputCols=[BINNED + c for c in features], handleInvalid="keep")


def open_part(label: str) -> Column:
    """What a tree is fitted to: the falling gradient of the logistic loss at a row's margin."""
    sign = 2 * F.col(label) - 1
    return 4 * sign / (1 + F.exp(2 * sign * F.col("margin")))


def stored_bins(rows: DataFrame) -> DataFrame:
    """``rows`` stored for repeated reading, their binned ``features`` as small whole numbers: a quarter of a vector's room."""
    about = rows.schema["features"].metadata
    small = cut_lineage(rows.withColumn("features", vector_to_array("features").cast("array<smallint>")))
    return small.withColumn("features", array_to_vector(F.col("features").cast("array<double>"))).withMetadata("features", about)


def next_margins(blocks: DataFrame, trees: blockwise.Trees, rate: float, bins: int, step: int) -> DataFrame:
    """``blocks`` with the margins after ``trees``, kept by the executors in place of the old ones.

    Every tenth step goes to reliable storage, so that a lost executor costs few steps.
    """
    now = blockwise.add_margins(blocks, trees, rate, bins)
    now = now.persist() if step % 10 else cut_lineage(now)
    now.count()
    blocks.unpersist()
    return now


def boost_blocks(train: DataFrame, valid: DataFrame | None, features: int, params: GbtParams, weight: str | None, label: str) -> GBTClassificationModel:
    """Boosted trees for many rows of binned ``features``. Rows are stored once, and only their margins change."""
    bins = params.max_bins + 1  # one more for missing numbers
    train, valid = (blockwise.in_blocks(rows, label, weight, bins).persist() if rows else None for rows in (train, valid))
    at_once = max(1, round(SHARED_STEP / params.step_size))
    parts, done, auc, kept = [], 0, [], params.max_iter
    while done < params.max_iter:
        n, rate = (min(at_once, params.max_iter - done), params.step_size) if done else (1, 1.0)
        trees = blockwise.grow(train, n, done, features, bins, bool(weight), params.max_depth, params.subsampling_rate,
                               params.feature_fraction, params.min_instances_per_node, params.seed)
        parts, done = [*parts, (trees, rate)], done + n
        if valid:
            auc += blockwise.staged_auc(valid, trees, rate, bins)
            kept, ended = best_round(auc, params.patience)
            if ended:
                break
            valid = next_margins(valid, trees, rate, bins, len(parts))
        if done < params.max_iter:
            train = next_margins(train, trees, rate, bins, len(parts))
    for rows in (train, valid):
        if rows:
            rows.unpersist()
    chosen = list(islice(((tree, rate) for trees, rate in parts for tree in blockwise.mllib_trees(trees, features)), kept))
    return ensemble(*map(list, zip(*chosen)))


def train_gbt(df: DataFrame, features: list[str], train_col: str, valid_col: str | None,
              params: GbtParams = GbtParams(), weight: str | None = "w", label: str = LABEL, key: str = ID) -> PipelineModel:
    """Fits bins, assembler and boosted trees on rows where ``train_col`` is true.

    With ``valid_col``, the rows where that is true decide how many rounds are kept.
    """
    own = [F.col(label).cast("double").alias(label), F.lit(0.0).alias("margin"), *([weight] if weight else [])]
    rows = {c: fit_rows(df.where(F.col(c)).select(key, *own, *features), key) for c in (train_col, valid_col) if c}
    bins = fit_bins(rows[train_col], features, params.max_bins)
    assembler = VectorAssembler(inputCols=bins.getOutputCols(), outputCol="features")
    train, valid = (stored_bins(assembler.transform(bins.transform(rows[c])).drop(*features, *bins.getOutputCols())) if c else None
                    for c in (train_col, valid_col))
    if train.count() >= MANY_ROWS:
        return PipelineModel([bins, assembler, boost_blocks(train, valid, len(features), params, weight, label)])
    at_once = max(1, round(SHARED_STEP / params.step_size))
    trees, weights, auc, kept = [], [], [], params.max_iter
    while len(trees) < params.max_iter:
        start = len(trees)
        while len(trees) < min(start + ROUNDS_PER_STEP, params.max_iter):
            n = min(at_once, params.max_iter - len(trees)) if trees else 1
            now = add_margin(train, trees[start:], weights[start:]).withColumn("_open", open_part(label) if trees else 2 * F.col(label) - 1)
            forest = RandomForestRegressor(labelCol="_open", numTrees=n, bootstrap=False, subsamplingRate=params.subsampling_rate,
                                           featureSubsetStrategy=str(float(params.feature_fraction)), maxDepth=params.max_depth,
                                           maxBins=params.max_bins, minInstancesPerNode=params.min_instances_per_node,
                                           seed=params.seed + len(trees))
            weights += [params.step_size if trees else 1.0] * n
            trees += (forest.setWeightCol(weight) if weight else forest).fit(now).trees
        if valid_col:
            auc += staged_auc(valid, trees[start:], weights[start:], label)
            kept, ended = best_round(auc, params.patience)
            if ended:
                break
            valid = stored_bins(add_margin(valid, trees[start:], weights[start:]))
        if len(trees) < params.max_iter:
            train = stored_bins(add_margin(train, trees[start:], weights[start:]))
    return PipelineModel([bins, assembler, ensemble(trees[:kept], weights[:kept])])


def fraud_probability(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Adds the positive-class probability, clipped to [1e-8, 1 - 1e-8]."""
    scored = model.transform(df)
    p = F.element_at(vector_to_array("probability"), 2)
    p = F.least(F.greatest(p, F.lit(SCORE_CLIP)), F.lit(1 - SCORE_CLIP))
    return scored.withColumn(out, p).drop("features", "rawPrediction", "probability", "prediction",
                                          *[c for c in scored.columns if c.startswith(BINNED)])


def split_counts(model: PipelineModel, features: list[str]) -> dict[str, int]:
    """How often each feature is used to split, read from the fitted trees' descriptions."""
    tree_model = model.stages[-1]
    counts = {f: 0 for f in features}
    for m in re.finditer(r"If \(feature (\d+) ", tree_model.toDebugString):
        i = int(m.group(1))
        counts[features[i]] += 1
    return counts


def gain_importance(model: PipelineModel, features: list[str]) -> dict[str, float]:
    imp = model.stages[-1].featureImportances.toArray().tolist()
    return dict(zip(features, imp + [0.0] * (len(features) - len(imp))))  # features after the last one used are left out


def fit_logistic(df: DataFrame, features: list[str], weight: str, reg: float, max_iter: int = 200,
                 label: str = LABEL) -> PipelineModel:
    pipe = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                            LogisticRegression(labelCol=label, weightCol=weight, regParam=reg, elasticNetParam=0.0,
                                               maxIter=max_iter, standardization=False, tol=1e-9)])
    return pipe.fit(fit_rows(df.withColumn(label, F.col(label).cast("double"))))


def fit_forest(df: DataFrame, features: list[str], weight: str, num_trees: int = 100, max_depth: int = 15,
               min_leaf: int = 10, seed: int = 42, label: str = LABEL) -> PipelineModel:
    pipe = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                            RandomForestClassifier(labelCol=label, weightCol=weight, numTrees=num_trees,
                                                   maxDepth=max_depth, minInstancesPerNode=min_leaf, seed=seed,
                                                   featureSubsetStrategy="sqrt")])
    return pipe.fit(fit_rows(df.withColumn(label, F.col(label).cast("double"))))


# ---------------------------------------------------------------- persistence

def save_bundle(path: str, model: PipelineModel, spec: FeatureSpec, extra: dict) -> None:
    """Model, feature list, encodings and decision settings under one folder."""
    model.write().overwrite().save(os.path.join(path, "model"))
    spec.encodings.write.mode("overwrite").parquet(os.path.join(path, "encodings"))
    meta = {"string_cols": spec.string_cols, "history": spec.history, "features": spec.feature_cols, **extra}
    spark = spec.encodings.sparkSession
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(
        os.path.join(path, "meta"))


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, FeatureSpec, dict]:
    model = PipelineModel.load(os.path.join(path, "model"))
    meta = json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])
    enc = spark.read.parquet(os.path.join(path, "encodings"))
    spec = FeatureSpec(meta["string_cols"], enc, meta["history"], meta["features"])
    return model, spec, meta
