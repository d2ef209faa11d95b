"""Regression trees on binned features, grown side by side and level by level.

Rows lie in blocks: one record holds the bins, labels, weights and margins of some thousand rows as arrays.
For each level, tasks add up rows by node, feature and bin, and a shuffle brings together the sums of each tree.
Of two nodes that share a parent, only the one with fewer rows is added up: the other is what the parent's sums leave.
Gradients are added as whole multiples of a small unit, so the order of adding does not matter and a tree is
the same on any cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_by_value

BLOCK = "part int, block int, bins binary, label binary, weight binary, margin binary"
#: Gradients are rounded to multiples of this.
UNIT = 2.0**-24
#: Scores count to so many parts of 1 in the area under the curve.
SCORES = 100_000


@dataclass
class Trees:
    """Trees of one depth, a row for each. The root is node 1, and node ``k`` leads to ``2 * k`` and ``2 * k + 1``."""

    feature: np.ndarray  # -1 for a leaf
    cut: np.ndarray  # the last bin that goes left
    value: np.ndarray
    gain: np.ndarray
    weight: np.ndarray

    @classmethod
    def roots(cls, n: int, depth: int) -> Trees:
        size = (n, 2 ** (depth + 1))
        return cls(np.full(size, -1), np.zeros(size, int), *(np.zeros(size) for _ in range(3)))

    def nodes(self, tree: int, bins: np.ndarray) -> np.ndarray:
        """The node that each row of a block has reached."""
        n, levels = bins.shape[1], int(np.flatnonzero(self.feature[tree] >= 0).max(initial=0)).bit_length()
        split = self.feature[tree] >= 0
        step = np.where(split, 2, 1)  # rows stay where there is no split
        start, cut = np.where(split, self.feature[tree], 0) * n, np.where(split, self.cut[tree], np.iinfo(int).max)
        row, flat, at = np.arange(n), bins.ravel(), np.ones(n, int)
        for _ in range(levels):
            at = at * step[at] + (flat[start[at] + row] > cut[at])
        return at


def bin_type(bins: int) -> type:
    return np.uint8 if bins <= 256 else np.uint16


def in_blocks(rows: DataFrame, label: str, weight: str | None, bins: int) -> DataFrame:
    """``rows`` with ``features`` in fewer than ``bins`` bins as blocks, all margins 0."""

    def pack(batches):
        part = TaskContext.get().partitionId()
        for k, batch in enumerate(batches):
            if n := batch.num_rows:
                codes = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(n, -1).T
                own, share = (batch.column(c).to_numpy(zero_copy_only=False) for c in (1, 2))
                packed = codes.astype(bin_type(bins), order="C"), own.astype(np.int8), share.astype(np.float32), np.zeros(n)
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([k], pa.int32()), *(pa.array([x.tobytes()]) for x in packed)],
                                                 names=["part", "block", "bins", "label", "weight", "margin"])

    ship_by_value(in_blocks)
    return rows.select(vector_to_array("features").cast("array<smallint>").alias("bins"), F.col(label).cast("double").alias("label"),
                       (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("weight")).mapInArrow(pack, BLOCK)


def opened(batch: pa.RecordBatch, bins: int):
    """Place, bins (a row for each feature), labels, weights and margins of each block of ``batch``."""
    for k in range(batch.num_rows):
        part, block, codes, label, weight, margin = (c[k] for c in batch.columns)
        label = np.frombuffer(label.as_buffer(), np.int8)
        yield ((part.as_py(), block.as_py()), np.frombuffer(codes.as_buffer(), bin_type(bins)).reshape(-1, len(label)), label,
               np.frombuffer(weight.as_buffer(), np.float32), np.frombuffer(margin.as_buffer()))


def open_part(label: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """What a tree is fitted to: the falling gradient of the logistic loss at a row's margin."""
    sign = 2.0 * label - 1
    return 4 * sign / (1 + np.exp(np.minimum(2 * sign * margin, 700)))


def add_margins(blocks: DataFrame, trees: Trees, rate: float, bins: int) -> DataFrame:
    """``blocks`` with what ``trees`` add to their margins."""

    def add(batches):
        for batch in batches:
            margins = [(margin + rate * sum(trees.value[t][trees.nodes(t, codes)] for t in range(len(trees.value)))).tobytes()
                       for _, codes, _, _, margin in opened(batch, bins)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(margins, pa.binary())], names=batch.schema.names)

    ship_by_value(add_margins)
    return blocks.mapInArrow(add, BLOCK)


def staged_auc(blocks: DataFrame, trees: Trees, rate: float, bins: int) -> list[float]:
    """ROC-AUC on ``blocks`` after each of ``trees``, 0 where they lack a class.

    Scores count to five decimals, so however many rows there are, a round has at most 100,001 of them.
    """
    n = len(trees.value)

    def count(batches):
        found = np.zeros((n, 2, SCORES + 1), int)
        for batch in batches:
            for _, codes, label, _, margin in opened(batch, bins):
                for t in range(n):
                    margin = margin + rate * trees.value[t][trees.nodes(t, codes)]
                    score = np.rint(SCORES / (1 + np.exp(np.minimum(-2 * margin, 700)))).astype(int)
                    for kind in (0, 1):
                        found[t, kind] += np.bincount(score[(label == 1) == kind], minlength=SCORES + 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(n), pa.int32()), pa.array([x.tobytes() for x in found])], names=["round", "counts"])

    def area(key, table):
        neg, pos = sum(np.frombuffer(x.as_buffer(), int) for x in table["counts"]).reshape(2, -1).astype(float)
        won = (neg * (pos.sum() - np.cumsum(pos) + pos / 2)).sum()
        return pa.table({"round": pa.array([key[0].as_py()], pa.int32()), "auc": [won / max(pos.sum() * neg.sum(), 1.0)]})

    ship_by_value(staged_auc)
    rounds = few_tasks(blocks).mapInArrow(count, "round int, counts binary").groupBy("round").applyInArrow(area, "round int, auc double")
    found = {r["round"]: r["auc"] for r in rounds.collect()}
    return [found.get(k, 0.0) for k in range(n)]


def few_tasks(blocks: DataFrame) -> DataFrame:
    """As many tasks as run at once, since each of them sends its own sums."""
    return blocks.coalesce(max(blocks.sparkSession.sparkContext.defaultParallelism, 4))


def best_cuts(blocks: DataFrame, trees: Trees, counted: list[list[int]], parents: list[list[int]], before: DataFrame | None, used: np.ndarray,
              bins: int, weighted: bool, share: float, least: int, seed: int, first: int) -> DataFrame:
    """For each tree the sums of its open nodes, and of each node the cut that leaves the least variance.

    ``counted`` has the nodes to add up, ``parents`` the place of each one's parent in ``before``, the result for the level
    above. ``used`` tells which features a node may look at. A cut leaves at least ``least`` rows on both sides.
    A tree sees the same ``share`` of the rows at each level.
    """
    n, features = len(counted), used.shape[2]
    kinds = 3 if weighted else 2

    def add_up(batches):
        sums = [np.zeros((kinds, features * len(nodes) * bins)) for nodes in counted]
        slots = np.full(trees.feature.shape, -1)
        for t, nodes in enumerate(counted):
            slots[t, nodes] = range(len(nodes))
        for batch in batches:
            for place, codes, label, weight, margin in opened(batch, bins):
                pull = open_part(label, margin) if first else 2.0 * label - 1
                pull, weight, wide = np.rint(pull * weight / UNIT) * UNIT, weight.astype(float), codes.astype(int)
                for t in (t for t in range(n) if counted[t]):
                    slot = slots[t][trees.nodes(t, codes)]
                    seen = np.random.default_rng([seed, first + t, *place]).random(len(label), np.float32) < share
                    rows = np.flatnonzero(seen & (slot >= 0))
                    cells = wide.take(rows, axis=1)
                    cells += slot[rows] * bins
                    cells += np.arange(features)[:, None] * (len(counted[t]) * bins)
                    cells = cells.ravel()
                    sums[t][0] += np.bincount(cells, minlength=sums[t].shape[1])
                    for k, value in enumerate((pull, weight)[:kinds - 1], 1):
                        sums[t][k] += np.bincount(cells, np.tile(value[rows], features), sums[t].shape[1])
        own = [t for t in range(n) if counted[t]]
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array([False] * len(own)), pa.array([sums[t].tobytes() for t in own], pa.binary())],
                                         names=["tree", "above", "sums"])

    def cut(key, table):
        t = key[0].as_py()
        arrays = [(above.as_py(), np.frombuffer(x.as_buffer()).reshape(kinds, features, -1, bins)) for above, x in zip(table["above"], table["sums"])]
        sums = sum(x for above, x in arrays if not above)
        for above, x in arrays:
            if above:
                sums = np.concatenate([sums, x[:, :, parents[t]] - sums], axis=2)
        left = np.cumsum(sums, axis=3)
        whole = left[..., -1:]
        right = whole - left
        even = lambda side: side[1] ** 2 / np.maximum(side[-1 if weighted else 0], 1e-300)
        gain = np.where((left[0] >= least) & (right[0] >= least) & used[t, :sums.shape[2]].T[..., None], even(left) + even(right) - even(whole), 0)
        gain = gain.transpose(1, 0, 2).reshape(sums.shape[2], -1)
        at, node = gain.argmax(axis=1), np.arange(sums.shape[2])
        f, c = at // bins, at % bins
        found = [f, c, gain[node, at], *(side[k][f, node, c if side is not whole else 0] for side in (left, right, whole) for k in (0, 1, -1 if weighted else 0))]
        return pa.table({"tree": pa.array([t], pa.int32()), "above": [True], "sums": pa.array([sums.tobytes()]), "cuts": pa.array([np.array(found, float).tobytes()])})

    ship_by_value(best_cuts)
    sums = few_tasks(blocks).mapInArrow(add_up, "tree int, above boolean, sums binary")
    sums = sums.unionByName(before.drop("cuts")) if before else sums
    return sums.groupBy("tree").applyInArrow(cut, "tree int, above boolean, sums binary, cuts binary").persist()


def grow(blocks: DataFrame, n: int, first: int, features: int, bins: int, weighted: bool, depth: int, share: float,
         feature_share: float, least: int, seed: int) -> Trees:
    """``n`` trees fitted side by side to what the margins of ``blocks`` leave open; ``first`` trees came before.

    Each tree sees a share of the rows, each of its nodes a share of the features.
    """
    trees, before = Trees.roots(n, depth), None
    counted, parents, nodes = [[1]] * n, [[]] * n, [[1]] * n
    for level in range(depth):
        used = np.zeros((n, max(map(len, nodes)), features), bool)
        for t, k, node in ((t, k, node) for t in range(n) for k, node in enumerate(nodes[t])):
            used[t, k, np.random.default_rng([seed, first + t, node]).permutation(features)[:math.ceil(feature_share * features)]] = True
        now = best_cuts(blocks, trees, counted, parents, before, used, bins, weighted, share, least, seed, first)
        cuts = {r["tree"]: np.frombuffer(r["cuts"]).reshape(12, -1).T.tolist() for r in now.select("tree", "cuts").collect() if nodes[r["tree"]]}
        if before:
            before.unpersist()
        before, counted, parents, others = now, [[] for _ in range(n)], [[] for _ in range(n)], [[] for _ in range(n)]
        for t, k, node in ((t, k, node) for t in cuts for k, node in enumerate(nodes[t])):
            f, cut, gain, left_rows, left, left_weight, right_rows, right, right_weight, _, whole, weight = cuts[t][k]
            if not level:
                trees.value[t, node] = whole / (weight or 1.0)
            if gain > 1e-9 * weight:
                trees.feature[t, node], trees.cut[t, node], trees.gain[t, node], trees.weight[t, node] = f, cut, gain / weight, weight
                trees.value[t, 2 * node:2 * node + 2] = left / (left_weight or 1.0), right / (right_weight or 1.0)
                if max(left_rows, right_rows) >= 2 * least:
                    small = 2 * node + (right_rows < left_rows)
                    counted[t].append(small)
                    others[t].append(small ^ 1)
                    parents[t].append(k)
        nodes = [a + b for a, b in zip(counted, others)]
        if not any(nodes):
            break
    before.unpersist()
    return trees


def mllib_trees(trees: Trees, features: int) -> list[DecisionTreeRegressionModel]:
    """``trees`` as MLlib's models."""
    sc = SparkContext.getOrCreate()
    ml, copy = sc._jvm.org.apache.spark.ml, sc._jvm.java.util.Arrays.copyOf
    leaf_node, inner_node, split_at = ml.tree.LeafNode, ml.tree.InternalNode, ml.tree.ContinuousSplit
    model, spread = ml.regression.DecisionTreeRegressionModel, sc._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
    none = sc._gateway.new_array(sc._gateway.jvm.double, 3)
    no_rows = spread(none, 0)

    def built(t: int, node: int):
        value, split = float(trees.value[t, node]), int(trees.feature[t, node])
        if split < 0:
            return leaf_node(value, 0.0, no_rows)
        sums = copy(none, 3)
        sums[0] = float(trees.weight[t, node])
        return inner_node(value, 0.0, float(trees.gain[t, node]), built(t, 2 * node), built(t, 2 * node + 1),
                          split_at(split, float(trees.cut[t, node])), spread(sums, 0))

    return [DecisionTreeRegressionModel(model(f"tree-{t}", built(t, 1), features)) for t in range(len(trees.value))]
