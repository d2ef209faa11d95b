"""Links all vectors within a cosine of each other, exactly, by a range join over pivot cells."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import arrow_map, read_table, saved
from txnrisk.llm.components import connected_components
from txnrisk.session import ship_by_value

#: Rows of a similarity matrix that are made at once.
STRIP = 512


def unit_rows(raw: list[bytes]) -> np.ndarray:
    """Stored vectors of one length, in double precision and scaled to length 1."""
    x = np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (x @ y.T), 0))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, raw``: finite vectors other than zero as bytes of doubles, any other as null."""
    def step(batch):
        out = []
        for v in batch.column("embedding").to_pylist():
            x = np.array([np.nan] if v is None or None in v else v, np.float64)
            out.append(x.tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
        return {"vec_id": batch.column("vec_id"), "raw": out}

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return arrow_map(vectors.select("vec_id", "embedding"), lambda: step, f"vec_id {id_type}, raw binary")


def compare_blocks(least: float):
    """A function of one task's two blocks: each vector's linked copies, and links that join what is linked there."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        one, two = rows[rows.left], rows[~rows.left]
        same = two.empty  # a block with itself
        two = one if same else two
        x, y = unit_rows(one.raw.tolist()), unit_rows(two.raw.tolist())
        linked = np.empty((len(x), len(y)), bool)
        for k in range(0, len(x), STRIP):
            np.greater_equal(x[k:k + STRIP] @ y.T, least, out=linked[k:k + STRIP])
        if same:
            np.fill_diagonal(linked, False)
        r, c = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        linked = linked[np.ix_(r, c)]
        a, b, n, m = (t[k].to_numpy() for t, k in ((one.id.iloc[r], slice(None)), (two.id.iloc[c], slice(None)), (one.n.iloc[r], slice(None)), (two.n.iloc[c], slice(None))))
        low_a, low_b, top = a.copy(), b.copy(), np.iinfo(np.int64).max
        changed = len(a) > 0
        while changed:  # each side takes the smallest id it is linked with, until none falls
            old = low_a.copy(), low_b.copy()
            for k in range(0, len(a), STRIP):
                part = linked[k:k + STRIP]
                low_a[k:k + STRIP] = np.minimum(low_a[k:k + STRIP], np.where(part, low_b, top).min(1))
                low_b = np.minimum(low_b, np.where(part, low_a[k:k + STRIP, None], top).min(0))
            changed = (old[0] != low_a).any() or (old[1] != low_b).any()
        out = [pd.DataFrame({"id": a, "links": linked @ m, "low": low_a})]
        if not same:
            out.append(pd.DataFrame({"id": b, "links": n @ linked, "low": low_b}))
        return pd.concat(out).astype({"links": "int64"})
    return compare


def link_vectors(vectors: DataFrame, min_cosine: float = 0.9, block: int = 4096, max_pivots: int = 1024) -> DataFrame:
    """``vec_id, n_links, component_id`` for every vector: how many others lie within ``min_cosine``, and the smallest id reachable by links.

    Equal vectors go on as one. Each vector belongs to the cell of its nearest pivot. Two vectors of
    different cells are compared in the lower-numbered one, to which the other is copied unless the
    triangle inequality rules out that it reaches anything there: by its distances from both pivots,
    or by the cell's radius. Cells are compared in blocks of about ``block`` vectors, so a crowded
    cell is many tasks. Pairs are counted where they are found and never written.

    A vector that is null, zero or has a null or non-finite component links with nothing, nor do
    vectors of different lengths. ``vec_id`` must be a whole number; rows that share one are told apart by nothing.
    """
    spark = vectors.sparkSession
    all_ = saved(usable(vectors), "vectors")
    classes = saved(all_.filter("raw is not null").groupBy("raw").agg(
        F.min("vec_id").cast("long").alias("id"), F.count("*").alias("n")), "vector-classes")
    total = classes.count()
    pivots = classes.select("id", "raw").orderBy(F.xxhash64("id"), "id").limit(min(max_pivots, max(1, math.ceil(total / block)))).collect()
    reach = math.sqrt(2 - 2 * min_cosine) + 1e-9
    sizes: dict[int, list[tuple[int, bytes]]] = {}
    for k, p in enumerate(pivots):
        sizes.setdefault(len(p["raw"]), []).append((k, p["raw"]))
    centres = spark.sparkContext.broadcast({n: (np.array([k for k, _ in own]), unit_rows([raw for _, raw in own])) for n, own in sizes.items()})

    def nearest(raw: list[bytes]):
        """Rows of each length with their pivots' numbers and distances; a length without a pivot is a cell of its own."""
        lengths = np.array([len(r) for r in raw])
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            if n in centres.value:
                number, centre = centres.value[n]
                yield rows, number, centre, distances(unit_rows([raw[k] for k in rows]), centre)
            else:
                yield rows, np.array([-n]), np.ones((1, 1)), np.zeros((len(rows), 1))

    def settle():
        def step(batch):
            cell, far = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for rows, number, _, d in nearest(batch.column("raw").to_pylist()):
                cell[rows], far[rows] = number[d.argmin(1)], d.min(1)
            return {name: batch.column(name) for name in batch.schema.names} | {"cell": cell, "far": far}
        return step

    homes = saved(arrow_map(classes, settle, "raw binary, id long, n long, cell long, far double"), "vector-cells")
    radius = spark.sparkContext.broadcast({r["cell"]: r["far"] for r in homes.groupBy("cell").agg(F.max("far").alias("far")).collect()})

    def visit():
        def step(batch):
            out = [[] for _ in range(batch.num_rows)]
            for rows, number, centre, d in nearest(batch.column("raw").to_pylist()):
                own, apart = d.argmin(1), distances(centre, centre)
                wide = np.array([radius.value.get(int(c), -9.0) for c in number])
                at = d[np.arange(len(rows)), own]
                near = (d <= wide + reach) & (d**2 - at[:, None]**2 <= 2 * reach * apart[own] + 1e-9) & (number < number[own][:, None])
                for k, row in zip(rows, near):
                    out[k] = number[row].tolist()
            return {name: batch.column(name) for name in ("raw", "id", "n")} | {"cell": out}
        return step

    guests = saved(arrow_map(homes.select("raw", "id", "n", "cell"), visit, "raw binary, id long, n long, cell array<long>")
                   .withColumn("cell", F.explode("cell")), "vector-guests")
    blocks = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count("*") / block).cast("int").alias(name))
    parts = F.broadcast(saved(blocks(homes, "h").join(blocks(guests, "g"), "cell", "left").fillna(0, ["g"]), "cell-blocks"))
    own = homes.join(parts, "cell").withColumn("a", F.pmod(F.xxhash64("id"), "h").cast("int"))
    each = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    columns = ["cell", "a", "b", "kind", "left", "id", "n", "raw"]
    inner = own.withColumn("b", F.explode(each(F.col("h")))).select(
        "cell", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit("inner").alias("kind"), (F.col("a") <= F.col("b")).alias("left"), "id", "n", "raw")
    outer = own.withColumn("b", F.explode(each(F.col("g")))).select("cell", "a", "b", F.lit("outer").alias("kind"), F.lit(True).alias("left"), "id", "n", "raw")
    come = guests.join(parts, "cell").withColumn("b", F.pmod(F.xxhash64("id"), "g").cast("int")).withColumn("a", F.explode(each(F.col("h")))).select(
        "cell", "a", "b", F.lit("outer").alias("kind"), F.lit(False).alias("left"), "id", "n", "raw")
    compare = compare_blocks(min_cosine)
    ship_by_value(compare_blocks)
    found = saved(inner.union(outer).union(come).select(columns).groupBy("cell", "kind", "a", "b").applyInPandas(
        compare, "id long, links long, low long"), "vector-links")

    groups = connected_components(found.select("id", "low"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(counts, "id", "left").join(groups, "id", "left").select(
        "raw", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return all_.join(known, "raw", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                  F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links and component, and whether it is the one to keep."""
    return link_vectors(read_table(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
