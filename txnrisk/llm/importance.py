"""Draws the documents that look most like a target collection, by hashed word and word-pair features.

A feature's bucket is a CRC of its bytes. Words and pairs that are common in the corpus form the head: it is
counted once and shared with all tasks, words with the CRC state after them and pairs with their bucket. Whatever
is not in the head, the tail, gets its CRC directly. Both give the same buckets, so the head only saves time.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import arrow_flow, arrow_map, read_table, saved, split_words

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
#: The head's greatest number of words and of pairs.
HEAD_WORDS, HEAD_PAIRS = 1 << 16, 1 << 18


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with its total."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def common_features(docs: DataFrame) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """The words and pairs that make up at least one in ``HEAD_WORDS`` or ``HEAD_PAIRS`` of all words.

    What is common in the corpus is common in some stretch of it, so a task returns only what is common
    in a stretch. A stretch ends after about four million words, which bounds the task's memory.
    """
    def count(slices):
        def common():
            pairs, n = summed(*map(np.concatenate, zip(*seen)))
            own, words = sum(np.bincount(k, minlength=len(number)) for k in singles), np.array(list(number), object)
            often, both = np.flatnonzero(own * HEAD_WORDS >= size), n * HEAD_PAIRS >= size
            return {"first": [None, *words[often], *words[pairs[both] >> 32]],
                    "second": [None, *[None] * len(often), *words[pairs[both] & 0xFFFFFFFF]],
                    "n": [size, *own[often].tolist(), *n[both].tolist()]}

        number, singles, seen, size = {}, [], [], 0
        for batch in slices:
            words, place, owner = split_words(batch.column("text"), WORD_BYTES)
            if not len(place):
                continue
            place = np.array([number.setdefault(w, len(number)) for w in words])[place]
            pairs = (place[:-1] << 32 | place[1:])[owner[:-1] == owner[1:]]
            seen.append(summed(pairs, np.ones(len(pairs), np.int64)))
            singles.append(place)
            size += len(place)
            if size > 4_000_000:
                yield common()
                number, singles, seen, size = {}, [], [], 0
        if size:
            yield common()

    counts = saved(arrow_flow(docs.select("text"), count, "first binary, second binary, n long")
                   .groupBy("first", "second").agg(F.sum("n").alias("n")), "common-features")
    total = (counts.filter("first is null").first() or {"n": 0})["n"]
    size = F.when(F.col("second").isNull(), HEAD_WORDS).otherwise(HEAD_PAIRS)
    rows = counts.filter(F.col("first").isNotNull() & (F.col("n") * size >= total)).collect()
    return ([bytes(r["first"]) for r in rows if r["second"] is None],
            [(bytes(r["first"]), bytes(r["second"])) for r in rows if r["second"] is not None])


class FeatureBuckets:
    """Buckets of all words and pairs of neighbouring words, by head and tail.

    A pair's CRC is the state after its first word and the space, moved on by the second word's length, with
    the second word's own CRC added; so pairs of the tail need no bytes of theirs joined.
    """

    #: The longest word whose length has a table for moving states on.
    LONGEST = 64

    def __init__(self, words: list[bytes], pairs: list[tuple[bytes, bytes]], buckets: int):
        self.buckets, self.number = buckets, {w: k for k, w in enumerate(words)}
        self.head = np.array([(crc32(w), crc32(w + b" ")) for w in words], np.uint32).reshape(-1, 2)
        known = sorted((self.number[a] << 32 | self.number[b], crc32(a + b" " + b) % buckets)
                       for a, b in pairs if a in self.number and b in self.number)
        self.pairs, self.pair_buckets = np.array(known + [(1 << 62, 0)], np.int64).T
        self.moved = np.array([[[crc32(bytes(n), v << 8 * k) ^ crc32(bytes(n)) for v in range(256)] for k in range(4)]
                               for n in range(self.LONGEST + 1)], np.uint32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of several texts: all features' buckets, the text that each belongs to, and the texts' numbers of words."""
        words, place, owner = split_words(texts, WORD_BYTES)
        lengths = np.bincount(owner, minlength=len(texts))
        if not len(place):
            return place, owner, lengths
        number = np.array([self.number.get(w, -1) for w in words])
        known = np.zeros((len(words), 2), np.uint32)
        known[number >= 0] = self.head[number[number >= 0]]
        for k in np.flatnonzero(number < 0).tolist():
            known[k] = crc32(words[k]), crc32(words[k] + b" ")
        size = np.array([len(w) for w in words])

        inner = owner[:-1] == owner[1:]
        a, b = place[:-1][inner], place[1:][inner]
        key = np.where(number[a] < 0, -1, number[a] << 32 | number[b])
        at = np.searchsorted(self.pairs, key)
        double = self.pair_buckets[at]
        tail = np.flatnonzero(self.pairs[at] != key)
        state, second = known[a[tail], 1], b[tail]
        step, value = np.minimum(size[second], self.LONGEST), known[second, 0]
        for k in range(4):
            value = value ^ self.moved[step, k, state >> np.uint32(8 * k) & np.uint32(255)]
        double[tail] = value % self.buckets
        for k in tail[size[second] > self.LONGEST].tolist():
            double[k] = crc32(words[b[k]], int(known[a[k], 1])) % self.buckets
        return np.concatenate([known[place, 0] % self.buckets, double]), np.concatenate([owner, owner[:-1][inner]]), lengths


def bucket_totals(docs: DataFrame, features, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket. A task sends one number for each bucket."""
    def count(slices):
        own, total = features.value, np.zeros(buckets, np.int64)
        for batch in slices:
            total += np.bincount(own(batch.column("text"))[0], minlength=buckets)
        yield {"bucket": np.flatnonzero(total), "n": total[total > 0]}

    totals = np.zeros(buckets, np.int64)
    for r in arrow_flow(docs.select("text"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r["bucket"]] = r["n"]
    return totals


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = 10_000) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight`` (columns of these names are replaced).

    A bucket's gain is 1000 times the log of how much more often the target's texts hold it than those of
    ``docs``, each count plus one; ``weight`` is the floored mean of the gains over a text's features. A null text
    has no words, and a text without words the weight 0. Rows are treated one by one, so repeated ones count again.
    """
    context = docs.sparkSession.sparkContext
    features = context.broadcast(FeatureBuckets(*common_features(docs), buckets))
    s, t = (bucket_totals(x, features, buckets).tolist() for x in (docs, target))
    own, wanted = float(sum(s) + buckets), float(sum(t) + buckets)
    gains = np.array([math.floor(1000 * math.log((b + 1.0) * own / ((a + 1.0) * wanted))) for a, b in zip(s, t)])

    def start():
        def step(batch):
            bucket, owner, lengths = features.value(batch.column("text"))
            n = np.bincount(owner, minlength=len(lengths))
            total = np.bincount(owner, gains[bucket], len(lengths)).astype(np.int64)
            return {name: batch.column(name) for name in batch.schema.names} | {
                "n_words": lengths, "n_features": n, "weight": total // np.maximum(n, 1)}
        return step

    docs = docs.drop("n_words", "n_features", "weight")
    return arrow_map(docs, start, docs.withColumns(dict.fromkeys(("n_words", "n_features", "weight"), F.lit(0).cast("long"))).schema)


def draw(weighted: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Adds ``score`` and ``rank``: a draw without replacement of ``percent`` % of the rows with ``min_words`` words.

    The score is the weight plus Gumbel noise from a hash of ``doc_id``, so the highest scores are a draw by weight. Rows not
    drawn have a null rank; equal scores go by ``doc_id``. Scores are whole numbers within a narrow range: their counts
    are few and tell each score's first rank, so the rows of each score are numbered on their own.
    """
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8),
               16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = saved(weighted.drop("rank").withColumn("score", F.col("weight") + noise), "scores")
    able = scored.filter(F.col("n_words") >= min_words)
    counts = able.groupBy(F.col("score").alias("_score")).agg(F.count("*").alias("_n"))
    above = Window.orderBy(F.desc("_score")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = saved(counts.select("_score", "_n", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_before")), "ranks")
    wanted = (firsts.agg(F.sum("_n")).first()[0] or 0) * percent // 100
    rows = scored.join(firsts.filter(F.col("_before") < wanted), (F.col("score") == F.col("_score")) & (F.col("n_words") >= min_words), "left")
    drawn = rows.filter("_before is not null").withColumn(
        "rank", F.col("_before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id")))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return drawn.unionByName(rows.filter("_before is null").withColumn("rank", F.lit(None).cast("long"))).drop("_score", "_n", "_before")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to look like the benchmark's texts: every document's weight, score and rank."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weighted = importance_weights(docs, read_table(spark, data_dir, "benchmark").select("text")).drop("text")
    return draw(weighted).select("doc_id", "n_features", "weight", "score", "rank")
