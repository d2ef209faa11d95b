"""Tells the language of texts by how briefly each language's byte statistics can encode them."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import arrow_map, bounded_sample, crc_mod, lowered, read_table, texts

#: Bytes of context before each byte; also the line feeds that stand before a text.
ORDER = 3
LETTER = re.compile(r"[^\W\d_]")
#: Bytes that are scored at once.
SPAN = 1 << 19


def stream(batch_texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' lower-case bytes in turn, each text after ``ORDER`` line feeds, and where each text starts."""
    parts = [b"\n" * ORDER + lowered(t).encode() for t in batch_texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0] + [len(p) for p in parts])


class ContextTrees:
    """One tree of byte contexts for each language, frozen into a table of code lengths.

    A byte seen ``c`` times in a context with ``n`` bytes of ``d`` kinds costs ``log2((n + d) / c)``
    bits. One not seen there costs an escape, ``log2((n + d) / d)`` bits, and is tried in the context
    shorter by a byte, down to none, where all 256 bytes cost the same. Each place in a text thus has one exact
    cost for each language, looked up by its longest known context.
    """

    def __init__(self, languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray, max_contexts: int):
        self.languages = languages
        symbols = np.stack([(grams >> (8 * k)) & 255 for k in range(ORDER, -1, -1)], axis=1)
        self.kind = np.zeros(256, np.int64)  # bytes never seen share kind 0
        seen = np.unique(symbols)
        self.kind[seen] = np.arange(1, len(seen) + 1)
        self.kinds = kinds = len(seen) + 1
        symbols = self.kind[symbols]
        self.known = np.zeros(kinds**ORDER, np.int32)
        self.cost = np.full((1, kinds, len(languages)), 8.0, np.float32)
        for order in range(ORDER + 1):
            context = np.zeros(len(grams), np.int64)
            for k in range(ORDER - order, ORDER):
                context = context * kinds + symbols[:, k]
            parents = self.cost
            values, own = np.unique(context, return_inverse=True)
            if order == ORDER and len(values) > max_contexts:
                total = np.bincount(own, counts)
                often = np.sort(np.argsort(-total, kind="stable")[:max_contexts])
                place = np.full(len(values), -1)
                place[often] = np.arange(len(often))
                values, own = values[often], place[own]
            use = own >= 0
            cell = (own[use] * kinds + symbols[use, ORDER]) * len(languages) + language[use]
            c = np.bincount(cell, counts[use], len(values) * kinds * len(languages)).reshape(len(values), kinds, -1)
            n, d = c.sum(1, keepdims=True), (c > 0).sum(1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(d > 0, np.log2((n + d) / np.maximum(d, 1)), 0)
                shorter = parents[self.known[values % kinds ** max(order - 1, 0)]] if order else parents
                cost = np.where(c > 0, np.log2((n + d) / c), escape + shorter).astype(np.float32)
            # Contexts are numbered anew at each order; one that is not known at this order keeps its shorter one's row.
            suffix = np.arange(kinds**order)
            row = self.known[suffix % kinds ** max(order - 1, 0)].astype(np.int32) + len(values) if order else np.zeros(1, np.int32)
            row[values] = np.arange(len(values))
            self.cost = np.concatenate([cost, parents]) if order else cost
            self.known = row

    def bits(self, batch_texts: list[str]) -> np.ndarray:
        """Bits that each language needs for each text."""
        data, starts = stream(batch_texts)
        out = np.zeros((len(batch_texts), len(self.languages)))
        table = self.cost.reshape(-1, len(self.languages))
        for low in range(ORDER, len(data), SPAN):
            kind = self.kind[data[low - ORDER:low + SPAN]]
            context = np.zeros(len(kind) - ORDER, np.int64)
            for k in range(ORDER):
                context = context * self.kinds + kind[k:len(kind) - ORDER + k]
            cost = table[self.known[context] * np.int64(self.kinds) + kind[ORDER:]]
            at = np.arange(low, low + len(cost))
            text = np.searchsorted(starts, at, "right") - 1
            cost[at - starts[text] < ORDER] = 0
            for k in range(cost.shape[1]):
                out[:, k] += np.bincount(text, cost[:, k], len(out))
        return out


def learn_languages(docs: DataFrame, texts_each: int = 3000, max_contexts: int = 12_000) -> ContextTrees | None:
    """Context trees from ``text`` and ``lang``; None if no row has both.

    They are learned from about ``texts_each`` whole texts of each language. Longest contexts beyond the ``max_contexts`` most
    frequent are left to their shorter ones, which bounds the table sent to the tasks.
    """
    def count():
        def step(batch):
            out = {"lang": [], "gram": [], "n": []}
            langs = np.array(batch.column("lang").to_pylist(), object)
            own = texts(batch)
            for lang in set(langs):
                data, starts = stream([own[k] for k in np.flatnonzero(langs == lang)])
                data = data.astype(np.int64)
                gram = sum(data[k:len(data) - ORDER + k] << (8 * (ORDER - k)) for k in range(ORDER + 1))
                inside = np.ones(len(data), bool)
                for k in range(ORDER):
                    inside[starts[:-1] + k] = False
                values, n = np.unique(gram[inside[ORDER:]], return_counts=True)
                out["lang"] += [lang] * len(values)
                out["gram"] += values.tolist()
                out["n"] += n.tolist()
            return out
        return step

    labelled = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sample = bounded_sample(labelled, "lang", "doc_id", texts_each)
    found = arrow_map(sample.select("lang", "text"), count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toPandas().sort_values(["lang", "gram"])
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    return ContextTrees(languages, found["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(),
                        found["gram"].to_numpy(), found["n"].to_numpy(), max_contexts)


def identify_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's probability if all are as likely at first (columns of these names are replaced).

    A null or empty text, or one without a letter, is ``und`` with score 0, as is every text if no language was learned.
    """
    docs = docs.drop("lang_pred", "score")
    model = docs.sparkSession.sparkContext.broadcast(trees and vars(trees))  # plain values, which executors can read without this package

    def identify():
        trees = None
        if model.value is not None:
            trees = ContextTrees.__new__(ContextTrees)
            vars(trees).update(model.value)

        def step(batch):
            own = texts(batch)
            out = {name: batch.column(name) for name in batch.schema.names}
            if trees is None:
                return out | {"lang_pred": ["und"] * len(own), "score": [0.0] * len(own)}
            bits = trees.bits(own)
            best = bits.argmin(1)
            score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            told = [LETTER.search(t) is not None for t in own]
            return out | {"lang_pred": [trees.languages[k] if ok else "und" for k, ok in zip(best, told)],
                          "score": np.where(told, score, 0.0)}
        return step

    return arrow_map(docs, identify, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", crc_mod("doc_id", 4) == 2)
    trees = learn_languages(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "text", "held_out"), trees).drop("text")
