"""Finds benchmark items inside documents, also with a few words changed, added or left out."""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import WORD, arrow_map, lowered, read_table, taken, texts


def fewest_edits(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Word edits between ``item`` and the part of ``region`` most like it, and that part's start and end."""
    row = [(0, k) for k in range(len(region) + 1)]  # edits so far, start of the part
    for i, x in enumerate(item.tolist()):
        above, row = row, [(i + 1, 0)]
        for j, y in enumerate(region.tolist()):
            row.append(min((above[j][0] + (x != y), above[j][1]), (above[j + 1][0] + 1, above[j + 1][1]), (row[j][0] + 1, row[j][1])))
    end = min(range(len(row)), key=row.__getitem__)
    return row[end][0], row[end][1], end


class LeakIndex:
    """Items indexed by samples of their random-walk embeddings.

    A walk goes over the words of a window: at each of its steps it writes down the word it stands
    on, and a random bit of that word and step says whether it moves on. After an edit two walks
    soon fall into step again, so windows that few edits part agree in most steps. A window is a
    candidate for the items with which it agrees in all ``samples`` steps picked for one of the
    ``repeats`` walks.

    An item is covered by overlapping windows of at most ``window`` words, as walks over a whole long
    item meet too many edits. Windows are short enough that, wherever an item's allowed edits lie, one
    of its windows has no more than a window of full length may have. Before the walks, a window is
    passed over if it has too few word pairs that occur in any item: an edit spoils two at most.
    """

    def __init__(self, items: list[tuple[object, str]], edit_share: float, repeats: int = 32, samples: int = 4, window: int = 8):
        found = [(i, WORD.findall(lowered(t or ""))) for i, t in items]
        self.vocabulary: dict[str, int] = {}
        self.items = [(i, np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in ws], np.int32))
                      for i, ws in found if len(ws) >= 4]
        self.edit_share, self.end = edit_share, len(self.vocabulary) + 1
        self.pairs = np.zeros(1 << 22, bool)
        for _, ids in self.items:
            self.pairs[self._pair(ids)] = True
        self.tables = []
        spans: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for k, (_, ids) in enumerate(self.items):
            allowed, most = int(edit_share * len(ids)), int(edit_share * window)
            span = min(len(ids) // (allowed // (most + 1) + 1), window)
            last = len(ids) - span
            spans.setdefault((span, min(allowed, most)), []).extend(
                (k, at) for at in {*range(0, last, span), *range(0, last, max(1, span // 2)), last})
        random = np.random.default_rng(7)
        for (span, most), anchors in sorted(spans.items()):
            stream = np.concatenate([self.items[k][1][at:at + span] for k, at in anchors])
            picked = np.zeros((2 * span, repeats), bool)
            for k in range(repeats):  # steps from all parts of the walk, so that they seldom stand on one word
                picked[((np.arange(samples) + random.random(samples)) * 2 * span / samples).astype(int), k] = True
            moves = random.integers(0, 1 << 32, (2 * span, repeats, 1), dtype=np.uint32) | np.uint32(1)
            walk = (span, picked, moves)
            codes = self._walk(stream, np.arange(len(anchors)) * span, *walk)
            order = np.argsort(codes, axis=1, kind="stable")
            self.tables.append((span - 1 - 2 * most, anchors, walk, np.take_along_axis(codes, order, 1), order))

    @staticmethod
    def _pair(ids: np.ndarray) -> np.ndarray:
        """Places of neighbouring words in the table of pairs."""
        x = ids.astype(np.uint32)
        return (x[:-1] * np.uint32(0x9E3779B1) + x[1:] * np.uint32(0x85EBCA77)) >> np.uint32(10)

    def _walk(self, ids, starts, span, picked, moves):
        """Hashes of the words that each repeat picks from its walks over the windows."""
        at = np.zeros((picked.shape[1], len(starts)), np.int32)
        codes = np.zeros(at.shape, np.uint64)
        for pick, move in zip(picked, moves):
            inside = at < span
            word = np.where(inside, ids[np.minimum(starts + at, len(ids) - 1)], self.end).astype(np.uint32)
            if pick.any():
                own = (codes[pick] + word[pick] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
                codes[pick] = own ^ (own >> np.uint64(29))
            at += (((word + np.uint32(1)) * move) >> np.uint32(31)).astype(np.int32) & inside
        return codes

    def candidates(self, ids: np.ndarray) -> set[tuple[int, int]]:
        """``(start of the item in ids, item)``, estimated from the windows that agree with one of its samples."""
        out = set()
        if len(ids) < 2:
            return out
        known = np.concatenate([[0], np.cumsum(self.pairs[self._pair(ids)] & (ids[1:] > 0) & (ids[:-1] > 0), dtype=np.int32)])
        for least, anchors, walk, codes, order in self.tables:
            span = walk[0]
            within = np.concatenate([known[span - 1:], np.full(min(span - 1, len(known)), known[-1])])[:len(known)] - known
            starts = np.flatnonzero(within >= least)
            for own, table, items in zip(self._walk(ids, starts, *walk), codes, order) if len(starts) else ():
                low, high = np.searchsorted(table, own), np.searchsorted(table, own, "right")
                for k in np.flatnonzero(high > low):
                    out.update((int(starts[k]) - anchors[a][1], anchors[a][0]) for a in items[low[k]:high[k]])
        return out

    def leaks(self, batch_texts: list[str]) -> list[tuple[int, object, int, int, int]]:
        """``(text, item id, start, end, edits)`` of each item found, with offsets in characters."""
        get, words = self.vocabulary.get, [WORD.findall(lowered(t)) for t in batch_texts]
        first = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
        ids = np.zeros(first[-1], np.int32)
        for k, w in enumerate(words):
            ids[first[k]:first[k] + len(w)] = np.fromiter(map(get, w, repeat(0)), np.int32, len(w))
        out, places = [], {}
        covered: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for start, k in sorted(self.candidates(ids)):
            item_id, item = self.items[k]
            slack = int(self.edit_share * len(item))
            doc = int(np.searchsorted(first, max(0, start + slack), "right")) - 1
            if doc == len(words):  # the last text ends after fewer words of the item than may be missing
                continue
            low, high = max(first[doc], start - slack), min(first[doc + 1] - 1, start + len(item) + slack)
            if high <= low or any(a < start + len(item) // 2 < b for a, b in covered.get((doc, k), ())):
                continue
            if start >= low and np.array_equal(item, ids[start:start + len(item)]):
                edits, a, b = 0, start, start + len(item)
            elif np.isin(item, ids[low:high]).sum() < len(item) - slack:
                continue
            else:
                edits, a, b = fewest_edits(item, ids[low:high])
                a, b = low + a, low + b
            if edits <= slack and b > a:
                covered.setdefault((doc, k), []).append((a, b))
                at = places.get(doc) or places.setdefault(doc, [m.span() for m in WORD.finditer(lowered(batch_texts[doc]))])
                out.append((doc, item_id, at[a - first[doc]][0], at[b - 1 - first[doc]][1], edits))
        return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.2, block: int = 20_000) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` of each benchmark item that a document holds.

    An item is found where at most ``edit_share`` of its words need a change, an insertion or a
    deletion; case and punctuation do not count. Offsets are characters of the whole text. Items of
    fewer than four words say too little and are never found, nor are null ones. The index of at
    most about ``block`` items is sent to the tasks; a larger benchmark takes several passes.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").filter("text is not null")
    passes = max(1, math.ceil(items.count() / block))
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()},"
              " start int, end int, edits int")
    out = None
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).distinct()
        index = docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"]) for r in part.collect()])

        def search(index=index):
            leaks = LeakIndex(index.value, edit_share)

            def step(batch):
                found = leaks.leaks(texts(batch))
                ids = taken(batch, "doc_id", [f[0] for f in found])
                return {"doc_id": ids} | {name: [f[j + 1] for f in found] for j, name in enumerate(("item_id", "start", "end", "edits"))}
            return step

        found = arrow_map(docs, search, schema)
        out = found if out is None else out.union(found)
    return out


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold items of the benchmark."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
