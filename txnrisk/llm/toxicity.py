"""Tags toxic words with a linear-chain conditional random field and scores whole documents by them."""

from __future__ import annotations

import math
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import WORD, arrow_map, bounded_sample, crc_mod, lowered, read_table, saved, texts

#: Features of words are hashed to so many weights.
WEIGHTS = 1 << 18
#: Words whose scores a task remembers.
REMEMBERED_WORDS = 200_000


def stems(word: str) -> list[str]:
    """What a word is known by: itself and its beginnings."""
    return [word + "$", word[:4], word[:5], word[:6]]


def features(word: str) -> list[int]:
    return [zlib.crc32(x.encode()) % WEIGHTS for x in [*stems(word), "-" + word[-3:]]]


def running_states(m: np.ndarray) -> np.ndarray:
    """States ``v[t] = v[t-1] @ m[t]``, each scaled to sum 1, of a chain of 2x2 matrices.

    The chain is cut into about as many runs as a run has steps. All runs advance together: once
    for their products, and again for their states, from where the run before ends.
    """
    n = len(m)
    steps = max(1, math.isqrt(n))
    runs = -(-n // steps)
    padded = np.broadcast_to(np.eye(2), (runs * steps, 2, 2)).copy()
    padded[:n] = m
    a, b, c, d = padded.reshape(runs, steps, 4).transpose(2, 1, 0)
    p, q, r, s = np.ones(runs), np.zeros(runs), np.zeros(runs), np.ones(runs)
    for t in range(steps):
        p, q, r, s = p * a[t] + q * c[t], p * b[t] + q * d[t], r * a[t] + s * c[t], r * b[t] + s * d[t]
        total = p + q + r + s
        p, q, r, s = p / total, q / total, r / total, s / total
    x, y = np.empty(runs), np.empty(runs)
    u = v = 0.5
    for k, (e, f, g, h) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist())):
        x[k], y[k] = u, v
        u, v = u * e + v * g, u * f + v * h
        u, v = u / (u + v), v / (u + v)
    out = np.empty((steps, runs, 2))
    for t in range(steps):
        x, y = x * a[t] + y * c[t], x * b[t] + y * d[t]
        total = x + y
        x, y = x / total, y / total
        out[t, :, 0], out[t, :, 1] = x, y
    return out.transpose(1, 0, 2).reshape(-1, 2)[:n]


class ToxicSpans:
    """The field's weights: one for each word feature, two by two for neighbouring tags, one for a text's first tag."""

    def __init__(self):
        self.word, self.link, self.first = np.zeros(WEIGHTS), np.zeros((2, 2)), 0.0
        self.document = np.zeros(3)

    def chain(self, scores: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward states, factors and backward states of texts in a row; ``starts`` has each text's first word."""
        factor = np.broadcast_to(np.exp(self.link), (len(scores), 2, 2)).copy()
        factor[starts] = [[1, math.exp(self.first)]] * 2
        factor[:, :, 1] *= np.exp(np.clip(scores, -30, 30))[:, None]
        before = running_states(factor)
        after = np.full_like(before, 0.5)
        after[:-1] = running_states(factor[:0:-1].transpose(0, 2, 1))[::-1]
        return before, factor, after

    def toxic(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each word's marginal chance of the toxic tag."""
        before, _, after = self.chain(scores, starts)
        both = before * after
        return both[:, 1] / both.sum(1)

    def summary(self, chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each text: a one, the odds of its most toxic word, and how many toxic words it should have."""
        out = np.zeros((len(lengths), 3))
        out[:, 0], out[:, 1] = 1, -8
        full = np.flatnonzero(lengths)
        if len(full):
            starts = np.concatenate([[0], np.cumsum(lengths[full])[:-1]])
            most = np.clip(np.maximum.reduceat(chances, starts), 3e-4, 1 - 3e-4)
            out[full, 1] = np.log(most / (1 - most))
            out[full, 2] = np.log1p(np.add.reduceat(np.where(chances > 0.05, chances, 0), starts))
        return out

    def fit(self, words: list[list[str]], toxic: np.ndarray, rounds: int = 25) -> ToxicSpans:
        """Learns tags from texts labelled as a whole.

        Words with a stem that toxic texts hold far more often than chance allows are tagged toxic
        there. The field learns the tags from all toxic texts and as many clean ones, the
        documents' scores are fitted to the field's marginals in all texts.
        """
        seen: dict[str, list[int]] = {}
        for own, label in zip(words, toxic):
            for stem in {s for w in set(own) for s in stems(w)}:
                seen.setdefault(stem, [0, 0])[label] += 1
        share = toxic.mean()
        telling = {s for s, (clean, bad) in seen.items() if bad >= 0.9 * (clean + bad) and (clean + bad) * (
            (p := bad / (clean + bad)) * math.log(p / share) + ((1 - p) * math.log((1 - p) / (1 - share)) if p < 1 else 0)) > math.log(100 * len(seen))}
        used = [k for k in [*np.flatnonzero(toxic == 1), *np.flatnonzero(toxic == 0)[:int(toxic.sum())]] if words[k]]
        if telling and used:
            number: dict[str, int] = {}
            word = np.array([number.setdefault(w, len(number)) for k in used for w in words[k]])
            bad = np.array([any(s in telling for s in stems(w)) for w in number])
            lengths = np.array([len(words[k]) for k in used])
            tag = (bad[word] & np.repeat(toxic[used] == 1, lengths)).astype(int)
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            inner = np.ones(len(word), bool)
            inner[starts] = False
            cells = np.array([features(w) for w in number])
            pairs = np.bincount(2 * tag[:-1][inner[1:]] + tag[1:][inner[1:]], minlength=4).reshape(2, 2)
            moments = [np.zeros(WEIGHTS + 5), np.zeros(WEIGHTS + 5)]
            for step in range(1, rounds + 1):
                before, factor, after = self.chain(self.word[cells].sum(1)[word], starts)
                both = before * after
                miss = np.bincount(word, tag - both[:, 1] / both.sum(1), len(number))
                joint = before[:-1][inner[1:], :, None] * factor[1:][inner[1:]] * after[1:][inner[1:], None, :]
                joint /= joint.sum((1, 2), keepdims=True)
                first = tag[starts].sum() - (both[starts, 1] / both[starts].sum(1)).sum()
                rise = np.concatenate([np.bincount(cells.ravel(), np.repeat(miss, cells.shape[1]), WEIGHTS) - 0.01 * self.word,
                                       (pairs - joint.sum(0)).ravel(), [first]])
                for k, x in enumerate((rise, rise * rise)):  # Adam's running means
                    decay = (0.8, 0.95)[k]
                    moments[k] = decay * moments[k] + (1 - decay) * x
                move = 0.4 * moments[0] / (1 - 0.8**step) / (np.sqrt(moments[1] / (1 - 0.95**step)) + 1e-3)
                self.word += move[:WEIGHTS]
                self.link += move[WEIGHTS:-1].reshape(2, 2)
                self.first += move[-1]
        scorer = self.scorer()
        lengths = np.array([len(w) for w in words])
        x = np.concatenate([self.summary(self.toxic(*scorer(words[k:k + 256])), lengths[k:k + 256]) for k in range(0, len(words), 256)])
        for _ in range(25):  # Newton steps of a slightly damped logistic regression
            p = 1 / (1 + np.exp(-x @ self.document))
            slope = x.T @ (toxic - p) - 0.01 * self.document
            self.document += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
        return self

    def scorer(self):
        """A function from texts' words to the words' scores and the texts' starts, which remembers words."""
        known: dict[str, float] = {}

        def score(words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = list({w for own in words for w in own if w not in known})
            if new:
                known.update(zip(new, self.word[np.array([features(w) for w in new])].sum(1).tolist()))
            lengths = [len(own) for own in words if own]
            scores = np.fromiter((known[w] for own in words for w in own), float, sum(lengths))
            return scores, np.cumsum([0, *lengths])[:-1]
        return score


def learn_toxicity(docs: DataFrame, labels: DataFrame, toxic_texts: int = 600, clean_texts: int = 1800) -> ToxicSpans:
    """The field, learned from about so many whole texts of either label; without any it finds nothing toxic.

    A text counts once, whatever its copies; null labels and texts are left out. The documents are chosen by
    their ids alone, so only the texts of those few are fetched.
    """
    known = docs.filter("text is not null").select("doc_id").join(
        labels.select("doc_id", "toxic").filter("toxic in (0, 1)").distinct(), "doc_id")
    chosen = saved(bounded_sample(saved(known, "labelled"), "toxic", "doc_id", max(toxic_texts, clean_texts)).distinct(), "chosen")
    some = saved(docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id"), "examples")
    some = bounded_sample(some.filter("toxic = 1"), "toxic", "text", toxic_texts).union(
        bounded_sample(some.filter("toxic = 0"), "toxic", "text", clean_texts))
    rows = some.select("text", "toxic").distinct().collect()
    rows.sort(key=lambda r: (r["toxic"], zlib.crc32(r["text"].encode())))
    model = ToxicSpans()
    toxic = np.array([r["toxic"] for r in rows], int)
    if not rows or toxic.min() == toxic.max():
        model.document[0] = 8.0 if rows and toxic[0] else -8.0
        return model
    return model.fit([WORD.findall(lowered(r["text"])) for r in rows], toxic)


def score_toxicity(docs: DataFrame, model: ToxicSpans) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 and ``toxic_spans``, the words tagged toxic as character offsets (columns of these names are replaced).

    Every text is read whole. One that is null, empty or without words gets the score of a text in which no word looks toxic.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # plain values, which executors can read without this package

    def tag():
        model = ToxicSpans()
        vars(model).update(shared.value)
        scorer = model.scorer()

        def step(batch):
            own = texts(batch)
            words = [WORD.findall(lowered(t)) for t in own]
            lengths = np.array([len(w) for w in words])
            chances = model.toxic(*scorer(words)) if lengths.sum() else np.zeros(0)
            score = 1 / (1 + np.exp(-model.summary(chances, lengths) @ model.document))
            ends, spans = np.cumsum(lengths), [[] for _ in own]
            hits = np.flatnonzero(chances >= 0.5)
            text = np.searchsorted(ends, hits, "right")
            for k in np.unique(text):
                at = [m.span() for m in WORD.finditer(lowered(own[k]))]
                spans[k] = [dict(zip(("start", "end"), at[h - ends[k] + lengths[k]])) for h in hits[text == k]]
            return {name: batch.column(name) for name in batch.schema.names} | {"toxicity": score, "toxic_spans": spans}
        return step

    extra = {"toxicity": F.lit(0.0), "toxic_spans": F.lit(None).cast("array<struct<start:int,end:int>>")}
    return arrow_map(docs, tag, docs.withColumns(extra).schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled ones; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (crc_mod("doc_id", 5) == 0).alias("held_out"))
    model = learn_toxicity(docs.filter("not held_out"), read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
