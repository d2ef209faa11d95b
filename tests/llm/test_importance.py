"""Resampling against a plain version of the same sums, on made-up texts and the smallest tables."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from txnrisk.llm import importance
from txnrisk.llm.importance import draw, importance_weights

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def buckets(text, n):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [crc32(x.encode()) % n for x in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]]


def expected(docs, target, n=10_000, percent=25):
    rows = [(i, *buckets(t, n)) for i, t in docs]
    s, t = Counter(b for r in rows for b in r[2]), Counter(b for x in target for b in buckets(x, n)[1])
    total, wanted = sum(s.values()) + n, sum(t.values()) + n
    gain = [math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * wanted))) for b in range(n)]
    out = []
    for i, words, own in rows:
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out.append((i, words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[:percent * len(able) // 100])}
    return sorted((i, features, weight, score, rank.get(i)) for i, _, features, weight, score in out)


def found(spark, texts, target, **options):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, weight string")
    weighted = importance_weights(docs, spark.createDataFrame([(t,) for t in target], "text string"), **options)
    return sorted(tuple(r) for r in draw(weighted).select("doc_id", "n_features", "weight", "score", "rank").collect())


def test_draw_matches_plain_sums(spark, monkeypatch):
    random.seed(11)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 6))) for _ in range(300)] + ["Z" * 63, "y" * 64, "x" * 65, "ж" * 70]
    texts = [" ,\t".join(random.choices(words, k=random.randint(0, 90))) for _ in range(300)]
    texts += [None, "", " \n", "one", "ÀB 9\x7fa", "long " * 50_000, texts[0], texts[0]]
    target = [" ".join(random.choices(words[:40], k=50)) for _ in range(20)] + [None]
    want = expected(list(enumerate(texts)), target)
    assert found(spark, texts, target) == want
    monkeypatch.setattr(importance, "HEAD_WORDS", 20)  # most words and pairs then belong to the tail
    monkeypatch.setattr(importance, "HEAD_PAIRS", 20)
    assert found(spark, texts, target) == want


def test_empty_tables(spark):
    assert found(spark, [], ["a b"]) == []
    assert found(spark, ["a b " * 20], []) == expected([(0, "a b " * 20)], [])
