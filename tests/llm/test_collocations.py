"""Phrase counts and collocations against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from txnrisk.llm import collocations as module
from txnrisk.llm.collocations import Packing, collocations

LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def expected(rows, least, top):
    counts, words_in = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            words_in[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(zip(*[words[k:] for k in range(n)]))
    out = []
    for lang, found in counts.items():
        common, longer = {p: a for p, a in found.items() if a >= least}, Counter()
        for p, a in common.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    longer[p[k:k + size]] = max(longer[p[k:k + size]], a)
        kept = []
        for p, a in common.items():
            if len(p) > 1 and 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, k + 1, p.decode(), -a, l, r, words_in[lang], -score) for k, (score, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    random.seed(2)
    words = ["a", "b", "An", "an", "été", "Été", "x\x1fy", "z", "w'", " ", *(f"w{k}" for k in range(60))]
    phrases = [random.choices(words, k=random.randint(2, 5)) for _ in range(12)]
    out = []
    for k in range(400):
        parts = [random.choice(phrases) if random.random() < 0.4 else random.choices(words, k=2) for _ in range(random.randint(0, 20))]
        out.append((random.choice([" ", "  ", "\t"]).join(w + random.choice([""] * 9 + [".", ",\n"]) for p in parts for w in p), random.choice(["en", "en", "de", None])))
    return out + [(None, "en"), ("", "fr"), (" \t", None), ("same " * 3000, "es"), out[0], out[0]]


@pytest.mark.parametrize("shard, block, bits", [(2_000_000, 1_000_000, 26), (500, 300, 7)])
def test_collocations_match_plain_counting(spark, rows, monkeypatch, shard, block, bits):
    """The second case has many shards and blocks, and a sieve too small to sort out much."""
    for name, value in (("SHARD_WORDS", shard), ("BLOCK_PHRASES", block), ("SIEVE_BITS", bits), ("PLACES", shard // 10)):
        monkeypatch.setattr(module, name, value)
    docs = spark.createDataFrame([(t, lang, "x") for t, lang in rows], "text string, lang string, n string")
    assert sorted(tuple(r) for r in collocations(docs, top=150, least=8).collect()) == expected(rows, 8, 150)


def test_nothing_common(spark):
    docs = spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0


def test_shards_shorter_than_a_phrase(spark):
    docs = spark.createDataFrame([("w", "en")] * 8, "text string, lang string").repartition(8)
    assert collocations(docs, least=8).count() == 0


@pytest.mark.parametrize("n, bits", [(2, 5), (3, 17), (4, 32)])
def test_packing_can_be_undone(n, bits):
    words = [np.random.default_rng(k).integers(0, 1 << bits, 1000).astype(np.uint64) for k in range(n)]
    packing = Packing(n, bits)
    a, b = packing.pack(words)
    assert len(set(zip(a.tolist(), b.tolist()))) == len(set(zip(*(w.tolist() for w in words))))
    assert all((x == y).all() for x, y in zip(words, packing.unpack(a, b)))
