"""Finds collocations: phrases of two to four words that occur far more often together than apart.

All phrases are counted exactly, in counting quotient filters. Common words get numbers, a phrase is packed from its
words' numbers, and an invertible permutation spreads the packed phrases evenly. Their first bits, the quotient, choose
a filter block, the remaining bits are kept in full. So the blocks are of like size, hold no text, and lose nothing:
running the permutation backwards gives the words again. Each shard of the corpus makes its own sorted blocks, which
are then merged across shards. A longer phrase is only counted where the phrases within it are common.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.llm.common import arrow_flow, read_table, saved, split_words
from txnrisk.session import ship_by_value

#: Lower-cases A-Z and turns whatever ends a piece of text into a full stop.
PIECE_BYTES = bytes(b + 32 if 65 <= b <= 90 else 46 if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))
#: Words of a shard, and phrases of a filter block, that a task handles at once.
SHARD_WORDS, BLOCK_PHRASES = 2_000_000, 1_000_000
#: Places of a shard's text that are packed at once, so that only the phrases found take memory for the whole shard.
PLACES = 200_000
#: Bits of the fixed-size table that tells in which places a longer phrase may be common.
SIEVE_BITS = 26


def mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """Well spread bits for each number."""
    x = (x + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Packing:
    """Phrases of ``n`` word numbers below ``2**bits`` as two halves, permuted so that they are spread evenly.

    Each round adds bits made from one half to the other, which the same round takes away again.
    """

    def __init__(self, n: int, bits: int):
        self.n, self.bits = n, np.uint64(bits)
        self.left = np.uint64(bits * (n - n // 2))
        self.masks = [np.uint64((1 << bits * k) - 1) for k in (n - n // 2, n // 2)]

    def pack(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        half = self.n - self.n // 2
        a, b = (sum((w << self.bits * np.uint64(k) for k, w in enumerate(part)), np.uint64(0)) for part in (words[:half], words[half:]))
        for seed in (1, 2):
            b = b ^ mixed(a, seed) & self.masks[1]
            a = a ^ mixed(b, seed) & self.masks[0]
        return a, b

    def unpack(self, a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
        for seed in (2, 1):
            a = a ^ mixed(b, seed) & self.masks[0]
            b = b ^ mixed(a, seed) & self.masks[1]
        half, word = self.n - self.n // 2, np.uint64((1 << int(self.bits)) - 1)
        return [part >> self.bits * np.uint64(k) & word for part, size in ((a, half), (b, self.n - half)) for k in range(size)]


def merged(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counters in order, each phrase once with its total."""
    order = np.lexsort((b, a))
    a, b, n = a[order], b[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else order
    return a[first], b[first], np.add.reduceat(n, first) if len(a) else n


def squeezed(columns: list[np.ndarray]) -> bytes:
    """Columns of numbers as bytes; equal high bytes and small counts take next to no room."""
    planes = b"".join(np.ascontiguousarray(c.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes() for c in columns)
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def restored(data: bytes, columns: int) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1)).view("<u8")[..., 0]


def shards(docs: DataFrame) -> DataFrame:
    """Texts as numbers: for each shard and language its words, their counts, and its text as places in the list of words.

    A 0 in the text ends a piece. A text without a language counts as ``und``.
    """
    def number(slices):
        def shard():
            streams = [np.concatenate(texts[lang]) for lang in known]
            return {"shard": [uuid.uuid4().hex] * len(known), "lang": list(known), "words": [list(w)[1:] for w in known.values()],
                    "counts": [np.bincount(t, minlength=len(w))[1:] for t, w in zip(streams, known.values())],
                    "text": [squeezed([t]) for t in streams]}

        known, texts, size = {}, {}, 0
        for batch in slices:
            langs = batch.column("lang").fill_null("und")
            for lang in langs.unique().to_pylist():
                own = batch.column("text").filter(pc.equal(langs, lang)).fill_null("")
                words, place, _ = split_words(pc.binary_join_element_wise(own, ".", ""), PIECE_BYTES, alone=".")
                mine = known.setdefault(lang, {b".": 0})
                texts.setdefault(lang, []).append(np.array([mine.setdefault(w, len(mine)) for w in words])[place])
                size += len(place)
            if size > SHARD_WORDS:
                yield shard()
                known, texts, size = {}, {}, 0
        if size:
            yield shard()

    return arrow_flow(docs.select("text", "lang"), number,
                      "shard string, lang string, words array<binary>, counts array<long>, text binary")


def numbered(parts: DataFrame, words: DataFrame) -> DataFrame:
    """The shards' texts in the numbers of ``words`` (``lang, word, number``), 0 for all other words."""
    own = parts.select("shard", "lang", F.posexplode("words").alias("place", "word")).join(words, ["lang", "word"])
    lists = own.groupBy("shard", "lang").agg(F.collect_list("place").alias("places"), F.collect_list("number").alias("numbers"))

    def translate(slices):
        for batch in slices:
            for text, places, numbers in zip(*(batch.column(c) for c in ("text", "places", "numbers"))):
                places = places.values.to_numpy()
                to = np.zeros(places.max() + 2, np.uint64)
                to[places + 1] = numbers.values.to_numpy()
                text = restored(text.as_py(), 1)[0]
                yield {"text": [squeezed([np.where(text < len(to), to[np.minimum(text, len(to) - 1)], 0)])]}

    return arrow_flow(parts.select("shard", "lang", "text").join(lists, ["shard", "lang"]).select("text", "places", "numbers"),
                      translate, "text binary")


def slots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each packed phrase's place in the sieve."""
    return (mixed(a ^ mixed(b, 3), 4) >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)


def sieve(phrases: DataFrame) -> np.ndarray:
    """A bit for each place in the sieve that a common phrase has. Its size is fixed; the fuller, the less it sorts out."""
    words = phrases.groupBy(F.shiftright("slot", 5).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 31 as int)))").alias("bits"))
    out = np.zeros(1 << SIEVE_BITS - 5, np.uint32)
    rows = words.toArrow()
    out[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return out


def common_phrases(texts: DataFrame, n: int, bits: int, windows: int, least: int, shorter: DataFrame | None) -> DataFrame:
    """All phrases of ``n`` numbered words that occur ``least`` times: their ``numbers``, count ``a`` and ``slot``.

    ``windows`` is about how many words there are, and sets the number of filter blocks. With
    ``shorter``, the common phrases of one word less, only places where both such phrases may be common are counted.
    """
    packing = Packing(n, bits)
    quotient = min(max(0, math.ceil(math.log2(max(1, windows / BLOCK_PHRASES)))), int(packing.left))
    shift = np.uint64(int(packing.left) - quotient)
    known = texts.sparkSession.sparkContext.broadcast(sieve(shorter)) if shorter is not None else None

    def count(slices):
        for batch in slices:
            for text in batch.column("text"):
                text, found = restored(text.as_py(), 1)[0], []
                for start in range(0, max(1, len(text) - n + 1), PLACES):
                    piece = text[start:start + PLACES + n - 1]
                    at = np.flatnonzero(np.logical_and.reduce([piece[k:max(0, len(piece) - n + 1) + k] > 0 for k in range(n)]))
                    if known:
                        slot = slots(*Packing(n - 1, bits).pack([piece[k:len(piece) - n + 2 + k] for k in range(n - 1)]))
                        common = known.value[slot >> 5] >> (slot & 31).astype(np.uint32) & 1
                        at = at[(common[at] & common[at + 1]) > 0]
                    a, b = packing.pack([piece[at + k] for k in range(n)])
                    found.append(merged(a, b, np.ones(len(a), np.uint64)))
                a, b, times = merged(*map(np.concatenate, zip(*found)))
                block = (a >> shift).astype(np.int64)
                first = np.flatnonzero(np.diff(block, prepend=-1))
                for k, end in zip(first.tolist(), [*first[1:].tolist(), len(a)]):
                    yield {"block": block[k:k + 1], "filter": [squeezed([a[k:end], b[k:end], times[k:end]])]}

    schema = StructType.fromDDL("numbers array<long>, a long, slot long")
    target = to_arrow_schema(schema)
    ship_by_value(arrow_flow)

    def merge(table: pa.Table) -> pa.Table:
        a, b, times = merged(*np.concatenate([restored(x.as_py(), 3) for x in table.column("filter")], axis=1))
        a, b, times = (x[times >= least] for x in (a, b, times))
        return pa.Table.from_pydict({"numbers": list(np.stack(packing.unpack(a, b), axis=1).astype(np.int64)),
                                     "a": times.astype(np.int64), "slot": slots(a, b)}, schema=target)

    return saved(arrow_flow(texts, count, "block long, filter binary").groupBy("block").applyInArrow(merge, schema), f"phrases-{n}")


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, a`` of all phrases of 1 to ``longest`` words that occur ``least`` times, and ``lang, n``, all words."""
    parts = saved(shards(docs), "shards")
    counts = parts.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("lang", F.col("w.words").alias("word")).agg(
        F.sum("w.counts").alias("a"))
    totals = parts.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    # Numbers without gaps but at the ends of partitions, so that they stay short.
    words = saved(counts.filter(F.col("a") >= least).withColumn("_id", F.monotonically_increasing_id()), "words")
    part, row = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    size = words.agg(F.max(part) + 1, F.max(row) + 1, F.sum("a")).first()
    phrases = words.select("lang", F.col("word").cast("string").alias("phrase"), F.lit(1).alias("size"), "a")
    if not size[0]:
        return phrases, totals
    words = words.select("lang", "word", (part * size[1] + row + 1).alias("number"))
    bits = (size[0] * size[1]).bit_length()
    if bits > 32:
        raise ValueError("too many common words for packed phrases")
    texts, found = saved(numbered(parts, words), "numbered"), None
    for n in range(2, longest + 1):
        found = common_phrases(texts, n, bits, size[2], least, found)
        spelled = found.select("numbers", "a", F.posexplode("numbers").alias("at", "number")).join(words, "number").groupBy("numbers").agg(
            F.first("lang").alias("lang"), F.first("a").alias("a"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("w"))
        phrases = phrases.union(spelled.select(
            "lang", F.array_join(F.transform("w", lambda w: w["word"].cast("string")), " ").alias("phrase"), F.lit(n).alias("size"), "a"))
    return saved(phrases, "phrases"), totals


def collocations(docs: DataFrame, top: int = 2000, least: int = 30) -> DataFrame:
    """The ``top`` phrases of each language by how seldom their parts occur apart: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase and ``n`` the language's words. Each cut of a phrase into two parts, which occur ``l`` and ``r``
    times, scores ``floor(2000000 * a / (l + r))``; the lowest counts, then the earliest. A phrase within a longer one that
    occurs at least 0.8 times as often is left out. Null texts are empty, null languages ``und``; repeated rows count again.
    """
    phrases, totals = phrase_counts(docs, least=least)
    w = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(w, start, length), " ")
    longer = phrases.filter("size > 2").select("lang", "a", "size", "phrase", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m"))
    inside = longer.select("lang", "a", "phrase", "m", F.explode(F.expr("sequence(1, size - m + 1)")).alias("at")).groupBy(
        "lang", part(F.col("at"), F.col("m")).alias("phrase")).agg(F.max("a").alias("longer"))
    cuts = phrases.filter("size > 1").join(inside, ["lang", "phrase"], "left").filter(
        "longer is null or cast(longer as decimal(20)) * 100 < cast(a as decimal(20)) * 80").select(
        "lang", "phrase", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k"), "size")
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for side in ("left", "right"):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(side[0])), ["lang", side])
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "best.*").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
