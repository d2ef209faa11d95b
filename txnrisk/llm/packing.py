"""Packs tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
import string
import struct
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import arrow_map, read_table, saved

#: Words whose token ids a task remembers, and the longest such word; bounds the task's memory.
REMEMBERED_WORDS, REMEMBERED_CHARS = 400_000, 80
#: Byte-level vocabularies write unprintable bytes as the characters from 256 on, in turn.
BYTE_CHARS = {b: 256 + k for k, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}


class WordIds:
    """Token ids of whole texts as little-endian 32-bit bytes, from ids remembered by word.

    The tokenizer never joins characters across a space or line feed, so a text's ids are those
    of its words in turn. Other white space is left to the tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.parts, self.others = Tokenizer.from_file(path), {}, {}
        self.model = self.tokenizer.model

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, a null one being empty. Each distinct word is looked up once for all the texts."""
        words = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        for known in (self.parts, self.others):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
        ids = [self._word(w) for w in coded.dictionary.to_pylist()]
        joined = pa.array(ids, pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(joined.buffers()[1], np.int64)[np.cumsum([0, *pc.list_value_length(words).to_pylist()])].tolist()
        data = joined.buffers()[2].to_pybytes() if ends[-1] else b""
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def _word(self, word: str) -> bytes:
        """A word's ids. Letters, and the marks after them, need none of the tokenizer's own splitting and cleaning."""
        head = word.rstrip(string.punctuation)
        low = head.lower()  # may add marks, which then are no letters
        if (low.isalpha() or not head) and (head.isascii() or "\u03a3" not in head and unicodedata.is_normalized("NFC", head)):
            return self._part(low) + self._part(word[len(head):])
        return self.others.get(word) or self._remember(self.others, word, self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        """The ids of lower-case letters alone or of marks alone."""
        known = self.parts.get(part)
        if known is None:
            printed = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_CHARS)
            known = self._remember(self.parts, part, [t.id for t in self.model.tokenize(printed)] if part else [])
        return known

    def _remember(self, known: dict[str, bytes], text: str, ids: list[int]) -> bytes:
        out = struct.pack(f"<{len(ids)}I", *ids)
        if len(text) <= REMEMBERED_CHARS:
            known[text] = out
        return out


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids and a closing 0, cut into pieces of at most ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids`` as little-endian
    32-bit bytes. A null or empty text has the closing 0 alone.
    """
    def cut():
        encode = WordIds(tokenizer)

        def step(batch):
            rows = []
            for i, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                ids += b"\0\0\0\0"
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((i, k, at // 4, len(part) // 4, zlib.crc32(part), part))
            return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32", "ids")[:5 + keep_ids], zip(*rows)))
        return step

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return arrow_map(docs.select("doc_id", "text"), cut,
                     f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Contents of all sequences as ``(how many, lengths)``, from the number of pieces of each length.

    First the dominance reduction: a length is fixed with a set that no other set of its sequence
    could improve on: alone, if nothing else fits beside it; with the piece that fills the sequence
    exactly; or with the largest that fits, if no two do. What stays is packed best-fit, longest
    first. Equal pieces are handled together, so the work depends on ``capacity`` alone.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    out: list[tuple[int, list[int]]] = []

    def fix(n: int, lengths: list[int]) -> None:
        out.append((int(n), lengths))
        for x in lengths:
            left[x] -= n

    changed = True
    while changed:
        changed = False
        for big in range(capacity, 0, -1):
            while left[big]:
                free, own = capacity - big, left[big]
                left[big] -= 1  # what could lie beside one of them
                small = np.flatnonzero(left[:free + 1])
                pair = small.size and (2 * small[0] if left[small[0]] > 1 else small[:2].sum() if small.size > 1 else capacity + 1)
                left[big] += 1
                if not small.size:
                    fix(own, [big])
                elif small[-1] == free or pair > free:
                    best = int(small[-1])
                    fix(own // 2 if best == big else min(own, left[best]), [big, best])
                else:
                    break
                changed = True
    open_: list[list[tuple[int, list[int]]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        n = int(left[length])
        for room in range(length, capacity + 1):
            while n and open_[room]:
                bins, held = open_[room].pop()
                each = room // length
                full = min(bins, n // each)
                last = n - full * each if full < bins else 0
                if full:
                    open_[room - each * length].append((full, held + [length] * each))
                if last:
                    open_[room - last * length].append((1, held + [length] * last))
                if rest := bins - full - (last > 0):
                    open_[room].append((rest, held))
                n -= full * each + last
            if not n:
                break
        each = capacity // length
        if n // each:
            open_[capacity - each * length].append((n // each, [length] * each))
        if n % each:
            open_[capacity - n % each * length].append((1, [length] * (n % each)))
    return out + [group for groups in open_ for group in groups]


def pack(pieces: DataFrame, capacity: int = 2048, rows_per_chunk: int = 200_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Only the number of pieces of each length reaches the driver, at most ``capacity`` numbers. Each
    piece then takes the place that its rank among the pieces of its length has in the plan. Ranks
    are counted in chunks, so a common length is spread over many tasks.
    """
    pieces = saved(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for n, lengths in plan_sequences(counts, capacity):
        offset = 0
        for x in lengths:
            slots.append((x, used[x], sequence, offset))
            used[x], offset = used[x] + n, offset + x
        sequence += n
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    base = np.zeros(capacity + 2, dtype=np.int64)
    for length, n in counts.items():
        base[length + 1] = n
    base = base.cumsum()
    starts = base[table[:, 0]] + table[:, 1]

    chunks = max(1, sum(counts.values()) // rows_per_chunk)
    pieces = pieces.withColumn("_chunk", F.pmod(F.xxhash64("ids_crc32", "doc_id", "piece"), F.lit(chunks)))
    before = Window.partitionBy("length").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.groupBy("length", "_chunk").agg(F.count("*").alias("_n")).select(
        "length", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_chunk").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(offsets, ["length", "_chunk"]).select(
        *[c for c in pieces.columns if c != "_chunk"], (F.col("_rank") + F.col("_before")).alias("_rank"))

    def place():
        def step(batch):
            rank = batch.column("_rank").to_numpy() + base[batch.column("length").to_numpy()]
            k = np.searchsorted(starts, rank, "right") - 1
            out = {name: batch.column(name) for name in batch.schema.names if name != "_rank"}
            return out | {"sequence_id": table[k, 2] + rank - starts[k], "offset": table[k, 3]}
        return step

    schema = pieces.drop("_chunk").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return arrow_map(ranked, place, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as token pieces with their places in sequences of 2048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(read_table(spark, data_dir, "documents"), tokenizer))
