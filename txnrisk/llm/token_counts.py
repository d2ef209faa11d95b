"""Keeps token counts of edited documents current by counting again only where an edit touched them."""

from __future__ import annotations

import os
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import arrow_map, texts
from txnrisk.llm.packing import BYTE_CHARS

#: Characters of a leaf, and how far edits may swell one before its text's tree is built anew.
LEAF, SWOLLEN = 512, 8192
#: Byte-level tokens never run from a visible character into white space, so a text can be cut there.
CUT = re.compile(r"(?<=\S)(?=\s)")
BLANKS = re.compile(r"\s\s")
REMEMBERED_WORDS = 200_000


class TokenCounter:
    """Token counts of whole texts, or of parts between two cuts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def _count(self, part: str) -> int:
        return len(self.tokenizer.encode(part, add_special_tokens=False).ids)

    def _count_word(self, word: str) -> int:
        """Letters with a space before and marks after them need none of the tokenizer's own splitting."""
        head = word.rstrip(string.punctuation)
        if not head.removeprefix(" ").isalpha():
            return self._count(word)
        parts = (head.encode().decode("latin-1").translate(BYTE_CHARS), word[len(head):])
        return sum(len(self.model.tokenize(part)) for part in parts if part)

    def __call__(self, part: str) -> int:
        if not part or BLANKS.search(part):
            return self._count(part) if part else 0
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        head, *rest = part.split(" ")
        total = 0
        for word in ([head] if head else []) + [" " + w for w in rest]:
            n = self.known.get(word)
            if n is None:
                n = self._count_word(word)
                if len(word) < 80:
                    self.known[word] = n
            total += n
        return total


class CountTree:
    """Sums of characters and tokens over a text's leaves, as two heaps: node ``k`` has the sums of ``2k`` and ``2k + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.first = len(chars) // 2  # of the leaves

    @classmethod
    def of(cls, text: str, count: TokenCounter) -> CountTree:
        cuts = [0]
        while cuts[-1] < len(text):
            m = CUT.search(text, cuts[-1] + LEAF)
            cuts.append(m.start() if m else len(text))
        leaves = 1 << max(0, len(cuts) - 2).bit_length()
        chars = [0] * leaves + [b - a for a, b in zip(cuts, cuts[1:])]
        tokens = [0] * leaves + [count(text[a:b]) for a, b in zip(cuts, cuts[1:])]
        tree = cls(chars + [0] * (2 * leaves - len(chars)), tokens + [0] * (2 * leaves - len(tokens)))
        for k in range(leaves - 1, 0, -1):
            tree._sum(k)
        return tree

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where it starts."""
        k, start = 1, 0
        while k < self.first:
            k *= 2
            if at >= start + self.chars[k] and self.chars[k + 1]:
                start += self.chars[k]
                k += 1
        return k, start

    def edit(self, text: str, start: int, end: int, new: str, count: TokenCounter) -> tuple[str, int]:
        """Replaces ``text[start:end]``; returns the new text and how many characters were counted again.

        The touched leaves are counted again together. If the edit took away the cut at one of their
        ends, the leaf beyond it joins them.
        """
        start, end = max(0, min(start, len(text))), max(0, min(end, len(text)))
        end = max(start, end)
        low, a = self._leaf(start)
        high, b = self._leaf(max(start, end - 1))
        b += self.chars[high]
        text, grown = text[:start] + new + text[end:], len(new) - (end - start)
        while a and not CUT.match(text, a):
            low -= 1
            a -= self.chars[low]
        while b + grown < len(text) and not CUT.match(text, b + grown):
            high += 1
            b += self.chars[high]
        for k in range(low, high + 1):
            self.chars[k] = self.tokens[k] = 0
        self.chars[low], self.tokens[low] = b + grown - a, count(text[a:b + grown])
        left, right = low, high
        while left > 1:
            left, right = left // 2, right // 2
            for k in range(left, right + 1):
                self._sum(k)
        if self.chars[low] > SWOLLEN:
            fresh = CountTree.of(text, count)
            self.chars, self.tokens, self.first = fresh.chars, fresh.tokens, fresh.first
            return text, len(text)
        return text, b + grown - a


TREE = "struct<chars:array<int>,tokens:array<int>>"


def count_trees(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``tree``, the sums that later edits update; ``tree.tokens[1]`` is the whole text's count (a column of this name is replaced).

    A null or empty text has no tokens.
    """
    docs = docs.drop("tree")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def plant():
        count = TokenCounter(path)

        def step(batch):
            trees = [CountTree.of(t, count) for t in texts(batch)]
            return {name: batch.column(name) for name in batch.schema.names} | {"tree": [{"chars": t.chars, "tokens": t.tokens} for t in trees]}
        return step

    return arrow_map(docs, plant, docs.withColumn("tree", F.lit(None).cast(TREE)).schema)


def apply_edits(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``text`` edited and ``tree`` brought up to date, and ``recounted``, the characters that were counted again.

    ``edits`` is an array of ``start, end, new``: characters to replace in the text as the edits before left it. Offsets beyond
    the text are taken as its end, and a null edit or replacement as none. The column ``edits`` is not returned.
    """
    docs = docs.drop("recounted")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def update():
        count = TokenCounter(path)

        def step(batch):
            new, trees, recounted = [], [], []
            for text, tree, edits in zip(texts(batch), batch.column("tree").to_pylist(), batch.column("edits").to_pylist()):
                tree, again = CountTree(tree["chars"], tree["tokens"]), 0
                for e in edits or ():
                    if e is not None:
                        text, n = tree.edit(text, e["start"] or 0, e["end"] or 0, e["new"] or "", count)
                        again += n
                new.append(text)
                trees.append({"chars": tree.chars, "tokens": tree.tokens})
                recounted.append(again)
            out = {name: batch.column(name) for name in batch.schema.names if name != "edits"}
            return out | {"text": new, "tree": trees, "recounted": recounted}
        return step

    return arrow_map(docs, update, docs.drop("edits").withColumn("recounted", F.lit(0).cast("long")).schema)
