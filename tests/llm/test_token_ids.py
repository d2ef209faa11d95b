"""Token ids against the tokenizer itself, on random strings made up for the test."""

import os
import random
import struct

import pyarrow as pa

from txnrisk.llm.packing import WordIds

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCRIPTS = [(32, 127), (0xA0, 0x250), (0x300, 0x400), (0x10A0, 0x1100), (0x13A0, 0x1400), (0x1E00, 0x2010), (0x2460, 0x2470), (0xAC00, 0xAC40)]


def test_ids_match_the_tokenizer_in_many_scripts():
    random.seed(4)
    letters = [chr(c) for a, b in SCRIPTS for c in range(a, b)] + list("\t\n\r\x1c\x85İıΣσς")
    texts = ["".join(random.choices(letters, k=random.randint(0, 12))) + random.choice(["", "'s", "...", "\n"]) for _ in range(20_000)]
    texts += ["İstanbul", "½ ② İ", None, "", "ΟΔΟΣ ΟΔΟΣ.", "Word, word. WORD"]
    encode = WordIds(TOKENIZER)
    for text, got in zip(texts, encode(pa.array(texts))):
        ids = encode.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got == struct.pack(f"<{len(ids)}I", *ids), ascii(text)
