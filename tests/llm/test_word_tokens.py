"""The fast path for Latin texts gives the tokenizer's own ids."""

import os
import random

import numpy as np

from pagevitals.llm.word_tokens import word_tokenizer


def test_ids_equal_the_tokenizers_own():
    words = word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert words.merger
    r = random.Random(2)
    any_character = [chr(c) for c in range(1, 0x180)] + ["'s", "'LL", " ", "\n", "Σ", "İ", "中", "<|endoftext|>", "é", "²", "ﬁ"]
    latin = list("abSTRELmdv''''''12 ,.!’“—×÷éÀÿ«°\n\t")
    texts = ["".join(r.choices(pool, k=r.randint(0, 14))) for pool in (any_character, latin) for _ in range(10_000)] + ["\0a\0", "", "word " * 5000, "x" * 50_000]
    own = [np.array(e.ids, "<u4").tobytes() for e in words.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert words.encode(texts) == own
    assert words.encode([]) == [] and words.encode(["", ""]) == [b"", b""]
