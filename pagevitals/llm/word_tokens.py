"""Ids of a tokenizer whose words end at white space."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Text preparation that `WordTokenizer` can do itself: lower case, then these pieces.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
PIECES = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
#: Texts in Latin letters, with the punctuation that comes with them.
LATIN = re.compile("[\t\n\r -~À-ÿ‐-‧€«»°§©®·£¡¿]*")
SPACE, LETTER, DIGIT, OTHER = range(4)
#: Kinds of the characters that begin with each byte, and the endings that are pieces of their own after an apostrophe.
KINDS = np.full(256, OTHER, np.uint8)
KINDS[[0x09, 0x0A, 0x0D, 0x20]] = SPACE
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3]] = LETTER
KINDS[0x30:0x3A] = DIGIT
SHORT, LONG = b"stmd", (b"re", b"ve", b"ll")


def mark_pieces(texts: list[str]) -> str:
    """The pieces of Latin texts in lower case, each followed by a zero byte; a line feed is a piece after every text."""
    data = np.frombuffer("\n".join([*texts, ""]).lower().encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) + 1 for t in texts]) - 1
    kind = KINDS[data]
    inner = (data & 0xC0) == 0x80
    # Of the characters with this first byte, the signs for times and divided by are no letters.
    signs = np.flatnonzero((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
    kind[signs] = OTHER
    for _ in range(2):
        within = np.flatnonzero(inner)
        kind[within] = kind[within - 1]
    following = np.append(kind[1:], SPACE)
    last = (kind != SPACE) & ((kind != following) | (kind == DIGIT)) & ~np.append(inner[1:], False)
    # An apostrophe that begins a piece takes the ending that follows it.
    quotes = np.flatnonzero(data == 0x27)
    quotes = quotes[(quotes == 0) | (kind[np.maximum(quotes, 1) - 1] != OTHER)]
    one, two = data[np.minimum(quotes + 1, len(data) - 1)], data[np.minimum(quotes + 2, len(data) - 1)]
    short = quotes[np.isin(one, list(SHORT))]
    long = quotes[np.any([(one == a) & (two == b) for a, b in LONG], axis=0)]
    last[short], last[short + 1] = False, True
    last[long], last[long + 1], last[long + 2] = False, False, True
    kind[ends], last[ends] = OTHER, True
    kept = np.flatnonzero(kind != SPACE)
    marks = last[kept]
    out = np.zeros(len(kept) + int(marks.sum()), np.uint8)
    out[np.arange(len(kept)) + np.cumsum(marks) - marks] = data[kept]
    return out.tobytes().decode()


class WordTokenizer(NamedTuple):
    """A tokenizer, and a faster merger of the same vocabulary for texts in Latin letters.

    The merger takes a zero byte for the end of a piece, which the file writes as `</w>`.
    It is missing where the file prepares texts in another way.
    """

    tokenizer: Tokenizer
    special: tuple[str, ...]
    merger: tiktoken.Encoding | None
    line_feed: int

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        latin = [self.merger is not None and LATIN.fullmatch(t) is not None and not any(s in t for s in self.special) for t in texts]
        merged, others = iter(self._merge([t for t, ok in zip(texts, latin, strict=True) if ok])), iter(self._by_word([t for t, ok in zip(texts, latin, strict=True) if not ok]))
        return [next(merged if ok else others) for ok in latin]

    def _merge(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        found = np.array(self.merger.encode_ordinary(mark_pieces(texts)), "<u4")
        ends = np.flatnonzero(found == self.line_feed)
        data = found.tobytes()
        return [data[4 * start : 4 * end] for start, end in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist(), strict=True)]

    def _by_word(self, texts: list[str]) -> list[bytes]:
        """As the tokenizer itself gives them, with each distinct word encoded once."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        words = list(set().union(*split))
        ids = {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True)}
        return [b"".join(map(ids.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept by the worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = tuple(token["content"] for token in content["added_tokens"])
    splits = (content["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    known = (content["normalizer"] or {}).get("normalizers") == NORMALIZERS and splits[0].get("pattern") == {"Regex": PIECES} and content["model"].get("end_of_word_suffix") == "</w>"
    if not known:
        return WordTokenizer(Tokenizer.from_file(path), special, None, -1)
    byte = byte_characters()
    ranks = {}
    for token, i in content["model"]["vocab"].items():
        if token not in special:
            word = token.removesuffix("</w>")
            ranks[bytes(byte[c] for c in word) + b"\0" * (word != token)] = i
    return WordTokenizer(Tokenizer.from_file(path), special, tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={}), ranks[b"\n\0"])


def byte_characters() -> dict[str, int]:
    """How byte-level files write bytes: printable Latin-1 characters as they are, the others as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
