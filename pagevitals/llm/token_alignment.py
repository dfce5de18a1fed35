"""Alignment of two tokenizers over the same texts, and how steadily their tokens meet."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagevitals.llm.store import stored
from pagevitals.llm.word_tokens import byte_characters

#: Characters of text tokenized at a time; a longer text is a part of its own.
PART_CHARS = 1 << 20
#: Tokens of both sides in one piece of the merge, and links expanded at a time.
PIECE_TOKENS, LINKS = 1 << 16, 1 << 22
#: How byte-level tokenizers split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A row stands for a document, or for a pair of ids linked in it and how often: the other columns are null.
FIELDS = "row long, doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string, pair long, times long"


def align(documents: DataFrame, byte_level: str | None = None, pieces: str | None = None, doc_id: str = "doc_id", text: str = "text", keep_groups: bool = False) -> DataFrame:
    """Align the tokens of two tokenizers in every document and count the pairs that meet.

    A is the byte-level tokenizer in the JSON file `byte_level`, applied to a space and
    the text; B the SentencePiece model `pieces`, which adds that space itself.  They
    default to byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR
    names.  Where tokens of both end at the same byte, the text is cut into groups; every
    A token of a group is linked with every B token of it.

    Returns one row per document: doc_id, n_a, n_b, n_groups, n_links; n_best, the links
    whose pair of ids is found in as many documents as any pair of its A id; count_sum,
    those numbers of documents summed over all links; and groups_sha256, the digest of the
    groups written as `a1,a2|b1;a3|b2,b3`.  `keep_groups` adds that text as `groups`.
    Texts that are null or empty, or that a tokenizer does not give back unchanged, have no
    tokens: zeros and an empty digest.  Repeated rows are documents of their own.

    Each task merges its documents' token ends as one stream, cut into pieces of equal
    work however long a document is; see `common_ends`.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    a_path, b_path = byte_level or os.path.join(folder, "byte_bpe_50k.json"), pieces or os.path.join(folder, "piece_bpe_32k.model")
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    fields = FIELDS.format(dict(rows.dtypes)["doc_id"])
    names = [field.split()[0] for field in fields.split(", ")]

    def schema(batch: pa.RecordBatch) -> pa.Schema:
        types = [pa.int64(), batch.schema.field("doc_id").type, *[pa.int64()] * 4, pa.string(), pa.string(), pa.int64(), pa.int64()]
        return pa.schema(list(zip(names, types, strict=True)))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.utf8_length(batch["text"]).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(batch):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + PART_CHARS, side="right")))
                part = batch.slice(start, stop - start)
                found, owner, pairs = _align_part(part["text"].to_pylist(), a_path, b_path, keep_groups)
                for columns in ({"row": part["row"], "doc_id": part["doc_id"], **found}, {"row": part["row"].take(owner), **pairs}):
                    size = len(columns["row"])
                    yield pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(size, f.type) for f in schema(batch)], schema=schema(batch))
                start = stop

    aligned = stored(rows.mapInArrow(tokenize, fields), "aligned-tokens")
    found = aligned.where("pair is not null").select("row", "pair", "times")
    counts = stored(found.groupBy("pair").agg(F.count("*").alias("documents")), "token-pairs").withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    ranked = stored(counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "token-pair-counts")
    sums = (
        found.join(ranked, "pair")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    )
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    kept = aligned.where("pair is null").select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", *["groups"] * keep_groups)
    return kept.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256", *["groups"] * keep_groups)


class Vocabulary(NamedTuple):
    """The bytes of every token, end to end, and its id in decimal digits, padded with zero bytes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    digits: np.ndarray

    @staticmethod
    def of(tokens: list[bytes]) -> Vocabulary:
        lengths = np.array([len(t) for t in tokens])
        digits = np.array([str(i).encode() for i in range(len(tokens))])
        return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths, digits.view(np.uint8).reshape(len(tokens), -1))

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a sequence of tokens."""
        return self.data[_spans(self.starts[ids], self.lengths[ids])]


@lru_cache(maxsize=1)
def _byte_level(path: str) -> tuple[tiktoken.Encoding, Vocabulary]:
    """The tokenizer of a byte-level BPE file, whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        stored_as = json.load(file)
    special = {token["content"] for token in stored_as["added_tokens"]}
    known = {token: i for token, i in stored_as["model"]["vocab"].items() if token not in special}
    byte = byte_characters()
    ranks = {bytes(byte[c] for c in token): i for token, i in known.items()}
    tokens = [b""] * (max(known.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), Vocabulary.of(tokens)


@lru_cache(maxsize=1)
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def token(i: int) -> bytes:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ").encode()

    return model, Vocabulary.of([token(i) for i in range(model.vocab_size())])


def _align_part(texts: list[str], a_path: str, b_path: str, keep_groups: bool) -> tuple[dict[str, pa.Array], pa.Array, dict[str, pa.Array]]:
    """The results of some documents, and their linked pairs with the position of each one's document."""
    (a_model, a_words), (b_model, b_words) = _byte_level(a_path), _pieces(b_path)
    a_lists = [a_model.encode_ordinary(" " + t) if t else [] for t in texts]
    b_lists = b_model.encode(texts, num_threads=1)
    a_lists, b_lists = _unchanged(a_lists, a_words, texts), _unchanged(b_lists, b_words, texts)
    both = [bool(len(a) and len(b)) for a, b in zip(a_lists, b_lists, strict=True)]
    none = np.empty(0, np.int64)
    a_lists, b_lists = ([ids if ok else none for ids, ok in zip(lists, both, strict=True)] for lists in (a_lists, b_lists))
    a, b = np.concatenate(a_lists), np.concatenate(b_lists)
    n_a, n_b = np.array([len(x) for x in a_lists]), np.array([len(x) for x in b_lists])

    # Both sides of a document hold the same bytes, so its end is a common end of the joined stream too.
    a_cut, b_cut = common_ends(np.cumsum(a_words.lengths[a]), np.cumsum(b_words.lengths[b]))
    a_size, b_size = np.diff(a_cut, prepend=0), np.diff(b_cut, prepend=0)
    document = np.searchsorted(np.cumsum(n_a), a_cut)
    n_groups = np.bincount(document, minlength=len(texts))
    n_links = np.bincount(document, a_size * b_size, len(texts)).astype(np.int64)
    key, times = _linked_pairs(a, b, a_cut, b_cut, document, len(b_words.lengths), len(a_words.lengths) * len(b_words.lengths))
    owner, pair = np.divmod(key, len(a_words.lengths) * len(b_words.lengths))
    pair = (pair // len(b_words.lengths) << 32) + pair % len(b_words.lengths)

    written = _written(a, b, a_cut, b_cut, np.cumsum(n_a + n_b), a_words, b_words)
    results = {
        "n_a": pa.array(n_a),
        "n_b": pa.array(n_b),
        "n_groups": pa.array(n_groups),
        "n_links": pa.array(n_links),
        "groups": pa.array([w.decode() if keep_groups else None for w in written], pa.string()),
        "groups_sha256": pa.array([hashlib.sha256(w).hexdigest() if w else "" for w in written], pa.string()),
    }
    return results, pa.array(owner), {"pair": pa.array(pair), "times": pa.array(times)}


def _unchanged(lists: list[list[int]], words: Vocabulary, texts: list[str]) -> list[np.ndarray]:
    """The ids of each text, or none where they do not spell a space and the text."""
    lists = [np.array(ids, np.int64) for ids in lists]
    spelled = words.joined(np.concatenate(lists)).tobytes()
    lengths = [int(words.lengths[ids].sum()) for ids in lists]
    wanted = [(" " + t).encode() if t else b"" for t in texts]
    out, at = [], 0
    for ids, length, want in zip(lists, lengths, wanted, strict=True):
        out.append(ids if spelled[at : at + length] == want else np.empty(0, np.int64))
        at += length
    return out


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """How many of `a` and of `b`, both rising, lie up to each value that is in both.

    Merging both is a path through a grid of `a` against `b`.  Binary searches find where
    it crosses every `piece`-th diagonal; between two crossings lie `piece` steps, whatever
    the values.  The pieces do not depend on each other.  Each gives the common values in
    it, and a group that spans several pieces is the stretch between two of these.
    """
    steps = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (low < high).any():
        open_, middle = low < high, (low + high) // 2
        # Too few of `a` are taken while its next value comes before the last one taken of `b`.
        few = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(steps - middle - 1, 0, len(b) - 1)])
        low, high = np.where(few, middle + 1, low), np.where(open_ & ~few, middle, high)
    i, j = low, steps - low
    # Where a crossing parts two equal values, both go to the piece before it.
    if len(a) and len(b):
        j = j + ((i > 0) & (j < len(b)) & (a[np.maximum(i, 1) - 1] == b[np.minimum(j, len(b) - 1)]))
    cuts = [_common_in_piece(a[i0:i1], b[j0:j1], i0, j0) for i0, i1, j0, j1 in zip(i, i[1:], j, j[1:], strict=False)]
    none = np.empty(0, np.int64)
    return np.concatenate([none, *(c[0] for c in cuts)]), np.concatenate([none, *(c[1] for c in cuts)])


def _common_in_piece(a: np.ndarray, b: np.ndarray, i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(b, a)
    hit = np.flatnonzero(np.append(b, -1)[at] == a)
    return i + hit + 1, j + at[hit] + 1


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many ranges, one after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _linked_pairs(a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray, document: np.ndarray, width: int, area: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct links of each document as document * area + a * width + b, sorted, and how often each occurs."""
    a_start, b_start = np.append(0, a_cut)[:-1], np.append(0, b_cut)[:-1]
    a_size, b_size = a_cut - a_start, b_cut - b_start
    links = a_size * b_size
    keys, times = [np.empty(0, np.int64)], [np.empty(0, np.int64)]

    def add(key: np.ndarray, n: np.ndarray | None = None) -> None:
        found, at, count = np.unique(key, return_inverse=True, return_counts=True)
        keys.append(found)
        times.append(count if n is None else np.bincount(at, n, len(found)).astype(np.int64))

    small = np.flatnonzero(links <= LINKS)
    for part in np.split(small, np.flatnonzero(np.diff(np.cumsum(links[small]) // LINKS)) + 1):
        # Each A token stands as often as its group has B tokens, beside each of them.
        mine = _spans(a_start[part], a_size[part])
        group = np.repeat(part, a_size[part])
        left = document[group] * area + a[mine] * width
        add(np.repeat(left, b_size[group]) + b[_spans(b_start[group], b_size[group])])
    # A text where ends hardly ever meet: its ids are counted first, so that repeats cost nothing.
    for g in np.flatnonzero(links > LINKS):
        (a_ids, a_times), (b_ids, b_times) = (np.unique(x, return_counts=True) for x in (a[a_start[g] : a_cut[g]], b[b_start[g] : b_cut[g]]))
        add((document[g] * area + a_ids[:, None] * width + b_ids).ravel(), np.outer(a_times, b_times).ravel())
    if len(keys) > 2:
        add(np.concatenate(keys), np.concatenate(times))
    return keys[-1], times[-1]


def _written(a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray, ends: np.ndarray, a_words: Vocabulary, b_words: Vocabulary) -> list[bytes]:
    """The groups of each document as text; `ends` counts the tokens up to each document's end."""
    width = max(a_words.digits.shape[1], b_words.digits.shape[1])
    rows = np.zeros((len(a) + len(b), width + 1), np.uint8)
    a_size, b_size = np.diff(a_cut, prepend=0), np.diff(b_cut, prepend=0)
    # A group's A tokens follow all B tokens of the groups before it; its B tokens follow its A tokens.
    for ids, words, at in ((a, a_words, np.arange(len(a)) + np.repeat(b_cut - b_size, a_size)), (b, b_words, np.arange(len(b)) + np.repeat(a_cut, b_size))):
        rows[at, : words.digits.shape[1]] = words.digits[ids]
    rows[:, -1] = ord(",")
    rows[a_cut + b_cut - b_size - 1, -1] = ord("|")
    rows[a_cut + b_cut - 1, -1] = ord(";")
    used = rows != 0
    text = rows[used].tobytes()
    stops = np.append(0, np.cumsum(used.sum(axis=1)))[ends]
    return [text[start : max(start, stop - 1)] for start, stop in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]
