"""Packing tokenized documents into sequences of fixed length."""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagevitals.llm.store import stored
from pagevitals.llm.word_tokens import word_tokenizer

#: Texts tokenized together.
PART_TEXTS = 1000
#: Pieces packed together, and the groups of large pieces there.
BUCKET_PIECES, GROUPS = 1 << 16, 128
#: Share of the sequences that a new combination must promise to save.
GAIN = 1e-4


def pack(documents: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place all documents in as few sequences of at most `capacity` tokens as it can.

    A document is its text's ids (a null text is empty) and then `end_id`.  Only
    longer ones are cut, every `capacity` tokens.  Returns one row per piece:
    doc_id, piece (from 0), start (ids of the document before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id and offset,
    its place there; offsets leave no gaps.  Repeated rows are packed as often as
    they occur.

    `tokenizer` is the path of a tokenizer file whose words end at white space; it
    defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.

    Pieces are dealt at random into buckets of bounded size, each packed in one
    task, so a sequence holds pieces of one bucket.  See `pack_lengths`.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for start in range(0, len(batch), PART_TEXTS):
                part = batch.slice(start, PART_TEXTS)
                for key, ids in zip(part["doc_id"].to_pylist(), word_tokenizer(path).encode(part["text"].to_pylist()), strict=True):
                    ids += end
                    rows += [(key, n, n * capacity, len(p) // 4, zlib.crc32(p)) for n, p in enumerate(ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity))]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    fields = f"doc_id {dict(rows.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long"
    pieces = stored(rows.mapInArrow(cut, fields), "pieces")
    buckets = max(1, math.ceil(pieces.count() / BUCKET_PIECES))

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = pack_lengths(table["length"].to_numpy(), capacity)
        bucket = table["bucket"][0].as_py()
        return table.drop_columns("bucket").append_column("sequence_id", pa.array(sequence + (bucket << 32))).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(buckets)))
    return dealt.groupBy("bucket").applyInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length, with few sequences.

    Large lengths are grouped by rank into equally many each and rounded up to the
    largest of their group.  For these few sizes a linear program finds the
    combinations that fill sequences best, and how often to use each.  The real
    pieces take the places of their group.  What is left over, and all small
    pieces, then go where they fit best, the longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.full(len(lengths), -1, np.int64), np.zeros(len(lengths), np.int64)
    large = order[(lengths[order] < capacity) & (lengths[order] > capacity // 8)]
    # Groups that round to the same length are one.
    starts = np.unique(np.arange(0, len(large), max(1, -(-len(large) // GROUPS))))
    starts = starts[np.append(True, np.diff(lengths[large[starts]]) != 0)] if len(large) else starts
    groups = np.split(large, starts[1:]) if len(large) else []
    free: list[int] = []

    def put(piece: int, at: int) -> None:
        sequence[piece], offset[piece] = at, capacity - free[at]
        free[at] -= lengths[piece]

    if groups:
        members = [g.tolist() for g in groups]
        for combination, times in _combinations(np.array([lengths[g[0]] for g in groups]), np.array([len(g) for g in groups]), capacity):
            for _ in range(times):
                free.append(capacity)
                for group in np.flatnonzero(combination):
                    for _ in range(combination[group]):
                        put(members[group].pop(), len(free) - 1)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    for at, space in enumerate(free):
        by_space[space].append(at)
    some = np.array([bool(s) for s in by_space])
    for piece in order[sequence[order] < 0].tolist():
        need = int(lengths[piece])
        space = need + int(np.argmax(some[need:]))
        if some[space]:
            at = by_space[space].pop()
            some[space] = bool(by_space[space])
        else:
            at = len(free)
            free.append(capacity)
        put(piece, at)
        by_space[free[at]].append(at)
        some[free[at]] = True
    return sequence, offset


def _combinations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Combinations of sizes that fit a sequence, with whole numbers of uses that exceed no count.

    Column generation: prices of the sizes under the combinations so far show
    which new one pays most, until none pays.
    """
    basis = np.diag(np.minimum(capacity // sizes, counts)).astype(float)
    uses = np.linalg.solve(basis, counts)
    for _ in range(20 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column, worth = _best_combination(sizes, prices, capacity)
        if worth <= 1 + GAIN:
            break
        change = np.linalg.solve(basis, column)
        able = change > 1e-9
        leaving = np.flatnonzero(able)[np.argmin(uses[able] / change[able])]
        basis[:, leaving] = column
        uses = np.maximum(np.linalg.solve(basis, counts), 0)
    whole = np.floor(uses + 1e-9).astype(int)
    return [(basis[:, i].astype(int), int(whole[i])) for i in np.flatnonzero(whole)]


def _best_combination(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The sizes, repeats allowed, of the highest total price that fit together."""
    best = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist(), strict=True):
        # Each pass allows one more piece of this size.
        for _ in range(capacity // size if price > 0 else 0):
            offer = best[:-size] + price
            if not (offer > best[size:]).any():
                break
            np.maximum(best[size:], offer, out=best[size:])
    column, space = np.zeros(len(sizes)), capacity
    while best[space] > 0:
        fits = np.flatnonzero(sizes <= space)
        choice = fits[np.argmax(best[space - sizes[fits]] + prices[fits])]
        column[choice] += 1
        space -= sizes[choice]
    return column, float(prices @ column)
