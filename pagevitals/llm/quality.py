"""A quality classifier that reads the bytes of whole documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagevitals.llm.text import text_bytes

#: Bytes a filter sees, filters, hidden units, and half the length of a chunk.
WIDTH, FILTERS, HIDDEN, STRIDE = 4, 8, 24, 128


class Network(NamedTuple):
    """Weights: a table of byte responses per filter position, two layers, and the output's bias."""

    table: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text", max_rows: int = 2400, max_chars: int = 20_000, epochs: int = 14, seed: int = 5) -> Network:
    """Fit the network to labelled documents.

    `labels` has `doc_id` and a 0/1 column `label`; rows with a null in either and
    ids labelled both ways are left out.  Training uses at most `max_rows`
    documents, chosen by hash and half of each label where there are enough, none
    longer than `max_chars`; the labels' true shares are then restored in the
    output.  Without documents of both labels every score is the share of label 1
    (one half without any label).
    """
    clean = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).where("_id is not null and _label in (0, 1)")
    clean = clean.groupBy("_id").agg(F.min("_label").alias("_label"), F.max("_label").alias("_other")).where("_label = _other").drop("_other")
    counts = {r["_label"]: r["n"] for r in clean.groupBy("_label").agg(F.count("*").alias("n")).collect()}
    chosen = None
    for value in (0, 1):
        part = clean.where(F.col("_label") == value).orderBy(F.xxhash64(F.lit(seed), "_id"), "_id").limit(max_rows // 2)
        chosen = part if chosen is None else chosen.union(part)
    # At most max_rows ids, so their size is bounded.
    texts = documents.where(F.length(text) <= max_chars).select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    rows = sorted(texts.dropDuplicates(["_id"]).collect(), key=lambda r: str(r["_id"]))
    truth = np.array([r["_label"] for r in rows], float)
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    network = _start(np.random.default_rng(seed), np.log(share / (1 - share)))
    if len(set(truth)) < 2:
        return network._replace(out=np.zeros_like(network.out))
    network = _fit(network._replace(out_bias=np.zeros(1)), [np.frombuffer(r["_text"].encode(), np.uint8) for r in rows], truth, epochs, seed)
    sampled = truth.mean()
    return network._replace(out_bias=network.out_bias + np.log(share / (1 - share)) - np.log(sampled / (1 - sampled)))


def score(documents: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """Add `score`, the probability of label 1, judged from the text alone.

    Learned filters respond to every four bytes.  Their mean responses over
    overlapping chunks of 256 bytes, which cover the whole text, feed hidden units;
    the strongest response of each unit in any chunk makes the score.  Null and
    empty texts are one blank chunk.  A column named score is replaced.
    """
    rows = documents.drop("score")
    schema = rows.select("*", F.lit(0.0).alias("score")).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [_judge(network, *_layout(data, ends)) for data, ends in text_bytes(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])

    return rows.mapInArrow(judge, schema)


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by id, kept out of training to test with."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _start(random: np.random.Generator, bias: float) -> Network:
    normal = lambda *shape, scale: random.normal(size=shape) * scale
    return Network(normal(WIDTH, 256, FILTERS, scale=0.5), np.zeros(FILTERS), normal(FILTERS, HIDDEN, scale=0.7), np.zeros(HIDDEN), normal(HIDDEN, scale=0.3), np.array([bias]))


def _layout(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts padded with zero bytes to whole strides: bytes, which of them are text, and strides per text."""
    lengths = np.diff(ends, prepend=0)
    strides = (lengths + WIDTH - 1) // STRIDE + 1
    first = (np.cumsum(strides) - strides) * STRIDE
    at = np.arange(len(data)) + np.repeat(first - (ends - lengths), lengths)
    padded, real = np.zeros(strides.sum() * STRIDE + WIDTH, np.uint8), np.zeros(strides.sum() * STRIDE, bool)
    padded[at], real[at] = data, True
    return padded, real, strides


def _judge(network: Network, padded: np.ndarray, real: np.ndarray, strides: np.ndarray) -> np.ndarray:
    """Scores of the texts laid out in `padded`."""
    table = network.table.astype(np.float32)
    # Responses to two neighbouring bytes: a filter then takes two look-ups and not four.
    pairs = [(table[i][None, :, :] + table[i + 1][:, None, :]).reshape(-1, FILTERS) for i in range(0, WIDTH, 2)]
    pairs[0] += network.bias.astype(np.float32)
    two = padded[:-1].astype(np.uint16) | (padded[1:].astype(np.uint16) << 8)
    sums = np.empty((len(real) // STRIDE, FILTERS), np.float32)
    for start in range(0, len(real), STRIDE << 6):
        end = min(len(real), start + (STRIDE << 6))
        found = pairs[0].take(two[start:end], axis=0)
        found += pairs[1].take(two[start + 2 : end + 2], axis=0)
        np.maximum(found, 0, out=found)
        found *= real[start:end, None]
        sums[start // STRIDE : end // STRIDE] = found.reshape(-1, STRIDE, FILTERS).sum(axis=1)
    means, _, per_text = _chunk_means(sums, real, strides)
    units = np.maximum(means @ network.hidden + network.hidden_bias, 0)
    strongest = np.maximum.reduceat(units, np.cumsum(per_text) - per_text)
    return _sigmoid(strongest @ network.out + network.out_bias)


def _chunk_means(sums: np.ndarray, real: np.ndarray, strides: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Mean responses of chunks of two strides (one, for a text that has one), their weights, and chunks per text."""
    last = np.cumsum(strides) - 1
    begins = np.ones(len(sums), bool)
    begins[last[strides > 1]] = False
    begins = np.flatnonzero(begins)
    paired = ~np.isin(begins, last)
    n = real.reshape(-1, STRIDE).sum(axis=1)
    follows = np.minimum(begins + 1, len(sums) - 1)
    scale = 4 / (n[begins] + paired * n[follows] + 16)
    means = (sums[begins] + paired[:, None] * sums[follows]) * scale[:, None]
    return means, (begins, np.where(paired, scale, 0), scale), np.maximum(strides - 1, 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _fit(network: Network, texts: list[np.ndarray], truth: np.ndarray, epochs: int, seed: int, batch: int = 40, rate: float = 0.02) -> Network:
    """Minimise the log loss with Adam over small batches."""
    random = np.random.default_rng(seed)
    mean, square = ([np.zeros_like(w) for w in network] for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for start in range(0, len(texts), batch):
            part = order[start : start + batch]
            lengths = [len(texts[i]) for i in part]
            slopes = _slopes(network, *_layout(np.concatenate([texts[i] for i in part]), np.cumsum(lengths)), truth[part])
            step += 1
            pace = rate * (1 - epoch / epochs)
            updated = []
            for i, (weights, slope) in enumerate(zip(network, slopes, strict=True)):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.99 * square[i] + 0.01 * slope**2
                updated.append(weights - pace * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8))
            network = Network(*updated)
    return network


def _slopes(network: Network, padded: np.ndarray, real: np.ndarray, strides: np.ndarray, truth: np.ndarray) -> Network:
    """Derivatives of the mean log loss by every weight."""
    n = len(real)
    responses = network.bias + sum(network.table[i].take(padded[i : i + n], axis=0) for i in range(WIDTH))
    active = (responses > 0) & real[:, None]
    sums = (responses * active).reshape(-1, STRIDE, FILTERS).sum(axis=1)
    means, (begins, second, first), per_text = _chunk_means(sums, real, strides)
    units = np.maximum(means @ network.hidden + network.hidden_bias, 0)
    starts = np.cumsum(per_text) - per_text
    strongest = np.maximum.reduceat(units, starts)
    error = (_sigmoid(strongest @ network.out + network.out_bias) - truth) / len(truth)
    # Each unit learns from the chunk that set its maximum.
    by_text = np.repeat(np.arange(len(truth)), per_text)
    winners = (units == strongest[by_text]) & (units > 0)
    unit_slope = winners * (error[:, None] * network.out)[by_text]
    mean_slope = unit_slope @ network.hidden.T
    sum_slope = np.zeros_like(sums)
    np.add.at(sum_slope, begins, mean_slope * first[:, None])
    np.add.at(sum_slope, np.minimum(begins + 1, len(sums) - 1), mean_slope * second[:, None])
    slope = np.repeat(sum_slope, STRIDE, axis=0) * active
    table = np.stack([np.stack([np.bincount(padded[i : i + n], slope[:, f], 256) for f in range(FILTERS)], axis=1) for i in range(WIDTH)])
    return Network(table, slope.sum(axis=0), means.T @ unit_slope, unit_slope.sum(axis=0), strongest.T @ error, error.sum(keepdims=True))
