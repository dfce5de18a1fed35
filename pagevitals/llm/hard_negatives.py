"""Hard negatives for contrastive training, found with an inverted multi-index."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagevitals.llm.store import stored
from pagevitals.llm.vectors import is_usable, matrix

#: Rows scored at a time while cells are visited, and rounds of fitting a codebook.
BATCH, ROUNDS = 1024, 6


def mine(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256.0,
    vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", block_rows: int = 1 << 14, block_anchors: int = 1 << 10,
) -> DataFrame:
    """Rows of other labels that are nearly as close to an anchor as its own label's best.

    Each component x becomes floor(scale * x), and a row's score is its inner product with
    the anchor.  Higher scores come first, ties by smaller id.  An anchor's positives are
    its first `n_positives` other rows of its label.  For each of them, the first
    `n_negatives` rows of another label are returned whose score is from `low` to `high`
    per cent of the positive's: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.  Where fewer fit, all are returned.

    `is_anchor` is a condition on the columns of `vectors`.  Rows without an id or a label,
    and vectors that are null, empty or hold null or non-finite components, take no part;
    vectors of different lengths never meet.  An id given several times counts once, with
    its smallest label and vector.

    Rows and anchors are dealt into blocks, and every pair of blocks is one task with an
    index of its own; see `Cells`.  Results are exact.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    usable = rows.where(is_usable(F.col("v")) & F.col("id").isNotNull() & F.col("label").isNotNull())
    distinct = stored(usable.groupBy("id").agg(F.min(F.struct("label", "v", "is_anchor")).alias("row")).select("id", "row.*"), "labelled-vectors")
    anchors = distinct.where("is_anchor")

    positives = _search(distinct, anchors.withColumn("goals", F.lit(None).cast("array<struct<id:long,score:long>>")), n_positives, None, scale, block_rows, block_anchors)
    goals = positives.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct(F.col("found").alias("id"), "score"))).alias("goals"))
    asked = stored(anchors.join(goals, F.col("id") == F.col("anchor")).select(*anchors.columns, "goals"), "anchors")
    negatives = _search(distinct, asked, n_negatives, (low, high), scale, block_rows, block_anchors)
    return negatives.select(
        F.col("anchor").alias("anchor_id"), F.col("goal").alias("positive_id"), "rank", F.col("found").alias("negative_id"), F.col("goal_score").alias("positive_score"), F.col("score").alias("negative_score")
    )


def _search(rows: DataFrame, anchors: DataFrame, k: int, shares: tuple[int, int] | None, scale: float, block_rows: int, block_anchors: int) -> DataFrame:
    """The first k rows for every goal of every anchor: of its label, or with `shares` of other ones."""
    n_row_blocks, n_anchor_blocks = max(1, math.ceil(rows.count() / block_rows)), max(1, math.ceil(anchors.count() / block_anchors))
    # Rows of one label are blocks of their own where only these are wanted.
    group = F.col("label") if shares is None else F.lit(None).cast(rows.schema["label"].dataType)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int, goals: Column) -> DataFrame:
        mine_ = F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        return df.select("id", "label", "v", goals.alias("goals"), F.lit(own == "asked").alias("is_query"), group.alias("part"), F.size("v").alias("dims"), mine_, every).select(
            "id", "label", "v", "goals", "is_query", "part", "dims", "rows", "asked"
        )

    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    both = dealt(rows, "rows", n_row_blocks, "asked", n_anchor_blocks, none).union(dealt(anchors, "asked", n_anchor_blocks, "rows", n_row_blocks, F.col("goals")))

    def search(table: pa.Table) -> pa.Table:
        found = list(_search_block(table, k, shares, scale))
        return pa.table({name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(("anchor", "goal", "goal_score", "found", "score"))})

    best = both.groupBy("part", "dims", "rows", "asked").applyInArrow(search, "anchor long, goal long, goal_score long, found long, score long")
    order = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "found")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(table: pa.Table, k: int, shares: tuple[int, int] | None, scale: float) -> Iterator[tuple]:
    """(anchor, goal, its score, row found, its score) for the anchors and rows of one block pair."""
    is_query, ids = table["is_query"].to_numpy(), table["id"].to_numpy()
    labels = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    whole = np.floor(scale * matrix(table["v"]))
    if is_query.all():
        return
    # Doubles hold every sum of whole numbers below 2**53 exactly; larger components are summed as integers.
    exact = whole if np.abs(whole).max() ** 2 * whole.shape[1] < 2**53 else whole.astype(np.int64)
    cells = Cells.of(whole[~is_query])
    rows, row_ids, row_labels = exact[~is_query][cells.order], ids[~is_query][cells.order], labels[~is_query][cells.order]
    for at in np.flatnonzero(is_query):
        goals = [Goal(None, None, -math.inf, math.inf)]
        if shares:
            goals = [Goal(g["id"], g["score"], shares[0] * g["score"] / 100, shares[1] * g["score"] / 100) for g in table["goals"][int(at)].as_py()]
        able = (row_labels == labels[at]) & (row_ids != ids[at]) if shares is None else row_labels != labels[at]
        best = [(np.empty(0, np.int64), np.empty(0, exact.dtype)) for _ in goals]
        for reachable, met in cells.visit(whole[at]):
            # A goal is settled once no row further on can beat its last one or reach its window.
            if all(reachable < (scores[-1] if len(scores) == k else goal.low) for goal, (_, scores) in zip(goals, best, strict=True)):
                break
            met = met[able[met]]
            scores = rows[met] @ exact[at]
            for i, goal in enumerate(goals):
                fits = goal.fits(scores, shares)
                best[i] = _first(np.append(best[i][0], row_ids[met[fits]]), np.append(best[i][1], scores[fits]), k)
        for goal, found in zip(goals, best, strict=True):
            yield from ((int(ids[at]), goal.id, goal.score, int(i), int(s)) for i, s in zip(*found, strict=True))


class Goal(NamedTuple):
    """What is sought for an anchor: any scores, or those from `low` to `high` beside one positive."""

    id: int | None
    score: int | None
    low: float
    high: float

    def fits(self, scores: np.ndarray, shares: tuple[int, int] | None) -> np.ndarray:
        if shares is None:
            return np.ones(len(scores), bool)
        return (shares[0] * self.score <= 100 * scores) & (100 * scores <= shares[1] * self.score)


class Cells(NamedTuple):
    """An inverted multi-index: the halves of the vectors have a codebook each, and a pair of codes is a cell.

    `order` lists the rows cell by cell, and `starts` where each cell begins.
    """

    order: np.ndarray
    starts: np.ndarray
    halves: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def of(rows: np.ndarray) -> Cells:
        codes, halves = [], []
        for half in np.array_split(rows, 2, axis=1):
            code, centres, radii = _codebook(half, max(1, round(math.sqrt(len(rows)) / 8)))
            codes.append(code)
            halves.append((centres, radii))
        cell = codes[0] * len(halves[1][0]) + codes[1]
        starts = np.searchsorted(np.sort(cell), np.arange(len(halves[0][0]) * len(halves[1][0]) + 1))
        return Cells(np.argsort(cell, kind="stable"), starts, halves)

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Positions of rows in `order`, most promising cells first, each time with the most that these can score.

        The two codebooks are each sorted by what a row near a centre can score at most with
        its half of the query.  A heap holds the best pairs that are next in line.
        """
        parts = np.array_split(query, 2)
        most = [centres @ part + radii * np.linalg.norm(part) for part, (centres, radii) in zip(parts, self.halves, strict=True)]
        slack = 1e-9 * sum(np.abs(m).max() for m in most) + 1e-6
        lines = [np.argsort(-m, kind="stable") for m in most]
        first, second = (m[line].tolist() for m, line in zip(most, lines, strict=True))
        heap, seen, met, size, top = [(-first[0] - second[0], 0, 0)], {(0, 0)}, [], 0, None
        while heap:
            bound, i, j = heapq.heappop(heap)
            top = -bound + slack if top is None else top
            cell = int(lines[0][i]) * len(second) + int(lines[1][j])
            if self.starts[cell + 1] > self.starts[cell]:
                met.append(np.arange(self.starts[cell], self.starts[cell + 1]))
                size += len(met[-1])
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(first) and b < len(second) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (-first[a] - second[b], a, b))
            if met and (size >= BATCH or not heap):
                yield top, np.concatenate(met)
                met, size, top = [], 0, None


def _codebook(half: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's code, the centres, and how far the rows of each centre lie from it at most."""
    centres = half[np.linspace(0, len(half) - 1, size).astype(int)]
    for last in [False] * ROUNDS + [True]:
        code = np.argmin((centres**2).sum(axis=1) - 2 * half @ centres.T, axis=1)
        if last:
            break
        sums, counts = np.zeros_like(centres), np.bincount(code, minlength=size)
        np.add.at(sums, code, half)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    radii = np.zeros(size)
    np.maximum.at(radii, code, np.linalg.norm(half - centres[code], axis=1))
    return code, centres, radii


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
