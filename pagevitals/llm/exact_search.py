"""Exact top-k inner-product search with the threshold algorithm."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagevitals.llm.vectors import is_usable, matrix


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", embedding: str = "embedding", scale: float = 1024.0, block_rows: int = 4096) -> DataFrame:
    """The k rows of `vectors` with the highest integer inner product for every query.

    Each component x becomes floor(scale * x).  Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller id, and a query with fewer than k
    other rows gets all of them.  Rows bearing the query's id are its own and no
    candidates.  A query id given with several vectors is answered for the
    smallest one; repeated candidates each count.  Vectors that are null, empty
    or hold null or non-finite components, and rows without an id, take no part;
    vectors of different lengths never meet.

    Candidates and queries are dealt into blocks, and every pair of blocks is
    one task.  It sorts the candidates along every dimension and reads these
    lists from the end that favours the query, scoring what it meets in full.
    Once the k-th score beats what the rows further down could reach, it stops.
    """
    usable = lambda df: df.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v")).where(is_usable(F.col("v")) & F.col("id").isNotNull())
    rows, asked = usable(vectors), usable(queries).groupBy("id").agg(F.min("v").alias("v"))
    n_row_blocks, n_query_blocks = (max(1, math.ceil(df.count() / block_rows)) for df in (rows, asked))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int, is_query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("id", "v"), F.lit(n_own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return df.select("id", "v", F.lit(is_query).alias("is_query"), F.size("v").alias("dims"), mine.alias(own), every.alias(other)).select("id", "v", "is_query", "dims", "rows", "asked")

    both = dealt(rows, "rows", n_row_blocks, "asked", n_query_blocks, False).union(dealt(asked, "asked", n_query_blocks, "rows", n_row_blocks, True))

    def search(table: pa.Table) -> pa.Table:
        return _search_block(table, k, scale)

    best = both.groupBy("dims", "rows", "asked").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_block(table: pa.Table, k: int, scale: float) -> pa.Table:
    is_query = table["is_query"].to_numpy()
    ids, whole = table["id"].to_numpy(), np.floor(scale * matrix(table["v"]))
    rows, row_ids = whole[~is_query], ids[~is_query]
    # Doubles hold every sum of whole numbers below 2**53 exactly; larger components are summed as integers.
    if whole.size and np.abs(whole).max() ** 2 * whole.shape[1] >= 2**53:
        whole, rows = whole.astype(np.int64), rows.astype(np.int64)
    lists = np.argsort(rows, axis=0, kind="stable") if len(rows) else rows
    found = [_threshold_search(q, own, rows, row_ids, lists, k) for q, own in zip(whole[is_query], ids[is_query], strict=True)] if len(rows) else []
    columns = [np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(3)]
    return pa.table({name: pa.array(c.astype(np.int64)) for name, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})


def _threshold_search(query: np.ndarray, own_id: int, rows: np.ndarray, ids: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n, dims = rows.shape
    falling, seen = query > 0, ids == own_id
    best_ids, best_scores = np.empty(0, np.int64), np.empty(0, rows.dtype)
    done, depth = 0, 16
    while done < n:
        depth = min(n, depth)
        met = np.where(falling, lists[::-1][done:depth], lists[done:depth])
        new = np.zeros(n, bool)
        new[met.ravel()] = True
        new &= ~seen
        seen |= new
        best_ids, best_scores = _keep_best(np.append(best_ids, ids[new]), np.append(best_scores, rows[new] @ query), k)
        reachable = query @ rows[met[-1], np.arange(dims)]
        if len(best_ids) == k and best_scores[-1] > reachable:
            break
        done, depth = depth, 4 * depth
    return np.full(len(best_ids), own_id), best_ids, best_scores


def _keep_best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        able = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[able], scores[able]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
