"""Near-duplicate embeddings by cosine, compared in tiles along principal axes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagevitals.llm.components import connected_components
from pagevitals.llm.graph import smallest_linked
from pagevitals.llm.store import stored
from pagevitals.llm.vectors import is_usable, matrix

#: Shares of the dimensions after which the bound is tested.
STEPS = (0.125, 0.25, 0.5)
#: Rounding allowance of the bound; pairs within it are decided by their cosine.
SLACK = 1e-9


def link_embeddings(vectors: DataFrame, threshold: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", tile_rows: int = 2048) -> DataFrame:
    """Link vectors of one label whose cosine is at least `threshold`.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest id reachable by links, its own included)
    and kept (whether it is that smallest one).  Vectors that are null, empty,
    zero or hold null or non-finite components, and rows without a label or an
    id, link with nothing.  Repeated rows are vectors of their own: they link
    with each other, and all rows of one id share a component.

    Equal vectors are compared once and counted by their number.  The distinct
    ones of a label are dealt into tiles, and every pair of tiles is one task,
    so a label of any size is split.  A task rotates its vectors to their
    principal axes and adds up products from the strongest axis on; a pair is
    dropped as soon as the norms of what is left cannot lift it to the
    threshold.  Pairs that stay are decided by their cosine in double precision.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("v"))
    usable = is_usable(F.col("v")) & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.withColumn("key", F.when(usable, F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.transform("v", lambda x: (x + 0.0).cast("string"))), 256)))
    distinct = stored(
        rows.where("key is not null").groupBy("key").agg(F.first("label").alias("label"), F.first("v").alias("v"), F.min("vec_id").alias("id"), F.count("*").alias("n")),
        "vectors",
    )
    sizes = distinct.groupBy("label", F.size("v").alias("dims")).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    dealt = distinct.withColumn("dims", F.size("v")).join(sizes, ["label", "dims"]).withColumn("tile", F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int"))
    # Tile t meets each other tile once: as the left one with those after it, as the right one with those before.
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "label", "dims", "id", "key", "n", "v", "tile", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b")
    )

    def compare(table: pa.Table) -> pa.Table:
        return _compare_tiles(table, threshold)

    found = stored(paired.groupBy("label", "dims", "a", "b").applyInArrow(compare, "key string, id long, linked long, least long"), "vector-links")
    groups = connected_components(found.select("id", "least").union(_shared_ids(rows)))
    counted = found.groupBy("key").agg(F.sum("linked").alias("linked"))
    return (
        rows.join(distinct.select("key", "n", F.col("id").alias("node")), "key", "left")
        .join(counted, "key", "left")
        .join(groups, "node", "left")
        .select("vec_id", (F.coalesce("linked", F.lit(0)) + F.coalesce(F.col("n") - 1, F.lit(0))).alias("n_links"), F.coalesce("component", "node", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )


def _shared_ids(rows: DataFrame) -> DataFrame:
    """Links from every id to the smallest id with the same vector."""
    least = rows.where("key is not null").groupBy("key", "vec_id").agg(F.lit(1)).select("key", "vec_id")
    return least.join(least.groupBy("key").agg(F.min("vec_id").alias("least")), "key").where("vec_id != least").select("vec_id", "least")


def _compare_tiles(table: pa.Table, threshold: float) -> pa.Table:
    """For every vector of two tiles: vectors linked in the other one, and the smallest id of its links' group."""
    vectors = matrix(table["v"])
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, copies, tile = (table[c].to_numpy() for c in ("id", "n", "tile"))
    left, right = (np.flatnonzero(tile == table[c][0].as_py()) for c in ("a", "b"))
    axes = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
    turned = unit @ axes
    pairs = [_similar(turned, unit, left[i : i + 512], right, threshold) for i in range(0, len(left), 512)]
    i, j = (np.concatenate([p[side] for p in pairs]) for side in (0, 1))
    if table["a"][0].as_py() == table["b"][0].as_py():
        i, j = i[i < j], j[i < j]
    linked = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    seen = linked > 0
    least = smallest_linked(ids, i, j)
    return pa.table({"key": table["key"].filter(pa.array(seen)), "id": pa.array(ids[seen]), "linked": pa.array(linked[seen].astype(np.int64)), "least": pa.array(least[seen])})


def _similar(turned: np.ndarray, unit: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows from `left` and `right` with a cosine of at least `threshold`."""
    cuts = sorted({max(1, int(share * turned.shape[1])) for share in STEPS})
    rest = [np.linalg.norm(turned[:, cut:], axis=1) for cut in cuts]
    products = turned[left, : cuts[0]] @ turned[right, : cuts[0]].T
    a, b = np.nonzero(products + np.outer(rest[0][left], rest[0][right]) >= threshold - SLACK)
    sums, i, j = products[a, b], left[a], right[b]
    for start, cut, norms in zip(cuts, cuts[1:], rest[1:], strict=False):
        sums = sums + _products(turned[:, start:cut], i, j)
        able = sums + norms[i] * norms[j] >= threshold - SLACK
        sums, i, j = sums[able], i[able], j[able]
    close = _products(unit, i, j) >= threshold
    return i[close], j[close]


def _products(rows: np.ndarray, i: np.ndarray, j: np.ndarray, block: int = 1 << 16) -> np.ndarray:
    """Inner products of the row pairs (i, j), a block at a time."""
    parts = [np.einsum("pd,pd->p", rows[i[s : s + block]], rows[j[s : s + block]]) for s in range(0, len(i), block)]
    return np.concatenate(parts) if parts else np.empty(0)
