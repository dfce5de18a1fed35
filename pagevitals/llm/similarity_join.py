"""Similarity join of documents on the Jaccard index of their word n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagevitals.llm.components import connected_components
from pagevitals.llm.key_filter import key_bits, may_hold
from pagevitals.llm.store import stored
from pagevitals.llm.text import runs, split_words, text_bytes, word_range_hash

#: Counters of n-gram frequency are 2 to one of these powers: some for every document, so that frequent
#: n-grams stand out in any number of documents.  Then the bits of an n-gram that hold its frequency class.
COUNTER_BITS, CLASS_BITS = range(18, 25), 6
#: Documents of one cell compared in one task.
TILE_ROWS = 1000


def link_similar(documents: DataFrame, percent: int = 80, words: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard index of at least `percent` / 100.

    Returns one row per document: doc_id, n_shingles (size of its set) and
    component_id (the smallest id reachable over such links, its own included; null
    ids never count).  Words are split at ASCII white space, in the case-folded text
    (A-Z only).  A text with fewer than `words` words has one n-gram, the whole
    sequence; one without words, or a null one, has none and links with nothing.
    Repeated rows are documents of their own with the same set.

    N-grams are ordered from rare to frequent.  Two similar sets must share one of
    their first few n-grams, so only those are counted and joined.  Equal sets count
    as one.  Sets that share such an n-gram meet in a cell.  It is named after the
    smallest minimum hash among them, which similar sets mostly have in common, so
    that few cells serve all their n-grams; a large cell is dealt into tiles.  There, pairs pass filters on length,
    on the position of shared n-grams and on the spread of the rest.  What remains
    is counted exactly, once per pair, unless both are in one group already.  The
    filters need only the first n-grams and some counts, so whole sets are shuffled
    for documents that have a partner left and for no others.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    classes = _frequency_classes(rows, words)
    id_type = dict(rows.dtypes)["doc_id"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_shingle_sets(batch["text"], words, classes.value))
            first = [s[: _prefix(len(s), percent)] for s in sets]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_key, sets), pa.binary()), pa.array(map(_minimum_hash, sets), pa.int64()), _lists(first), pa.array([_spread(s).tobytes() for s in sets], pa.binary())], ["doc_id", "n_shingles", "key", "least", "first", "spread"])

    described = stored(rows.mapInArrow(describe, f"doc_id {id_type}, n_shingles long, key binary, least long, first array<long>, spread binary"), "shingles")
    pairs = stored(_compare(rows, described, classes, percent, words), "similar-sets")
    groups = connected_components(pairs)
    named = described.join(groups, F.col("key") == F.col("node"), "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "key")).alias("group"))
    least = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return named.join(least, "group", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"))


def keep_distinct(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group of similar ones: the one with the smallest id.

    Documents are told apart by id and text, so different texts may share an id.  Of
    rows that agree in both one stays, and so does one of the rows without an id that
    hold the same text.  Keeps the columns of `documents`.
    """
    own = F.coalesce(F.col(doc_id).cast("string"), F.concat(F.lit("-"), F.sha2(F.coalesce(text, F.lit("")), 256)))
    name = F.when(F.col(doc_id).isNotNull(), F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash")))
    # The rows travel as one column, so that none of theirs can clash with the ones added here.
    keyed = documents.select(F.struct("*").alias("document"), own.alias("own"), F.xxhash64(text).alias("hash"), name.alias("name"), F.col(text).alias("text"))
    linked = link_similar(keyed, doc_id="name", text="text", **options)
    surplus = linked.where("doc_id != component_id").select(F.col("doc_id.id").cast("string").alias("own"), F.col("doc_id.hash").alias("hash")).distinct()
    copy = F.row_number().over(Window.partitionBy("own", "hash").orderBy("hash"))
    return keyed.select("document", "own", "hash").join(surplus, ["own", "hash"], "left_anti").withColumn("copy", copy).where("copy = 1").select("document.*")


def _compare(rows: DataFrame, described: DataFrame, classes, percent: int, words: int) -> DataFrame:
    """Pairs of set keys that link all similar sets."""
    short = F.conv(F.hex(F.substring("key", 1, 7)), 16, 10).cast("long")
    grams = described.select(F.explode("first").alias("gram"), short.alias("set"), "least")
    shared = stored(grams.groupBy("gram").agg(F.min("least").alias("cell"), F.min("set").alias("one"), F.max("set").alias("other")).where("one != other").select("gram", "cell"), "shared-grams")
    gram_bits = key_bits(shared.select("gram"))

    def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["first"]
            values, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
            found = may_hold(gram_bits.value, values)
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(owner[found])), pa.array(values[found])], ["key", "gram"])

    cells = described.select("key", "first").mapInArrow(keep_shared, "key binary, gram long").join(shared, "gram").select("key", "cell").distinct()
    members = stored(cells, "set-cells")
    member_bits = key_bits(members.select(short.alias("key")).distinct())

    def keep_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(member_bits.value, _short_keys(batch["key"].to_pylist()))))
            firsts = [f.values.to_numpy() for f in batch["first"]]
            # Half of each n-gram's bits will do here: where two agree in them, more sets pass the filters, never fewer.
            shared = [f[may_hold(gram_bits.value, f)].astype(np.uint32).tobytes() for f in firsts]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["n_shingles"], pa.array([f[-1] for f in firsts], pa.int64()), pa.array(shared, pa.binary()), batch["spread"]], ["key", "n_shingles", "last", "shared", "spread"])

    outlines = described.where("n_shingles > 0").select("key", "n_shingles", "first", "spread").mapInArrow(keep_members, "key binary, n_shingles long, last long, shared binary, spread binary")
    outlines = outlines.groupBy("key").agg(*(F.first(c).alias(c) for c in ("n_shingles", "last", "shared", "spread")))

    def find_partners(table: pa.Table) -> pa.Table:
        return _partners(table, percent)

    places = members.groupBy("key").agg(F.collect_set("cell").alias("cells"))
    left = stored(_tiles(members).join(outlines, "key").join(places, "key").groupBy("cell", "a", "b").applyInArrow(find_partners, "key binary, cell long").distinct(), "sets-with-partners")
    left_bits = key_bits(left.select(short.alias("key")).distinct())

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in _shingle_sets(batch["text"], words, classes.value) if len(s)]
            keys = [_set_key(s) for s in sets]
            found = np.flatnonzero(may_hold(left_bits.value, _short_keys(keys)))
            yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in found], pa.binary()), pa.array([sets[i].tobytes() for i in found], pa.binary())], ["key", "grams"])

    sets = rows.select("text").mapInArrow(collect_sets, "key binary, grams binary").groupBy("key").agg(F.first("grams").alias("grams"))
    cells_of = left.groupBy("key").agg(F.collect_set("cell").alias("cells"))

    def verify(table: pa.Table) -> pa.Table:
        return _verify(table, percent)

    return _tiles(left).join(cells_of, "key").join(sets, "key").groupBy("cell", "a", "b").applyInArrow(verify, "left binary, right binary")


def _tiles(members: DataFrame) -> DataFrame:
    """Deal the sets of each cell into tiles, and every set to all pairs of tiles that hold its own."""
    sizes = members.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    placed = members.join(sizes, "cell").withColumn("tile", F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return paired.select("cell", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "tile", "key")


def _frequency_classes(rows: DataFrame, words: int):
    """The logarithm of how often n-grams occur, over all documents, by their first bits."""
    bits = min(max(int(5 * rows.count()).bit_length(), COUNTER_BITS[0]), COUNTER_BITS[-1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for data, ends in text_bytes(batch["text"]):
                _, hashes = runs(split_words(data, ends, lower=True), words)
                np.add.at(counts, (hashes >> np.uint64(64 - bits)).astype(np.int64), np.uint32(1))
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([zlib.compress(part.tobytes(), 1) for part in np.split(counts, 64)], pa.binary())], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zlib.decompress(c.as_py()), np.uint32).astype(np.int64) for c in table["counts"])
        return pa.table({"part": table["part"][:1], "classes": pa.array([np.log2(1 + total).astype(np.uint8).tobytes()], pa.binary())})

    parts = rows.select("text").mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, classes binary").collect()
    classes = np.frombuffer(b"".join(r["classes"] for r in sorted(parts)) or bytes(1 << bits), np.uint8)
    return rows.sparkSession.sparkContext.broadcast(classes)


def _shingle_sets(column: pa.Array, words: int, classes: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text as positive numbers, rare ones first."""
    for data, ends in text_bytes(column):
        found = split_words(data, ends, lower=True)
        start, hashes = runs(found, words)
        grams = _ordered(hashes, classes)
        cuts = np.searchsorted(start, np.append(0, found.ends))
        begins = np.append(0, found.ends[:-1])
        for i, (begin, end) in enumerate(zip(begins.tolist(), found.ends.tolist(), strict=True)):
            if 0 < end - begin < words:
                yield _ordered(word_range_hash(found, begin, end), classes)
            else:
                own = np.sort(grams[cuts[i] : cuts[i + 1]])
                yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def _ordered(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    high = classes[(hashes >> np.uint64(65 - len(classes).bit_length())).astype(np.int64)].astype(np.int64)
    return high << (63 - CLASS_BITS) | (hashes & np.uint64((1 << (63 - CLASS_BITS)) - 1)).astype(np.int64)


def _prefix(n: int, percent: int) -> int:
    """Two sets of `n` or more n-grams that are similar share one of this many first ones."""
    return n - -(-n * percent // 100) + 1 if n else 0


def _set_key(grams: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    x = grams.view(np.uint64)
    y = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return int((y ^ (y >> np.uint64(32))).sum(dtype=np.uint64)).to_bytes(8, "big") + int((z ^ (z >> np.uint64(30))).sum(dtype=np.uint64)).to_bytes(8, "big")


def _minimum_hash(grams: np.ndarray) -> int | None:
    """The smallest n-gram in an order that has nothing to do with frequency."""
    return int((grams * np.int64(0x2545F4914F6CDD1D) >> 1).min()) if len(grams) else None


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays) if arrays else [], pa.int64()))


class _Tile(NamedTuple):
    """Sets of a tile pair in order of size: what the filters look at."""

    order: np.ndarray
    tile: np.ndarray
    size: np.ndarray
    first: np.ndarray
    last: np.ndarray
    shared: np.ndarray
    spread: np.ndarray


def _lay_out(table: pa.Table, firsts: list[np.ndarray], size: np.ndarray, last: np.ndarray, spread: np.ndarray, percent: int) -> _Tile:
    """Sort the sets by size; `firsts` may leave out first n-grams that no other set has."""
    order = np.lexsort((table["key"].to_numpy(), size))
    same = table["a"][0] == table["b"][0]
    tile = np.arange(len(order)) if same else table["tile"].to_numpy()[order]
    first = np.array([_prefix(n, percent) for n in size[order].tolist()])
    return _Tile(order, tile, size[order], first, last[order], _shared_first([firsts[i] for i in order]), spread[order])


def _candidates(t: _Tile, i: int, percent: int, open_: np.ndarray) -> np.ndarray:
    """Which of the sets before the i-th may be similar to it, of those that `open_` leaves."""
    others = np.flatnonzero((t.shared[i, :i] > 0) & open_[:i] & (t.tile[:i] != t.tile[i]))
    others = others[100 * t.size[others] >= percent * t.size[i]]
    needed = -(-percent * (t.size[others] + t.size[i]) // (100 + percent))
    rest = np.where(t.last[others] < t.last[i], t.size[others] - t.first[others], t.size[i] - t.first[i])
    able = t.shared[i, others] + rest >= needed
    others, needed = others[able], needed[able]
    differ = np.abs(t.spread[others] - t.spread[i]).sum(axis=1)
    return others[differ <= t.size[others] + t.size[i] - 2 * needed]


def _partners(table: pa.Table, percent: int) -> pa.Table:
    """The sets that have a possible partner, with their cell.

    A pair that meets in several cells counts in the first of them only, so that
    whole sets are not sent to the others.
    """
    firsts = [np.frombuffer(g, np.uint32) for g in table["shared"].to_pylist()]
    spread = np.stack([np.frombuffer(s, np.int32) for s in table["spread"].to_pylist()])
    t = _lay_out(table, firsts, table["n_shingles"].to_numpy(), table["last"].to_numpy(), spread, percent)
    cell, cells = table["cell"][0].as_py(), table["cells"].to_pylist()
    met_before = _shared_first([np.array([c for c in cells[i] if c < cell], np.int64) for i in t.order]) > 0
    found = np.zeros(len(t.size), bool)
    for i in range(1, len(found)):
        others = _candidates(t, i, percent, ~met_before[i])
        found[others] = True
        found[i] |= len(others) > 0
    return table.take(pa.array(t.order[found])).select(["key", "cell"])


def _verify(table: pa.Table, percent: int) -> pa.Table:
    """Links that join all similar sets of two tiles of a cell."""
    sets = [np.frombuffer(g, np.int64) for g in table["grams"].to_pylist()]
    firsts = [s[: _prefix(len(s), percent)] for s in sets]
    t = _lay_out(table, firsts, np.array([len(s) for s in sets]), np.array([f[-1] for f in firsts]), np.stack([_spread(s) for s in sets]), percent)
    keys, cells, cell = table["key"].to_pylist(), [set(c) for c in table["cells"].to_pylist()], table["cell"][0].as_py()
    group, links = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        others = _candidates(t, i, percent, group != group[i])
        while len(others):
            j, others = others[0], others[1:]
            x, y = t.order[i], t.order[j]
            # A pair that meets in several cells is counted in the first of them.
            if min(cells[x] & cells[y]) != cell:
                continue
            both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * both >= percent * (t.size[i] + t.size[j] - both):
                links.append((keys[x], keys[y]))
                group[group == group[j]] = group[i]
                others = others[group[others] != group[i]]
    left, right = zip(*links, strict=True) if links else ((), ())
    return pa.table({"left": pa.array(left, pa.binary()), "right": pa.array(right, pa.binary())})


def _spread(grams: np.ndarray) -> np.ndarray:
    """How many n-grams fall in each of 16 classes: sets that differ there differ at least as much."""
    return np.bincount(grams & 15, minlength=16).astype(np.int32)


def _short_keys(keys: list[bytes]) -> np.ndarray:
    return np.array([int.from_bytes(k[:7], "big") for k in keys], np.int64)


def _shared_first(firsts: list[np.ndarray]) -> np.ndarray:
    """How many of their first n-grams any two sets share; more than that where one repeats a number."""
    grams = np.concatenate(firsts)
    owner = np.repeat(np.arange(len(firsts)), [len(f) for f in firsts])
    _, number, times = np.unique(grams, return_inverse=True, return_counts=True)
    common = np.cumsum(times > 1) - 1
    keep = times[number] > 1
    number, owner = common[number[keep]], owner[keep]
    total = np.zeros((len(firsts), len(firsts)), np.float32)
    for start in range(0, int(number.max(initial=-1)) + 1, 4096):
        part = (number >= start) & (number < start + 4096)
        block = np.zeros((len(firsts), 4096), np.float32)
        np.add.at(block, (owner[part], number[part] - start), 1)
        total += block @ block.T
    return total
