"""Removal of long word sequences that occur more than once in a corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagevitals.llm.fm_index import FMIndex
from pagevitals.llm.key_filter import key_bits, may_hold
from pagevitals.llm.store import stored
from pagevitals.llm.text import Words, range_hashes, runs, split_words, text_bytes

#: Words of an anchor, windows of a passage at most, and passages indexed in one task.
ANCHOR, MOST_WINDOWS, SHARD_PASSAGES = 8, 28, 20_000


def remove_repeated(documents: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Remove every word covered by `window` consecutive words that occur elsewhere too.

    Adds n_words, n_removed and kept (the words that stay, joined by single spaces).
    Words are split at ASCII white space and compared unchanged.  "Elsewhere" is any
    other place in any document, the same one included; all places are judged on the
    input, so every copy goes.  A null text has no words.  Repeated rows are
    documents of their own.  Columns bearing one of the three names are replaced.

    Each window is filed under an anchor, the smallest hash of the word runs in it, so
    equal windows share one; neighbours with the same anchor form a passage.  Passages
    whose anchor occurs once cannot repeat and never leave their task.  The distinct
    others are dealt by anchor into shards.  Each shard is a compressed full-text index
    through which passages are searched backwards, for as long as they match at least
    twice.  A shard that many passages share is split into parts, and its passages
    pass through the index of every part.
    """
    if not MOST_WINDOWS >= window - ANCHOR + 1 > 0:
        raise ValueError(f"window must be from {ANCHOR} to {MOST_WINDOWS + ANCHOR - 1} words")
    rows = documents.drop("n_words", "n_removed", "kept")
    keyed = rows.withColumns({"_key": F.xxhash64(text), "_key2": F.xxhash64(F.lit(1), text)})
    texts = keyed.select("_key", "_key2", F.col(text).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, ends in text_bytes(batch["text"]):
                yield pa.RecordBatch.from_arrays([pa.array(_anchors(split_words(data, ends), window).view(np.int64))], ["anchor"])

    repeated = texts.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count().where("count > 1").select("anchor")
    anchor_bits = key_bits(repeated)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, ends in text_bytes(batch["text"]):
                words = split_words(data, ends)
                begin, stop, anchor = _passages(words, window)
                found = may_hold(anchor_bits.value, anchor)
                begin, stop = begin[found], stop[found]
                cuts = np.append(0, np.cumsum(stop - begin))
                at = np.arange(cuts[-1]) + np.repeat(begin - cuts[:-1], stop - begin)
                lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(words.hashes[at].view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(anchor[found].view(np.int64)), pa.array(range_hashes(words, begin, stop).view(np.int64)), lists], ["anchor", "content", "words"])

    distinct = stored(texts.select("text").mapInArrow(passages, "anchor long, content long, words array<long>").groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.first("words").alias("words")), "passages")
    found = stored(_search_shards(distinct, window), "repeated-passages")
    content_bits = key_bits(found.select("content"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for data, ends in text_bytes(batch["text"]):
                words = split_words(data, ends)
                begin, stop, anchor = _passages(words, window)
                content = range_hashes(words, begin, stop)
                held = may_hold(content_bits.value, content)
                owner = np.searchsorted(words.ends, begin[held], side="right")
                first = begin[held] - np.append(0, words.ends)[owner]
                keys = [batch[k].take(pa.array(owner + row)) for k in ("_key", "_key2")]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(first), *(pa.array(x[held].view(np.int64)) for x in (anchor, content))], ["_key", "_key2", "first", "anchor", "content"])
                row += len(ends)

    spans = texts.mapInArrow(places, "_key long, _key2 long, first long, anchor long, content long").join(found, ["anchor", "content"])
    by_text = spans.groupBy("_key", "_key2").agg(F.collect_set(F.struct("first", "windows")).alias("_spans"))
    joined = keyed.join(by_text, ["_key", "_key2"], "left").select(*rows.columns, F.col(text).alias("_text"), F.col("_spans.first").alias("_first"), F.col("_spans.windows").alias("_windows"))
    schema = rows.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept")).schema

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_remove(*row, window) for row in zip(*(batch[c].to_pylist() for c in ("_text", "_first", "_windows")), strict=True)]
            added = [pa.array([k[i] for k in kept], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *added], schema.names)

    return joined.mapInArrow(remove, schema)


def _least_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions where windows start, the smallest hash in each, and the hash at every position."""
    start, hashes = runs(words, ANCHOR)
    grams = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    grams[start] = hashes
    left = np.repeat(words.ends, np.diff(words.ends, prepend=0)) - np.arange(len(grams))
    at = np.flatnonzero(left >= window)
    return at, _sliding(np.minimum, grams, window - ANCHOR + 1)[at], grams


def _sliding(combine: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """`combine` over the `span` values from each position on, by doubling; fewer at the end."""
    out, width = values.copy(), 1
    while width < span:
        step = min(width, span - width)
        if step < len(out):
            out[:-step] = combine(out[:-step], out[step:])
        width += step
    return out


def _anchors(words: Words, window: int) -> np.ndarray:
    """The hash at every position that is an anchor: a window that repeats, even within one passage, has its anchor twice."""
    at, anchor, grams = _least_runs(words, window)
    chosen = np.zeros(len(grams), np.uint64)
    chosen[at] = anchor
    # The largest anchor of the windows that hold a position is its own hash, or that position is no anchor.
    return grams[_sliding(np.maximum, chosen[::-1], window - ANCHOR + 1)[::-1] == grams]


def _passages(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and anchor of runs of windows that share an anchor."""
    at, anchor, _ = _least_runs(words, window)
    if not len(at):
        return at, at, anchor
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1))
    run_start = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    new |= (np.arange(len(at)) - run_start) % MOST_WINDOWS == 0
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return at[first], at[last] + window, anchor[first]


def _search_shards(distinct: DataFrame, window: int) -> DataFrame:
    """Passages with repeated windows: anchor, content, and a bit for each such window."""
    shards = max(1, math.ceil(distinct.count() / SHARD_PASSAGES))
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    # Hash shards vary in size; one is split when a frequent anchor makes it twice as large as planned.
    parts = dealt.groupBy("shard").agg(F.ceil(F.count("*") / (2 * SHARD_PASSAGES)).cast("int").alias("parts"))
    placed = dealt.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("content"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # A passage joins the index of its own part and is searched for in the index of every part.
    paired = placed.withColumn("other", other).select("*", F.col("other").alias("index"), F.col("part").alias("stream"), F.lit(True).alias("searched")).union(
        placed.withColumn("other", other).where("other != part").select("*", F.col("part").alias("index"), F.col("other").alias("stream"), F.lit(False).alias("searched"))
    )

    def search(table: pa.Table) -> pa.Table:
        return _search(table, window)

    found = paired.drop("parts", "other").groupBy("shard", "index", "stream").applyInArrow(search, "anchor long, content long, windows long")
    return found.groupBy("anchor", "content").agg(F.bit_or("windows").alias("windows"))


def _search(table: pa.Table, window: int) -> pa.Table:
    """Search the passages of one part through the index of one part of the same shard."""
    own = table["index"][0] == table["stream"][0]
    searched = table["searched"].to_numpy()
    indexed = table if own else table.filter(pa.array(~searched))
    asked = table.filter(pa.array(searched))
    flat = lambda t: (t["words"].combine_chunks().flatten().to_numpy(), np.cumsum(t["words"].combine_chunks().value_lengths().to_numpy()).astype(np.int64))
    index = FMIndex(*flat(indexed), indexed["copies"].to_numpy(), context=64)
    patterns, stops = flat(asked)
    patterns, begins = index.encode(patterns), np.append(0, stops[:-1]).astype(np.int64)
    least = np.full(len(stops), 2 if own else 1)
    count = stops - begins - window + 1
    # From the end of a passage leftwards: usually all of it repeats, or the part behind the last change.
    reached = index.match_backwards(patterns, begins, stops, least)
    first_known = np.minimum(reached - begins, count)
    every = lambda n: (np.int64(1) << n) - 1
    bits = every(count) & ~every(first_known)
    # The windows before that, from the left: a mismatch rules out all windows that hold it.
    at, open_ = np.zeros(len(stops), np.int64), np.flatnonzero(first_known > 0)
    while len(open_):
        begin = begins[open_] + at[open_]
        reached = index.match_backwards(patterns, begin, begin + window, least[open_])
        bits[open_[reached == begin]] |= np.int64(1) << at[open_[reached == begin]]
        at[open_] += np.maximum(reached - begin, 1)
        open_ = open_[at[open_] < first_known[open_]]
    found = pa.array(bits != 0)
    return pa.table({"anchor": asked["anchor"].filter(found), "content": asked["content"].filter(found), "windows": pa.array(bits).filter(found)})


def _remove(text: str | None, first: list[int] | None, windows: list[int] | None, window: int) -> tuple[int, int, str]:
    words = (text or "").encode().split()
    if not first:
        return len(words), 0, b" ".join(words).decode()
    starts = np.concatenate([f + np.flatnonzero((w >> np.arange(MOST_WINDOWS)) & 1) for f, w in zip(first, windows, strict=True)])
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + window, -1)
    kept = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()
