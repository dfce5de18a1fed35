"""URL allow and block lists, looked up in a cascade of Bloom filters.

A Bloom filter of the listed keys errs only on keys that are not listed.  All
keys the corpus can ask for are known, so its errors are too: a second filter
encodes them, a third the listed keys that the second one catches, and so on
until a level makes no error.  The levels together answer every key of the
corpus exactly, take a few bytes per listed key, and travel inside the query
plan, so that no page is joined or shuffled.
"""

from __future__ import annotations

import math
import struct

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagevitals.llm.store import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH_BITS = (1 << 40) - 1


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, in lower case; else empty."""
    return F.translate(_url_part(url, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty without `://`."""
    return _url_part(url, 2)


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow", max_filter_bytes: int = 64 << 20) -> DataFrame:
    """Add host, path, rule and verdict (`allow` or `block`) to every row of `pages`.

    `rules` has the columns host, path and verdict.  A rule fits its host and
    all subdomains where the URL's path starts with the rule's path.  The rule
    with the longest text wins, of equally long ones the one with the longer
    host; a rule listed with both verdicts blocks.  `rule` is host and path
    joined, or null where none fits; the verdict is then `otherwise`.  Null
    URLs and URLs without `://` have an empty host and path.  Columns of
    `pages` that bear one of the four names are replaced; rules with a null in
    any column are ignored.

    The filters grow with the rule list (and the logarithm of the corpus), not
    with the pages.  They travel with every task, so a list whose filters would
    exceed `max_filter_bytes` is looked up by a join on the keys instead.
    """
    listed = stored(
        rules.where("host is not null and path is not null and verdict in ('allow', 'block')")
        .groupBy(F.concat("host", "path").alias("key"))
        .agg(F.max(F.col("verdict") == "block").alias("blocks"), F.first(F.size(F.split("host", r"\."))).alias("labels"), F.first(F.length("path")).alias("path_length")),
        "url-rules",
    )
    shape = listed.agg(F.max("labels").alias("labels"), F.sort_array(F.collect_set("path_length")).alias("lengths")).first()
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not shape["lengths"]:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    keys = _possible_keys(F.col("host"), F.col("path"), shape["labels"], shape["lengths"])
    universe = stored(judged.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    others = universe.join(listed, "key", "left_anti")
    cascade = build_cascade(listed.select("key"), others, max_filter_bytes)
    blocked = build_cascade(listed.where("blocks").select("key"), listed.where("not blocks").select("key"), max_filter_bytes)
    if cascade is None or blocked is None:
        return _judge_by_join(judged, listed, keys, otherwise)
    fits = F.filter(keys, lambda key: in_cascade(key, cascade))
    best = F.array_max(F.transform(fits, _by_length))["key"]
    return judged.withColumn("rule", best).withColumn(
        "verdict", F.when(F.col("rule").isNull(), otherwise).when(in_cascade(F.col("rule"), blocked), "block").otherwise("allow")
    )


def _possible_keys(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """Every text that a rule fitting this URL can have: host endings joined with path beginnings."""
    parts = F.split(host, r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    beginnings = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    return F.array_distinct(F.flatten(F.transform(endings, lambda h: F.transform(beginnings, lambda p: F.concat(h, p)))))


def _by_length(key: Column) -> Column:
    return F.struct(F.length(key).alias("n"), F.length(F.substring_index(key, "/", 1)).alias("host"), key.alias("key"))


def _judge_by_join(judged: DataFrame, listed: DataFrame, keys: Column, otherwise: str) -> DataFrame:
    """The same verdicts for lists too long to send with each task."""
    urls = judged.select("host", "path").distinct()
    fits = urls.withColumn("key", F.explode(keys)).join(listed, "key").groupBy("host", "path").agg(F.max(F.struct(_by_length(F.col("key")).alias("by"), "blocks")).alias("best"))
    verdict = F.when(F.col("best").isNull(), otherwise).when(F.col("best.blocks"), "block").otherwise("allow")
    found = judged.join(fits, ["host", "path"], "left").withColumns({"rule": F.col("best.by.key"), "verdict": verdict})
    return found.select(*judged.columns, "rule", "verdict")


def build_cascade(listed: DataFrame, others: DataFrame, max_bytes: int) -> list[tuple[bytes, int]] | None:
    """Filters (bits, number of hashes) that tell `listed` from `others` without error; None if too large.

    Both have one column `key` without repeats and share no key.
    """
    levels: list[tuple[bytes, int]] = []
    inside, outside = listed, others
    n, n_out = inside.count(), outside.count()
    while n:
        # The first level leaves about as many errors as there are listed keys; later ones halve them.
        hashes = max(1, math.ceil(math.log2(max(2.0, n_out * math.sqrt(2) / n)))) if not levels else 1
        size = 64 * math.ceil(max(64, n * hashes / math.log(2)) / 64)
        if size // 8 + sum(len(bits) for bits, _ in levels) > max_bytes:
            return None
        levels.append((_filter_bits(inside, len(levels), size, hashes), hashes))
        caught = stored(outside.where(_in_level(F.col("key"), len(levels) - 1, *levels[-1])), "url-errors")
        inside, outside = caught, inside
        n, n_out = caught.count(), n
    return levels


def in_cascade(key: Column, levels: list[tuple[bytes, int]]) -> Column:
    """Whether `key` is listed: each level corrects the one before it."""
    found = F.lit(False)
    for level in reversed(range(len(levels))):
        found = _in_level(key, level, *levels[level]) & ~found
    return found


def _position(key: Column, level: int, i: Column, size: int) -> Column:
    first, step = (F.xxhash64(F.lit(seed), key).bitwiseAND(HASH_BITS) for seed in (2 * level, 2 * level + 1))
    return (first + i * step) % size


def _filter_bits(keys: DataFrame, level: int, size: int, hashes: int) -> bytes:
    at = keys.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)), lambda i: _position(F.col("key"), level, i, size))).alias("at"))
    words = at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits"))
    packed = bytearray(size // 8)
    for word, bits in words.toLocalIterator():
        struct.pack_into("<q", packed, 8 * word, bits)
    return bytes(packed)


def _in_level(key: Column, level: int, bits: bytes, hashes: int) -> Column:
    def is_set(i: Column) -> Column:
        at = _position(key, level, i, 8 * len(bits))
        byte = F.conv(F.hex(F.substring(F.lit(bits), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0

    return F.forall(F.sequence(F.lit(0), F.lit(hashes - 1)), is_set)
