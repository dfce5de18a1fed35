"""Mixing text sources to target weights."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagevitals.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks of a source: about so many documents each, and at most so many blocks.
BLOCK_DOCUMENTS, MOST_BLOCKS = 64, 1 << 20


def mix_plan(
    documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, shard_words: int = 1 << 24, seed: int = 7,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """Which output shards take each document, so that sources reach their target words.

    Adds size (words of the text; 0 for null), source_size, target (words the
    source should have in the mix), taken (words the mix takes of this document,
    repeats counted) and shards (one entry per copy; empty if the mix leaves the
    document out).  Columns of these names are replaced.

    The mix has as many words as the input.  Sources in code-point order, a null
    source last, take `weights` in turn and share the words by weight; a target
    stops at `max_repeats` times the source, and the excess goes to the others by
    weight.  Documents are taken whole.  What a source gets differs from its
    target by less than the shortest document that could still be added.  Rows
    that agree in id and size stand or fall together.  The same input and seed
    give the same mix, in any order of rows.

    Documents of a source are permuted by hash into blocks.  A source's quota is a
    number of blocks, and a tree of multivariate hypergeometric draws splits all
    quotas exactly among the shards, half by half; each shard then owns its own
    run of every source's blocks.  Only block totals are shuffled to decide this.
    """
    names = ["size", "source_size", "target", "taken", "shards"]
    # The rows travel as one column, so that none of theirs can clash with the ones added here.
    sized = documents.select(
        F.struct("*").alias("document"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.struct(F.col(source).isNull().alias("none"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name")).alias("_source"),
        F.col(doc_id).cast("string").alias("_name"),
    )
    sized = sized.withColumn("_unit", F.xxhash64(F.lit(seed), "_name", "size")).drop("_name")
    sources = stored(_targets(sized.groupBy("_source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), weights, max_repeats), "mix-sources")

    blocks = sized.join(sources, "_source").withColumn("_block", _block())
    narrow = stored(blocks.groupBy("_source", "_block", "_unit", "size").agg(F.count("*").alias("rows")), "mix-units")
    plan = stored(_assign_shards(_block_quotas(narrow, sources), sources, shard_words, seed), "mix-blocks")
    copies = F.when(F.array_contains("_fitted", F.col("_unit")), F.concat("_always", "_last")).otherwise(F.col("_always"))
    return (
        blocks.join(plan, ["_source", "_block"], "left")
        .withColumn("shards", F.coalesce(copies, F.array().cast("array<int>")))
        .withColumn("taken", F.size("shards") * F.col("size"))
        .select(*[F.col("document")[c].alias(c) for c in documents.columns if c not in names], *names)
    )


def mix(documents: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, shuffled within its shard.

    Keeps the columns of `documents`; copies lie in different parts of the mix
    where there are several shards.  See `mix_plan` for the rules and options.
    """
    whole = documents.select(F.struct("*").alias("document"), *[options.get(c, c) for c in ("doc_id", "text", "source")])
    copies = mix_plan(whole, seed=seed, **options).select("document", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed), "copy", "document")
    return copies.repartition("shard", order % 16).sortWithinPartitions("shard", order).select("document.*")


def _targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Share all words among the sources by weight, none above `max_repeats` times its size.

    One row per source is all that meets in one task here.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy("_source")) - 1, F.lit(len(weights)))
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    weighed = weighed.withColumn("most", (F.col("source_size") * max_repeats).cast("double")).withColumn("_level", F.col("most") / F.col("weight"))
    # From the source that is full first: the level that the others reach once all before it are full.
    before = Window.orderBy("_level", "_source").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("_level", "_source").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = weighed.withColumn("_reached", left / F.sum("weight").over(after))
    final = F.min_by(F.when(F.col("_reached") <= F.col("_level"), F.col("_reached")), F.when(F.col("_reached") <= F.col("_level"), F.struct("_level", "_source"))).over(everything)
    return level.withColumn("target", F.least(F.col("weight") * final, "most")).select("_source", "source_size", "documents", "target")


def _block() -> Column:
    return F.pmod("_unit", F.least(F.ceil(F.col("documents") / BLOCK_DOCUMENTS), F.lit(MOST_BLOCKS)))


def _block_quotas(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Passes that take each block whole, and the documents of other blocks that still fit.

    Blocks are filled in order until one overflows.  Documents that do not fit are set
    aside, and the next round goes on with the smaller ones of the following blocks.
    What is left of a quota halves each time at least, since the overflowing block
    holds more than that in documents that fit one by one.
    """
    unit = F.struct((F.col("size") * F.col("rows")).alias("words"), F.col("_unit").alias("unit"))
    blocks = stored(units.groupBy("_source", "_block").agg(F.sort_array(F.collect_list(unit), asc=False).alias("units")), "mix-block-units")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    quotas = sources.select("_source", passes.alias("passes"), (F.col("target") - passes * F.col("source_size")).alias("gap"))
    left, filled = quotas.select("_source", "gap", F.lit(-1).cast("long").alias("after")).where("gap > 0"), []
    while not left.isEmpty():
        filled.append(stored(_fill_blocks(blocks, left), "mix-filled"))
        left = filled[-1].where("cut and left > 0").select("_source", F.col("left").alias("gap"), F.col("_block").alias("after"))
    taken = reduce(DataFrame.union, filled).select("_source", "_block", "taken") if filled else blocks.select("_source", "_block", F.col("units").alias("taken")).limit(0)
    whole = F.coalesce(F.size("taken") == F.size("units"), F.lit(False))
    return (
        blocks.join(quotas, "_source").join(taken, ["_source", "_block"], "left")
        .select("_source", "_block", (F.col("passes") + whole.cast("int")).cast("int").alias("times"), F.when(~whole & (F.size("taken") > 0), F.col("taken")["unit"]).alias("_fitted"))
        .where("times > 0 or _fitted is not null")
    )


def _fill_blocks(blocks: DataFrame, left: DataFrame) -> DataFrame:
    """What each source takes of its blocks behind `after` until one overflows, and the words then left of `gap`."""
    fitting = blocks.join(left, "_source").where("_block > after").select("_source", "_block", "gap", F.filter("units", lambda u: u["words"] <= F.col("gap")).alias("fitting"))
    words = F.aggregate("fitting", F.lit(0).cast("long"), lambda s, u: s + u["words"])
    sizes = fitting.where(F.size("fitting") > 0).select("_source", "_block", "gap", words.alias("words"))
    line = Window.partitionBy("_source").orderBy("_block")
    reached = sizes.withColumn("left", F.col("gap") - F.sum("words").over(line) + F.col("words")).where("left > 0").select("_source", "_block", "left", (F.col("words") > F.col("left")).alias("cut"))
    start = F.struct("left", F.slice("fitting", 1, 0).alias("taken"))
    fit = F.aggregate(
        "fitting", start,
        lambda s, u: F.when(u["words"] <= s["left"], F.struct((s["left"] - u["words"]).alias("left"), F.concat(s["taken"], F.array(u)).alias("taken"))).otherwise(s),
    )
    result = F.when(F.col("cut"), fit).otherwise(F.struct("left", F.col("fitting").alias("taken")))
    return fitting.join(reached, ["_source", "_block"]).withColumn("_fit", result).select("_source", "_block", "cut", F.col("_fit.left").alias("left"), F.col("_fit.taken").alias("taken"))


def _assign_shards(quotas: DataFrame, sources: DataFrame, shard_words: int, seed: int) -> DataFrame:
    """Deal every source's block copies out to the shards: (_source, _block, _always, _last, _fitted)."""
    total = sources.agg(F.sum("target")).first()[0] or 0
    shards = max(1, math.ceil(total / shard_words))
    copy = F.explode(F.sequence(F.lit(1), F.col("times") + F.col("_fitted").isNotNull().cast("int")))
    drawn = quotas.withColumn("copy", copy)
    nth = F.row_number().over(Window.partitionBy("_source").orderBy("copy", "_block"))
    drawn = drawn.withColumn("nth", nth)
    counts = quotas.groupBy("_source").agg(F.sum(F.col("times") + F.col("_fitted").isNotNull().cast("int")).alias("quota"))
    runs = _split_quotas(counts, shards, seed)
    dealt = drawn.join(runs, ["_source", "nth"])
    always = F.sort_array(F.collect_list(F.when(F.col("copy") <= F.col("times"), F.struct("copy", "shard"))))
    last = F.collect_list(F.when(F.col("copy") > F.col("times"), F.col("shard")))
    return dealt.groupBy("_source", "_block").agg(F.transform(always, lambda c: c["shard"]).alias("_always"), last.alias("_last"), F.first("_fitted").alias("_fitted"))


def _split_quotas(counts: DataFrame, shards: int, seed: int) -> DataFrame:
    """The shard of every source's nth block: (_source, nth, shard).

    The root holds all quotas.  Each node gives half of its shards their share of
    its blocks, drawn without replacement, and the other half the rest.
    """
    whole = counts.agg(F.sort_array(F.collect_list(F.struct("_source", "quota"))).alias("parts"))
    nodes = whole.select(F.lit(0).alias("first"), F.lit(shards).alias("n"), F.transform("parts", lambda p: p["quota"]).alias("quotas"), F.transform("parts", lambda p: p["_source"]).alias("sources"))
    for _ in range(math.ceil(math.log2(shards))):
        half = F.floor(F.col("n") / 2).cast("int")
        left = _draw_without_replacement(F.col("quotas"), half / F.col("n"), F.xxhash64(F.lit(seed), "first", "n"))
        split = nodes.withColumn("half", half).withColumn("left", F.when(F.col("n") > 1, left))
        right = F.zip_with("quotas", "left", lambda q, l: q - l)
        children = F.array(
            F.struct(F.col("first"), F.col("half").alias("n"), F.col("left").alias("quotas")),
            F.struct((F.col("first") + F.col("half")).alias("first"), (F.col("n") - F.col("half")).alias("n"), F.coalesce(right, "quotas").alias("quotas")),
        )
        nodes = split.select("sources", F.explode(children).alias("child")).where("child.n > 0").select("child.*", "sources")
    parts = nodes.select(F.col("first").alias("shard"), F.explode(F.arrays_zip("sources", "quotas")).alias("part")).select("shard", F.col("part.sources").alias("_source"), F.col("part.quotas").alias("quota"))
    end = F.sum("quota").over(Window.partitionBy("_source").orderBy("shard"))
    return parts.withColumn("end", end).where("quota > 0").select("_source", F.explode(F.sequence(F.col("end") - F.col("quota") + 1, F.col("end"))).alias("nth"), "shard")


def _draw_without_replacement(quotas: Column, share: Column, seed: Column) -> Column:
    """Blocks per source when `share` of all blocks is drawn at random: source by source, a hypergeometric draw."""
    total = F.aggregate(quotas, F.lit(0).cast("bigint"), lambda s, q: s + q)
    start = F.struct(total.alias("blocks"), F.floor(total * share).alias("draws"), F.array().cast("array<bigint>").alias("taken"))

    def draw(s: Column, q: Column) -> Column:
        taken = _hypergeometric(s["blocks"], q, s["draws"], F.xxhash64(seed, F.size(s["taken"])))
        return F.struct((s["blocks"] - q).alias("blocks"), (s["draws"] - taken).alias("draws"), F.concat(s["taken"], F.array(taken)).alias("taken"))

    return F.aggregate(quotas, start, draw, lambda s: s["taken"])


def _hypergeometric(blocks: Column, own: Column, draws: Column, seed: Column) -> Column:
    """How many of `own` blocks are among `draws` out of `blocks`.

    Walks the possible counts within ten standard deviations of the mean, whose
    odds follow from one another, and keeps each with its share of the odds so far.
    """
    share = own / F.greatest(blocks, F.lit(1))
    mean = draws * share
    spread = F.ceil(10 * F.sqrt(mean * (1 - share)) + 10)
    low = F.greatest(F.lit(0), draws - (blocks - own), F.floor(mean) - spread).cast("bigint")
    high = F.least(own, draws, F.ceil(mean) + spread).cast("bigint")
    start = F.struct(F.lit(0.0).alias("log_odds"), F.lit(0.0).alias("sum"), low.alias("pick"))

    def step(s: Column, k: Column) -> Column:
        odds = F.exp(s["log_odds"])
        total = s["sum"] + odds
        chance = F.xxhash64(seed, k).bitwiseAND((1 << 53) - 1) / float(1 << 53)
        up = F.log(F.greatest((own - k) * (draws - k), F.lit(1)).cast("double")) - F.log((k + 1).cast("double")) - F.log(F.greatest(blocks - own - draws + k + 1, F.lit(1)).cast("double"))
        return F.struct((s["log_odds"] + up).alias("log_odds"), total.alias("sum"), F.when(chance * total < odds, k).otherwise(s["pick"]).alias("pick"))

    return F.aggregate(F.sequence(low, high), start, step, lambda s: s["pick"])
