"""Removal of boilerplate lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagevitals.llm.store import stored

#: Characters by which a line's beginning and end are known.
END = 24


def shared_lines(documents: DataFrame, min_sites: int = 10, text: str = "text", site: str = "source", sketch_bits: int = 12) -> DataFrame:
    """Hashes of the lines that at least `min_sites` distinct sites carry: one column, line.

    A HyperLogLog sketch per line estimates its sites; sketches merge before the
    shuffle, so a line in a third of all documents costs one small row per task.
    Lines estimated within a tenth of the limit (and one site at least) get an
    exact distinct count.  Documents without a site count as one site of their own;
    blank lines are never counted.
    """
    lines = documents.select(F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit("")).alias("site"), F.explode(_line_hashes(F.col(text))).alias("line"))
    spread = stored(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(sketch_bits))).alias("sites")).where(F.col("sites") >= _near(min_sites, -1)),
        "line-spread",
    )
    near = spread.where(F.col("sites") <= _near(min_sites, 1)).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line", "site").agg(F.lit(1)).groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites)
    return spread.where(F.col("sites") > _near(min_sites, 1)).select("line").union(exact.select("line"))


def boilerplate_lines(documents: DataFrame, min_sites: int = 10, text: str = "text", site: str = "source") -> DataFrame:
    """Hashes of the shared lines that frame different pages, and not of those of a copied document: one column, line.

    What tells them apart is the other lines of the texts that carry a line.  Copies of
    a document hold shared lines only, and edited copies besides them lines that begin
    or end like a shared one.  Pages have lines of their own.  A site counts for a line
    if more of its texts with the line are pages than edited copies.  Lines for which
    `min_sites` sites count are boilerplate, however long they are: so is an article that
    as many sites print under headings of their own.
    """
    shared = stored(shared_lines(documents, min_sites, text, site), "shared-lines")
    name = F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit("")).alias("site")
    lines = documents.select(F.xxhash64(text).alias("text_key"), name, F.explode(_line_ends(F.col(text))).alias("x")).select("text_key", "site", "x.*")
    marked = lines.join(shared.withColumn("shared", F.lit(True)), "line", "left")
    ends = stored(lines.join(shared, "line", "left_semi").select(F.explode(F.array("head", "tail")).alias("end")).distinct(), "shared-line-ends")
    alike = marked.where("shared is null").select("text_key", "site", "line", F.explode(F.array("head", "tail")).alias("end")).join(ends, "end", "left_semi")

    own = F.col("shared").isNull()
    parts = marked.distinct().select(
        "text_key", "site", F.when(~own, F.col("line")).alias("line"), own.cast("int").alias("own"), F.lit(0).alias("edited")
    ).union(alike.select("text_key", "site", "line").distinct().select("text_key", "site", F.lit(None).cast("long"), F.lit(-1), F.lit(1)))
    texts = parts.groupBy("text_key", "site").agg(F.collect_set("line").alias("lines"), (F.sum("own") > 0).alias("page"), (F.sum("edited") > 0).alias("edited"))
    page = F.col("page")
    sites = texts.select("*", F.explode("lines").alias("line")).groupBy("line", "site").agg(
        F.count_if(page).alias("pages"), F.count_if(~page & F.col("edited")).alias("copies")
    )
    return sites.where("pages > copies").groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites).select("line")


def remove_shared_lines(documents: DataFrame, min_sites: int = 10, text: str = "text", site: str = "source") -> DataFrame:
    """Drop boilerplate that `min_sites` sites share from every text; adds n_lines and n_removed.

    However much of a page is boilerplate, all of it goes.  Lines of documents that
    spread as a whole stay, so that copies can be judged as one; see
    `boilerplate_lines`.  Null texts stay null, with 0 lines; all rows are returned.
    Columns named n_lines or n_removed are replaced.

    Findings are joined by the hash and length of the text, so repeated rows and
    missing or repeated ids make no difference.
    """
    rows = documents.drop("n_lines", "n_removed")
    key = [F.xxhash64(text).alias("_text_key"), F.length(text).alias("_text_length")]
    boilerplate = stored(boilerplate_lines(documents, min_sites, text, site), "boilerplate-lines")
    # Stored and always merged, so that the join below can split a text with very many copies.
    found = stored(
        rows.select(*key, F.explode(_line_hashes(F.col(text))).alias("line")).join(boilerplate, "line", "left_semi").groupBy("_text_key", "_text_length").agg(F.collect_set("line").alias("_shared")),
        "lines-to-remove",
    )
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_shared", F.xxhash64(x)) | (F.trim(x) == ""))
    joined = rows.select("*", *key).join(found.hint("merge"), ["_text_key", "_text_length"], "left")
    changed = F.col("_shared").isNotNull()
    n_lines = F.when(F.col(text).isNull(), 0).otherwise(F.size(lines))
    counted = joined.withColumns({"n_lines": n_lines, "n_removed": F.when(changed, n_lines - F.size(kept)).otherwise(0)})
    return counted.withColumn(text, F.when(changed, F.array_join(kept, "\n")).otherwise(F.col(text))).select(*rows.columns, "n_lines", "n_removed")


def _near(limit: int, side: int) -> float:
    return limit + side * max(1.0, limit / 10)


def _line_hashes(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    return F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x)))


def _line_ends(text: Column) -> Column:
    """Each line's hash, and the hashes of its beginning and end."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    end = lambda x, side: F.xxhash64(side(F.trim(x), F.lit(END)))
    return F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), end(x, F.left).alias("head"), end(x, F.right).alias("tail")))
