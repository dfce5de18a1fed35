"""Main text of web pages, told from each site's template by aligning its pages."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagevitals.llm import dom
from pagevitals.llm.store import stored
from pagevitals.llm.url_filter import url_host

#: Layouts merged by one task.
LAYOUTS = 500


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", min_titles: int = 3, share: float = 0.5) -> DataFrame:
    """The article of every page: page_id, url, text and n_chars, its code points.

    Blocks of text are joined by empty lines, in page order; white space within a block
    becomes one space.  Elements that HTML or common class names mark as menus, headers,
    footers, sidebars, notices, adverts, forms or comments go first.  What the marks leave
    of a site's template is found by wrapper induction: the layouts of one host's pages
    are aligned by simple tree matching and merged into its wrapper.  At a node of that
    wrapper, a text is template if it stands on at least `min_titles` pages and on more than
    `share` of them; pages of one title count once there, so that copies of an article are
    no template.  All else is content.  A page whose whole text would go keeps it.

    Null and empty pages have an empty text; pages without a host share one wrapper.
    All rows are returned, repeated ones and null ids too.
    """
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(page_id).alias("page_id"), F.col(url).alias("url"), url_host(F.col(url)).alias("host"), F.col(html).alias("html"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [dom.Page(h or "") for h in batch["html"].to_pylist()]
            blocks = [page.blocks() for page in parsed]
            columns = {
                "title": pa.array([page.title for page in parsed]),
                "layout": pa.array([json.dumps(page.layout, ensure_ascii=False, separators=(",", ":")) for page in parsed]),
                "nodes": pa.array([[node for node, _ in b] for b in blocks], pa.list_(pa.int32())),
                "texts": pa.array([[text for _, text in b] for b in blocks], pa.list_(pa.string())),
            }
            kept = ["row", "page_id", "url", "host"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *columns.values()], [*kept, *columns])

    fields = f"row long, page_id {dict(rows.dtypes)['page_id']}, url string, host string, title string, layout string, nodes array<int>, texts array<string>"
    parsed = stored(rows.mapInArrow(parse, fields), "parsed-pages")
    layouts = stored(parsed.groupBy("host", "layout").agg(F.lit(1)).select("host", "layout"), "page-layouts")
    slots = stored(_slots(layouts, wrappers(layouts)), "page-slots")

    placed = parsed.join(slots, ["host", "layout"]).withColumn("keys", F.transform(F.arrays_zip("nodes", "texts"), lambda b: F.xxhash64(F.get("slots", b["nodes"]), b["texts"])))
    template = stored(_template(placed, min_titles, share), "page-templates")
    content = F.filter(F.arrays_zip("keys", "texts"), lambda b: ~F.array_contains("template", b["keys"]))["texts"]
    kept = F.when(F.col("template").isNull() | (F.size(content) == 0), F.col("texts")).otherwise(content)
    return placed.join(template, "host", "left").select("page_id", "url", F.array_join(kept, "\n\n").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def wrappers(layouts: DataFrame) -> DataFrame:
    """One merged layout per host: (host, wrapper).

    A host's layouts are merged in groups of bounded size, then the results of these, until
    one is left.
    """

    def merge(table: pa.Table) -> pa.Table:
        trees = [json.loads(tree) for tree in sorted(table["layout"].to_pylist())]
        return pa.table({"host": table["host"][:1], "layout": pa.array([json.dumps(reduce(dom.merge, trees), ensure_ascii=False, separators=(",", ":"))])})

    groups = 2
    while groups > 1:
        sizes = stored(layouts.groupBy("host").agg(F.ceil(F.count("*") / LAYOUTS).cast("int").alias("groups")), "layout-counts")
        groups = sizes.agg(F.max("groups")).first()[0] or 1
        dealt = layouts.join(sizes, "host").withColumn("part", F.pmod(F.xxhash64("layout"), F.col("groups")))
        layouts = stored(dealt.groupBy("host", "part").applyInArrow(lambda table: merge(table), "host string, layout string"), "wrappers")
    return layouts.withColumnRenamed("layout", "wrapper")


def _slots(layouts: DataFrame, wrapper: DataFrame) -> DataFrame:
    """For every layout, the wrapper's node for each of its nodes: (host, layout, slots)."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [dom.places(json.loads(w), json.loads(t)) for w, t in zip(batch["wrapper"].to_pylist(), batch["layout"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["host"], batch["layout"], pa.array(found, pa.list_(pa.int32()))], ["host", "layout", "slots"])

    return layouts.join(wrapper, "host").mapInArrow(place, "host string, layout string, slots array<int>")


def _template(placed: DataFrame, min_titles: int, share: float) -> DataFrame:
    """Keys of the texts that most pages of a host carry at one place: (host, template).

    There are few of them, as each takes up more than `share` of the pages.
    """
    titles = placed.groupBy("host", "title").agg(F.lit(1)).groupBy("host").agg(F.count("*").alias("titles"))
    found = placed.select("host", "title", F.explode(F.array_distinct("keys")).alias("key")).groupBy("host", "key", "title").agg(F.lit(1)).groupBy("host", "key").agg(F.count("*").alias("n"))
    common = found.where(F.col("n") >= min_titles).join(titles, "host").where(F.col("n") > share * F.col("titles"))
    return common.groupBy("host").agg(F.collect_set("key").alias("template"))
