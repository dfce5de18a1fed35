"""Secret scans that read every text once per rule."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Matches of `pattern` whose `group` has at least `least` characters are findings."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        """Changes with the rule, so that a changed rule scans everything anew."""
        return f"{self.kind}-{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]}"


#: Assigned credentials (keywords in either case), access key ids and long hexadecimal strings.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
LEDGER = "blob string, rules array<string>, findings array<struct<start: int, rule: string, end: int>>"


def scan(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add `findings`, the secrets of every text, and `blob`, the SHA-256 of its content.

    `ledger` is the path of a table, made on first use, of the contents scanned so
    far.  Only pairs of a content and a rule version that it lacks are scanned and
    then appended to it; copies and unchanged versions cost a lookup.  Findings are
    joined back to all rows that hold the content.  Each has start and end (code
    points, end exclusive) and kind, ordered by start and then by the order of
    `rules`.  Matches of a rule are leftmost and do not overlap.  A null text has
    the findings of an empty one.  Columns named blob or findings are replaced.
    """
    spark = documents.sparkSession
    versions = [r.version for r in rules]
    addressed = documents.drop("blob", "findings").withColumn("blob", F.sha2(F.coalesce(text, F.lit("")), 256))
    contents = addressed.select("blob", F.coalesce(text, F.lit("")).alias("content")).groupBy("blob").agg(F.first("content").alias("content"))
    if _exists(spark, ledger):
        seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        contents = contents.join(seen, "blob", "left")
    else:
        contents = contents.withColumn("seen", F.lit(None).cast("array<string>"))
    missing = F.array_except(F.array(*map(F.lit, versions)), F.coalesce("seen", F.array().cast("array<string>")))
    unseen = contents.select("blob", "content", missing.alias("rules")).where(F.size("rules") > 0)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = {r.version: (re.compile(r.pattern, re.ASCII), r) for r in rules}
        schema = pa.schema([("blob", pa.string()), ("rules", pa.list_(pa.string())), ("findings", pa.list_(pa.struct([("start", pa.int32()), ("rule", pa.string()), ("end", pa.int32())])))])
        for batch in batches:
            found = [_find(content.as_py(), [compiled[v] for v in wanted.as_py()]) for content, wanted in zip(batch["content"], batch["rules"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["blob"], batch["rules"], pa.array(found, schema.field("findings").type)], schema=schema)

    unseen.mapInArrow(scan_batches, LEDGER).write.mode("append").parquet(ledger)
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.version), F.struct(F.lit(i).alias("order"), F.lit(r.kind).alias("kind")))])
    current = F.filter(F.flatten(F.collect_set("findings")), lambda f: f["rule"].isin(versions))
    kinds = F.transform(current, lambda f: F.struct(f["start"].alias("start"), order[f["rule"]]["order"].alias("order"), f["end"].alias("end"), order[f["rule"]]["kind"].alias("kind")))
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.size("findings") > 0).groupBy("blob").agg(F.sort_array(kinds).alias("findings"))
    none = F.array().cast("array<struct<start: int, order: int, end: int, kind: string>>")
    return addressed.join(known, "blob", "left").withColumn("findings", F.coalesce("findings", none)).select(*addressed.drop("blob").columns, "blob", "findings")


def _find(content: str, rules: list[tuple[re.Pattern, Rule]]) -> list[tuple[int, str, int]]:
    return [(m.start(), rule.version, m.end()) for pattern, rule in rules for m in pattern.finditer(content) if len(m[rule.group]) >= rule.least]


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table lies at `path`."""
    try:
        spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
