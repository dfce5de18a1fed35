"""From raw documents to packed training sequences.

`run` applies the stages in order.  Each is a function of a session, the documents
that the one before it kept, and the folder with the tables; the result is written
to the shared folder and read again, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevitals.llm import line_dedup, mixing, packing, quality, similarity_join
from pagevitals.llm.store import stored

#: Documents below this quality score are rejected.
ACCEPT = 0.3


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; null texts are judged as empty ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    network = quality.train(docs, labels.where(~quality.is_held_out(F.col("doc_id"))))
    return quality.score(_whole(docs, "text"), network).where(F.col("score") >= ACCEPT).select("document.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many sources share from the texts; no document goes, and null texts stay null."""
    cleaned = line_dedup.remove_shared_lines(_whole(docs, "text", "source"))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast("long"))
    return cleaned.select(document.alias("document")).select("document.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word sequences, and of repeated rows one."""
    return similarity_join.keep_distinct(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenized documents in sequences of fixed length."""
    return packing.pack(docs)


def _whole(docs: DataFrame, *columns: str) -> DataFrame:
    """The rows as one column `document`, beside those that a stage reads: theirs can then bear any names."""
    return docs.select(F.struct("*").alias("document"), *columns)


STAGES = [
    ("quality classifier", reject_junk),
    ("line dedup", remove_boilerplate),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the documents that pass all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
