"""Corpus jobs over stored tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevitals.llm import embedding_dedup, exact_search, hard_negatives, line_dedup, mixing, packing, page_text, quality, secrets, similarity_join, substring_dedup, token_alignment, url_filter
from pagevitals.llm.store import new_folder

#: Crawl rules: host, path and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page with the crawl rule that decides on it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_read(spark, data_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings within each label."""
    return embedding_dedup.link_embeddings(_read(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = _read(spark, data_dir, "embeddings")
    return exact_search.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, by its source's target."""
    return mixing.mix_plan(_read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "shards")


def remove_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return line_dedup.remove_shared_lines(_read(spark, data_dir, "documents")).select("doc_id", "source", "text", "n_lines", "n_removed")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document, scanned with a ledger of this run."""
    documents = _read(spark, data_dir, "documents")
    found = secrets.scan(documents, new_folder(documents, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def score_quality(spark: SparkSession, data_dir: str, accept: float = 0.3) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labelled ones."""
    documents, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    held_out = quality.is_held_out(F.col("doc_id"))
    network = quality.train(documents, labels.where(~held_out))
    scored = quality.score(documents.select("doc_id", "text"), network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 2048 tokens."""
    return packing.pack(_read(spark, data_dir, "documents"))


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word sequences."""
    return similarity_join.link_similar(_read(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what stays."""
    kept = substring_dedup.remove_repeated(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page, without its site's template."""
    return page_text.extract_text(_read(spark, data_dir, "pages"))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, with a seventh of the labels shifted by one.

    The shifted labels stand for mislabelled rows, which is what hard negatives often turn out to be.
    """
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(_read(spark, data_dir, "embeddings").withColumn("label", noisy), F.col("vec_id") % 50 == 0)


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer meet in every document."""
    return token_alignment.align(_read(spark, data_dir, "documents"))
