"""The pipeline's stages on odd rows whose columns bear the names that stages use themselves."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, _id string, _hash string, _source string, size string, n_lines string, shards string, copy string, document string"
OWN = (0.5, *["own"] * 8)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents: prose, one near copy, a footer on twelve sites, junk and odd rows."""
    r = random.Random(8)
    word = lambda: "".join(r.choice("aeionrst") for _ in range(r.randint(2, 8)))
    prose = [" ".join(word() for _ in range(120)) for _ in range(40)]
    rows = [(i, f"{t}\nAll rights reserved by the owners of this site.", f"s{i % 12}") for i, t in enumerate(prose)]
    rows += [(100, prose[3] + " " + word(), "s1"), (101, None, "s2"), (102, "", None), rows[5], rows[5]]
    rows += [(200 + i, "!!# $$ " * r.randint(20, 90), "s3") for i in range(40)]
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, "en", s, len(t or ""), *OWN) for i, t, s in rows], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i, t, _ in {x[0]: x for x in rows}.values() if t], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns == before.columns
        found[name] = docs.collect()
        assert all(tuple(r)[5:] == OWN and r.lang == "en" for r in found[name])
    ids = {name: Counter(r.doc_id for r in rows) for name, rows in found.items()}
    assert set(range(40)) <= set(ids["quality classifier"]) and not any(i >= 200 for i in ids["quality classifier"])
    assert ids["line dedup"] == ids["quality classifier"]
    assert not any("rights" in (r.text or "") for r in found["line dedup"]) and all(r.n_chars == len(r.text) for r in found["line dedup"] if r.text)
    left = ids["n-gram Jaccard join"]
    assert all(left[i] == 1 for i in range(40)) and left[100] == 0
    assert sum(ids["source mixing"].values()) > 20


def test_an_empty_table_gives_an_empty_result(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
