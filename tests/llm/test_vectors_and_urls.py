"""Searches, links and URL rules against plain re-computations on small invented rows."""

import math

import numpy as np
import pytest

from pagevitals.llm.components import connected_components
from pagevitals.llm.embedding_dedup import link_embeddings
from pagevitals.llm.exact_search import top_k
from pagevitals.llm.url_filter import judge_urls

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, copies and odd vectors; the extra column bears the name of a result column."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=12) * 0.15], i % 2, 0.0) for i in range(180)]
    rows += [(200 + i, rows[0][1], 0, 0.0) for i in range(5)]
    rows += [(300, None, 0, 0.0), (301, [], 0, 0.0), (302, [math.nan] * 12, 0, 0.0), (303, [0.0] * 12, 0, 0.0), (304, [None] + [1.0] * 11, 0, 0.0), (305, rows[0][1], None, 0.0), (306, [1.0, 2.0], 0, 0.0), (None, rows[0][1], 0, 0.0)]
    return spark.createDataFrame(rows, SCHEMA)


def usable(rows):
    return [r for r in rows if r.vec_id is not None and r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]


@pytest.mark.parametrize("block_rows", [20, 4096])
def test_top_k_equals_a_full_scan(vectors, block_rows):
    rows = [r for r in usable(vectors.collect())]
    found = {}
    for r in top_k(vectors, vectors.where("vec_id % 20 = 0"), k=4, block_rows=block_rows).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in (r for r in rows if r.vec_id % 20 == 0):
        whole = lambda v: [math.floor(1024 * x) for x in v]
        scores = sorted((-sum(a * b for a, b in zip(whole(q.embedding), whole(r.embedding))), r.vec_id) for r in rows if r.vec_id != q.vec_id and len(r.embedding) == len(q.embedding))
        assert sorted(found.get(q.vec_id, [])) == [(i + 1, v, -s) for i, (s, v) in enumerate(scores[:4])]


@pytest.mark.parametrize("tile_rows", [16, 2048])
def test_links_equal_all_pairs(vectors, tile_rows):
    rows = [r for r in usable(vectors.collect()) if r.label is not None and any(r.embedding)]
    cos = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    linked = {r.vec_id: {o.vec_id for o in rows if o is not r and o.label == r.label and len(o.embedding) == len(r.embedding) and cos(o.embedding, r.embedding) >= 0.93} for r in rows}
    result = link_embeddings(vectors, tile_rows=tile_rows).collect()
    assert len(result) == vectors.count()
    for r in result:
        group, queue = {r.vec_id}, [r.vec_id]
        while queue:
            new = linked.get(queue.pop(), set()) - group
            group |= new
            queue += new
        assert (r.n_links, r.component_id, r.kept) == (len(linked.get(r.vec_id, ())), None if r.vec_id is None else min(group), r.vec_id is not None and r.vec_id == min(group))
    assert max(map(len, linked.values())) > 5


def test_vector_jobs_on_empty_tables(spark, vectors):
    none = spark.createDataFrame([], SCHEMA)
    assert link_embeddings(none).count() == 0
    assert top_k(none, vectors).count() == top_k(vectors, none).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(20, 60)}}


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), (None, "/", "block")]
URLS = {
    "http://a.com/x": ("a.com", "/x", "com/", "allow"),
    "http://EXAMPLE.com/en/1?q#f": ("example.com", "/en/1", "example.com/en/", "block"),
    "https://b.www.example.com/en/": ("b.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "https://x.net/es": ("x.net", "/es", None, "allow"),
    "https://x.net?a=/es/": ("x.net", "", None, "allow"),
    "no-scheme.com/en/": ("", "", None, "allow"),
    "http://" + "a." * 500 + "net/es/" + "b" * 5000: ("a." * 500 + "net", "/es/" + "b" * 5000, "net/es/", "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize("max_filter_bytes", [64 << 20, 1])
def test_url_rules(spark, max_filter_bytes):
    """Both with filters and with the join that replaces filters that are too large."""
    pages = spark.createDataFrame([(u, "other") for u in [*URLS, "http://a.com/x"]], "url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = judge_urls(pages, rules, max_filter_bytes=max_filter_bytes).collect()
    assert len(judged) == len(URLS) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged} == URLS


def test_url_rules_many_and_none(spark):
    """Enough rules and pages for several filter levels, each lookup exact."""
    pages = spark.range(4000).selectExpr("id", "concat('http://h', id, '.org/') as url")
    rules = spark.range(0, 4000, 7).selectExpr("concat('h', id, '.org') as host", "'/' as path", "if(id % 2 = 0, 'block', 'allow') as verdict")
    for r in judge_urls(pages, rules).collect():
        assert (r.rule, r.verdict) == ((f"h{r.id}.org/", "allow" if r.id % 2 else "block") if r.id % 7 == 0 else (None, "allow"))
    assert judge_urls(pages.limit(3), rules.limit(0)).where("rule is null and verdict = 'allow'").count() == 3
    assert judge_urls(pages.limit(0), rules).count() == 0
