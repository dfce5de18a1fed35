"""Corpus jobs over whole stored tables, column by column, against plain re-computations."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from pagevitals.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, sf_small):
    return {r.doc_id: r for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_columns(spark, sf_mid):
    documents = {r.doc_id: r for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    patterns = {
        "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    result = queries.scan_secrets(spark, sf_mid).collect()
    assert sorted(r.doc_id for r in result) == sorted(documents)
    for r in result:
        found = [(m.start(), i, kind, m.end()) for i, (kind, (p, group, least)) in enumerate(patterns.items()) for m in re.finditer(p, documents[r.doc_id].text or "") if len(m[group]) >= least]
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        counts = Counter(kind for _, _, kind, _ in found)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert (r.spans, r.base_sha256) == (spans, sha256(spans))
    assert any(r.spans for r in result)


def test_url_columns(spark, sf_small):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}
    result = queries.filter_urls(spark, sf_small).collect()
    assert sorted(r.page_id for r in result) == sorted(pages)
    for r in result:
        rest = (pages[r.page_id] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.lower()
        fits = [(h, p, v) for h, p, v in queries.URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule = max(fits, key=lambda x: (len(x[0]), len(x[1])), default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule[0] + rule[1])
        assert r.verdict == (rule[2] if rule else "allow")
    assert len({r.rule for r in result}) > 1


def test_mix_columns(spark, sf_small, documents):
    size = {i: len(WORD.findall(d.text or "")) for i, d in documents.items()}
    whole, longest = Counter(), Counter()
    for i, d in documents.items():
        whole[d.source] += size[i]
        longest[d.source] = max(longest[d.source], size[i])
    weight = {s: 1 + n % 3 for n, s in enumerate(sorted(whole, key=lambda s: (s is None, s)))}
    # Sources that would exceed three times their size are set to it, one after another, and the others share the rest.
    target, left = {}, sum(whole.values())
    while len(target) < len(whole):
        free = [s for s in whole if s not in target]
        share = {s: left * weight[s] / sum(weight[o] for o in free) for s in free}
        full = [s for s in free if share[s] > 3 * whole[s]]
        target |= {s: 3 * whole[s] for s in full} if full else share
        left -= sum(3 * whole[s] for s in full)
    taken = Counter()
    for r in queries.mix_documents(spark, sf_small).collect():
        source = documents[r.doc_id].source
        assert (r.size, r.source_size, r.target) == (size[r.doc_id], whole[source], pytest.approx(target[source]))
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in whole)


def test_repeated_passage_columns(spark, sf_small, documents):
    words = {i: WORD.findall(d.text or "") for i, d in documents.items()}
    starts = defaultdict(list)
    for i, w in words.items():
        for at in range(len(w) - 34):
            starts[sha256(" ".join(w[at:at + 35]))].append((i, at))
    covered = defaultdict(set)
    for places in starts.values():
        for i, at in places if len(places) > 1 else []:
            covered[i].update(range(at, at + 35))
    result = queries.remove_repeated_passages(spark, sf_small).collect()
    assert sorted(r.doc_id for r in result) == sorted(documents)
    for r in result:
        kept = " ".join(w for at, w in enumerate(words[r.doc_id]) if at not in covered[r.doc_id])
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words[r.doc_id]), len(covered[r.doc_id]), sha256(kept))


def test_quality_columns(spark, sf_mid):
    """Scores of rows kept from training tell good documents from bad ones."""
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    result = queries.score_quality(spark, sf_mid).collect()
    unseen = {0: [], 1: []}
    for r in result:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
        if r.held_out and labels.get(r.doc_id) in unseen:
            unseen[labels[r.doc_id]].append(r.score)
    pairs = [(good > bad) + (good == bad) / 2 for good in unseen[1] for bad in unseen[0]]
    assert sum(pairs) / len(pairs) > 0.8
