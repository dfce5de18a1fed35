"""Line removal, secret scans and mixing on small invented documents."""

from collections import Counter

import pytest

from pagevitals.llm import secrets
from pagevitals.llm.line_dedup import remove_shared_lines
from pagevitals.llm.mixing import mix, mix_plan

SCHEMA = "doc_id long, text string, source string, size string"


def test_shared_lines_go_and_copies_stay(spark):
    own = lambda i: f"line one of page {i}, long enough to count\nand more words on page {i} here"
    rows = [(i, f"{own(i)}\nAll rights reserved.\n\n", f"s{i % 12}", "x") for i in range(24)]
    rows += [(100 + i, "copied text\nsecond line of it", f"s{i}", "x") for i in range(12)]
    rows += [(200 + i, f"{own(99)}\nonly on nine sites", f"s{i % 9}", "x") for i in range(18)]
    rows += [(300, None, "s1", "x"), (301, "", None, "x"), (None, "All rights reserved.\n" + "long " * 3000, None, None), rows[0]]
    result = remove_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(result) == len(rows)
    for r in result:
        before = next(x for x in rows if x[0] == r.doc_id)[1]
        if r.doc_id is None or r.doc_id < 24:
            assert r.n_removed == 1 and r.text == before.replace("All rights reserved.\n", "")
        else:
            assert r.n_removed == 0 and r.text == before
    assert remove_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pages_are_told_from_copies(spark):
    """Pages of little else than boilerplate lose it, as do pages around a reprint; copied and edited articles stay whole."""
    frame = "Home | News | Contact us | Imprint | Terms of use\nAll rights reserved by the owners of this site."
    article = [f"paragraph {i} tells of the {i * 7919} boats that came home late and of {i * 104729} more" for i in range(20)]
    reprint = [x.replace("boats", "ships").replace("paragraph", "section").replace("more", "others") for x in article]
    edited = lambda i: "\n".join(x.replace("came home", "sailed back") if j == i % 20 else x for j, x in enumerate(article))
    rows = [(i, f"page {i}\n{frame}", f"s{i % 12}", None) for i in range(12)]
    rows += [(100 + i, "\n".join(article), f"s{i}", None) for i in range(12)]
    rows += [(200 + i, edited(i), f"s{i % 12}", None) for i in range(40)]
    rows += [(300 + i, "\n".join([f"{i} reprints this", *reprint]), f"s{i}", None) for i in range(12)]
    rows += [(400, frame, "s1", None)]
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (f"page {i}", 2) if i < 12 else ("", 2) if i == 400 else (f"{i - 300} reprints this", 20) if i >= 300 else (t, 0) for i, t, _, _ in rows}


@pytest.mark.parametrize("length", [900, 1100, 5000])
def test_boilerplate_of_any_length_goes(spark, length):
    footer = ("terms and conditions apply " * 200)[:length]
    rows = [(i, f"words of page {i}\n{footer}", f"s{i}", None) for i in range(12)]
    assert {(r.text, r.n_removed) for r in remove_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == {(f"words of page {i}", 1) for i in range(12)}


def test_secret_scan_reads_new_content_only(spark, tmp_path, monkeypatch):
    """The credentials here are made up for the test."""
    ledger = str(tmp_path / "ledger")
    texts = {1: 'é PassWord: "abc-123" token=ab', 2: "AKIA" + "Z9" * 8 + " " + "0a" * 12, 3: None, 4: "", 5: 'é PassWord: "abc-123" token=ab', 6: "secret=token: abcdef1 secret=abcdef"}
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id long, text string, blob string")
    spans = lambda df: {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in df.collect()}
    expected = {1: [("assign", 2, 20)], 2: [("access", 0, 20), ("hex", 21, 45)], 3: [], 4: [], 5: [("assign", 2, 20)], 6: [("assign", 22, 35)]}
    assert spans(secrets.scan(docs, ledger)) == expected
    scanned = lambda: spark.read.parquet(ledger).count()
    assert scanned() == 4
    assert spans(secrets.scan(docs, ledger)) == expected and scanned() == 4
    more = docs.union(spark.createDataFrame([(7, "api_key=abcdefg", None)], docs.schema))
    assert spans(secrets.scan(more, ledger)) == {**expected, 7: [("assign", 0, 15)]} and scanned() == 5
    changed = (*secrets.RULES[:2], secrets.Rule("hex", r"[0-9a-f]{30,}", 0, 30))
    assert spans(secrets.scan(more, ledger, changed))[2] == [("access", 0, 20)]
    again = spark.read.parquet(ledger).orderBy("rules").collect()
    assert sum(len(r.rules) for r in again) == 5 * 3 + 5
    assert secrets.scan(docs.limit(0), str(tmp_path / "other")).count() == 0


def documents(spark, sizes):
    """Documents of given word counts by source."""
    rows = [(i, " ".join(["w"] * n), s, None) for i, (s, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)]
    return spark.createDataFrame(rows, SCHEMA)


def test_mix_reaches_targets(spark):
    sizes = {"a": [50 + i % 90 for i in range(700)], "b": [5] * 10, "c": [i % 40 for i in range(500)], None: [1, 2, 3000]}
    docs = documents(spark, sizes)
    plan = mix_plan(docs, shard_words=9000).collect()
    total = sum(map(sum, sizes.values()))
    # b and c stop at three times their size; a and the null source (both of weight 1) share the rest, and the latter stops too.
    most = {s: 3 * sum(n) for s, n in sizes.items()}
    target = {"b": most["b"], "c": most["c"], None: most[None], "a": total - most["b"] - most["c"] - most[None]}
    if most["c"] > total:
        pytest.fail("the sizes of this test do not fill source c")
    taken, shards = Counter(), Counter()
    for r in plan:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sum(sizes[r.source])
        assert r.taken == len(r.shards) * r.size <= 3 * r.size
        taken[r.source] += r.taken
        shards.update(r.shards)
    assert all(abs(taken[s] - target[s]) <= 50 for s in sizes)
    assert len(shards) == -(-total // 9000)
    again = mix_plan(docs.repartition(7), shard_words=9000).collect()
    assert {(r.doc_id, tuple(r.shards)) for r in plan} == {(r.doc_id, tuple(r.shards)) for r in again}
    mixed = mix(docs, shard_words=9000)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.shards) for r in plan if r.shards})


def test_mix_fills_up_around_long_documents(spark):
    """The quota of a source is met although one document is half as long as all others."""
    sizes = {"a": [400] * 400 + [80_000], "b": [100] * 4800}
    docs = documents(spark, sizes)
    for seed in range(4):
        taken = Counter()
        for r in mix_plan(docs, weights=(1, 5), seed=seed).collect():
            taken[r.source] += r.taken
            target = {"a": 120_000, "b": 600_000}[r.source]
            assert r.target == pytest.approx(target)
        assert 0 <= 120_000 - taken["a"] < 400 and 0 <= 600_000 - taken["b"] < 100, seed


def test_mix_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_plan(empty).count() == mix(empty).count() == 0
    silent = spark.createDataFrame([(1, None, "a", None), (2, "", "b", None), (None, " \n", None, None)], SCHEMA)
    assert [(r.size, r.taken, r.target) for r in mix_plan(silent).collect()] == [(0, 0, 0.0)] * 3
    repeated = spark.createDataFrame([(1, "a b c", "a", None)] * 9, SCHEMA)
    assert {(r.taken, r.target) for r in mix_plan(repeated).collect()} == {(3, 27.0)}
