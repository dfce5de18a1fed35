"""Page text, hard negatives and tokenizer alignment against plain re-computations."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagevitals.llm import dom, hard_negatives, page_text, token_alignment

PAGES = "page_id long, url string, html string, text string, host string"


def extract(spark, pages, **options):
    rows = [(i, url, html, "own", "own") for i, (url, html) in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, PAGES).repartition(3), **options).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def test_marked_parts_of_a_page_go(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body class="no-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class="cookie-bar">We use cookies</div><article><header><h1>Head &amp; &eacute;l</h1></header><p>One <b>two<br>three<p>four&nbsp; five</p>
    <ul><li>a<li>b</ul><table><tr><td>c<td>d</table><aside>Aside</aside><span class="ad">Buy</span><form>Mail <input></form><script>var a = "</p>";</script></article>
    <section id="comments"><article class="comment">Nice!</article></section><footer>&copy;</footer>"""
    text = extract(spark, [("http://a.example/1", page), (None, None), ("http://a.example/2", ""), ("x", "plain <i>text</i> &lt;b> &am"), ("x", "<p>" * 3000 + "deep")])
    assert text == {0: "Head & él\n\nOne two three\n\nfour five\n\na\n\nb\n\nc\n\nd", 1: "", 2: "", 3: "plain text <b> &am", 4: "deep"}


def test_a_template_without_marks_is_learned_from_the_other_pages_of_its_host(spark):
    page = lambda i, extra="": f"<title>Story {i}</title><div class=top>Daily News</div><div class=x{i}>{extra}<div class=body><h2>Story {i}</h2><p>Words of {i}</p><p>Shared by two</p></div></div><div class=end>All rights reserved</div>"
    pages = [("http://news.example/%d" % i, page(i, "<p>Only here</p>" if i == 3 else "").replace("Shared by two", "Shared by two" if i < 2 else f"Other {i}")) for i in range(6)]
    text = extract(spark, pages + [("http://single.example/", page(9))])
    assert text[0] == "Story 0\n\nWords of 0\n\nShared by two"
    assert text[3] == "Only here\n\nStory 3\n\nWords of 3\n\nOther 3"
    assert text[6].startswith("Daily News")


def test_copies_of_an_article_are_no_template(spark):
    copy = "<title>Same</title><div><p>The very same words</p></div>"
    others = [("http://a.example/%d" % i, f"<title>Own {i}</title><div><p>Own words {i}</p></div>") for i in range(2)]
    text = extract(spark, [("http://a.example/c%d" % i, copy) for i in range(9)] + others)
    assert set(text.values()) == {"The very same words", "Own words 0", "Own words 1"}


def test_layouts_merge_in_groups_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(page_text, "LAYOUTS", 3)
    pages = [("http://a.example/%d" % i, f"<title>{i}</title><div class=top>Top</div>" + "".join(f"<h{k}>Part {i} {k}</h{k}>" for k in range(1, 7) if i >> k - 1 & 1) + f"<p>Text {i}</p>") for i in range(40)]
    text = extract(spark, pages)
    assert all("Top" not in t and f"Text {i}" in t for i, t in text.items())


def test_trees_are_matched_in_order():
    tree = ["a", [["b", [["x", []]]], ["c", []], ["b", []]]]
    other = ["a", [["c", []], ["b", [["x", []], ["y", []]]]]]
    assert dom.similarity(tree, tree) == 5 and dom.similarity(tree, ["z", []]) == 0
    merged = dom.merge(tree, other)
    for t in (tree, other):
        assert dom.similarity(merged, t) == len(dom.nodes(t))
        assert len(set(dom.places(merged, t))) == len(dom.nodes(t)) and -1 not in dom.places(merged, t)


def test_hard_negatives_equal_a_full_comparison(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(5, 8))
    rows = [(i, int(r.integers(3)), (centres[r.integers(5)] + 0.4 * r.normal(size=8)).tolist()) for i in range(400)]
    rows += [(i, rows[i - 400][1], rows[i - 400][2]) for i in range(400, 420)]
    odd = [(900, None, rows[0][2]), (910, 1, None), (920, 1, [float("nan")] * 8), (930, 1, [None] * 8), (940, 1, []), (950, 1, [0.5, 0.5]), (None, 1, rows[0][2]), (10, 9, rows[3][2])]
    data = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("goals", F.lit("own"))
    for size in (64, 1 << 14):
        found = hard_negatives.mine(data, F.col("vec_id") % 10 == 0, scale=16.0, block_rows=size, block_anchors=17).collect()
        whole = {i: (label, np.floor(16 * np.array(v)).astype(int)) for i, label, v in rows}
        expected = set()
        for anchor in range(0, 420, 10):
            label, v = whole[anchor]
            order = sorted(((-int(w @ v), i) for i, (_, w) in whole.items() if i != anchor))
            for score, positive in [x for x in order if whole[x[1]][0] == label][:5]:
                fit = [x for x in order if whole[x[1]][0] != label and 50 * -score <= 100 * -x[0] <= 95 * -score][:3]
                expected |= {(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i) in enumerate(fit)}
        assert len(found) == len(expected) > 100 and {tuple(x) for x in found} == expected
    assert hard_negatives.mine(data.limit(0), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def texts():
    """Words of several scripts, odd white space, digits, emoji and long runs, all invented."""
    r = random.Random(5)
    parts = ["the ", "tokenization ", "über", " naïve", "中文字", "\n\n", "  ", "\t", "12345 ", "🙂🙂", "don't ", "=====", "<|endoftext|>", "<s>", "Ωmega ", "\x00", "é", " "]
    return {i: "".join(r.choices(parts, k=r.randint(1, 60))) for i in range(80)} | {100: None, 101: "", 102: " ", 103: "a▁b", 104: "x" * 20_000, 105: "same words", 106: "same words"}


def test_tokenizers_are_aligned_as_a_plain_merge_does(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    plain = {chr(b): b for b in [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]}
    byte = plain | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain.values())}
    a_bytes = lambda i: bytes(byte[c] for c in a_model.id_to_token(i))
    b_bytes = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()

    groups = {}
    for key, text in texts.items():
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        spelled = {b"".join(map(a_bytes, a)), b"".join(map(b_bytes, b))}
        groups[key], i, j = [], 0, 0
        while text and spelled == {(" " + text).encode()} and i < len(a):
            left, right, x, y = a_bytes(a[i]), b_bytes(b[j]), i + 1, j + 1
            while len(left) != len(right):
                if len(left) < len(right):
                    left, x = left + a_bytes(a[x]), x + 1
                else:
                    right, y = right + b_bytes(b[y]), y + 1
            groups[key].append((a[i:x], b[j:y]))
            i, j = x, y
    assert groups[103] == [] and groups[104]
    links = {key: [(a, b) for x, y in g for a in x for b in y] for key, g in groups.items()}
    count = Counter(pair for found in links.values() for pair in set(found))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)

    data = spark.createDataFrame([(k, t, "own") for k, t in texts.items()], "doc_id long, text string, pair string").repartition(4)
    found = {r.doc_id: r for r in token_alignment.align(data, keep_groups=True).collect()}
    assert len(found) == len(texts)
    for key, g in groups.items():
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        row = found[key]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links[key]))
        assert row.n_best == sum(count[x] == most[x[0]] for x in links[key]) and row.count_sum == sum(count[x] for x in links[key])
        assert row.groups == written and row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if written else "")
    assert token_alignment.align(data.limit(0)).count() == 0


def test_the_size_of_merge_pieces_changes_nothing(texts, monkeypatch):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    whole = token_alignment._align_part([t or "" for t in texts.values()], *paths, True)
    monkeypatch.setattr(token_alignment, "LINKS", 3)
    monkeypatch.setattr(token_alignment.common_ends, "__defaults__", (5,))
    assert token_alignment._align_part([t or "" for t in texts.values()], *paths, True) == whole


def test_common_ends_are_found_in_pieces_of_any_size():
    r = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(r.integers(1, 60, r.integers(0, 40))) for _ in range(2))
        both = np.intersect1d(a, b)
        for piece in (1, 2, 7, 100):
            i, j = token_alignment.common_ends(a, b, piece)
            assert (a[i - 1] == both).all() and (b[j - 1] == both).all() and len(i) == len(both)
