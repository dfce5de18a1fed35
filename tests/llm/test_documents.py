"""Whole-document operators against plain re-computations on small invented texts."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagevitals.llm import packing, quality, similarity_join
from pagevitals.llm.similarity_join import keep_distinct, link_similar
from pagevitals.llm.substring_dedup import remove_repeated

SCHEMA = "doc_id long, text string, score string, kept string"


@pytest.fixture(scope="module")
def texts():
    """Random prose, edited copies, shared passages, periodic text and odd rows."""
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 7)))
    out = {i: [word() for _ in range(r.randint(30, 300))] for i in range(40)}
    passage = [word() for _ in range(60)]
    for i in range(40, 100):
        copy = list(out[i % 7])
        for _ in range(r.randint(0, 9)):
            copy[r.randrange(len(copy))] = word()
        out[i] = copy
    for i in range(7, 20):
        at = r.randrange(len(out[i]))
        out[i][at:at] = passage[r.randint(0, 20) : r.randint(40, 60)]
    texts = {i: r.choice([" ", "\n", " \t"]).join(w) for i, w in out.items()}
    return texts | {100: "ha " * 500, 101: "ho hum " * 40, 102: "", 103: None, 104: " \n ", 105: "one two", 106: "ONE  two", 107: texts[3].upper(), 108: "x" * 50_000, 109: "a b"}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "s", None) for i, t in texts.items()] + [(None, "one two", None, None)], SCHEMA).repartition(5)


def words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_repeated_passages_go(documents, texts):
    every = [*texts.items(), (None, "one two")]
    seen = Counter(tuple(w[i : i + 35]) for w in (words(t) for _, t in every) for i in range(len(w) - 34))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated(documents).collect()}
    assert len(found) == len(every)
    for key, text in every:
        w, end, kept = words(text), 0, []
        for i, x in enumerate(w):
            if seen[tuple(w[i : i + 35])] > 1 and i + 35 <= len(w):
                end = i + 35
            if i >= end:
                kept.append(x)
        assert found[key] == (len(w), len(w) - len(kept), " ".join(kept))
    assert remove_repeated(documents.limit(0)).count() == 0


def test_similar_documents_link(documents, texts):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in texts.items():
        w = words((t or "").translate(upper))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(documents).collect()}
    assert found == {i: (len(s), least[i]) for i, s in sets.items()} | {None: (1, None)}
    assert len(set(least.values())) < len(least) - 20
    kept = keep_distinct(documents.union(documents))
    assert kept.columns == documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([i for i in sets if least[i] == i] + [None])
    assert link_similar(documents.limit(0)).count() == keep_distinct(documents.limit(0)).count() == 0


def test_texts_that_share_an_id_are_kept_apart(spark):
    boats, mills = "ten boats came home late last night", "the old mills stand still by the river"
    rows = [(2, mills, None, None), (5, mills, None, None), (5, boats, None, None), (7, boats, None, None)]
    assert {(r.doc_id, r.text) for r in keep_distinct(spark.createDataFrame(rows, SCHEMA)).collect()} == {(2, mills), (5, boats)}


def test_packing_round_trip(documents, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack(documents, capacity=256).collect()
    found = {(p.doc_id, p.piece): (p.start, p.length, p.ids_crc32) for p in pieces}
    expected = {}
    for key, text in [*texts.items(), (None, "one two")]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for i in range(0, len(ids), 256):
            part = np.array(ids[i : i + 256], "<u4")
            expected[key, i // 256] = (i, len(part), zlib.crc32(part.tobytes()))
    assert found == expected and len(pieces) == len(expected)
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 256 and len(ends) <= 1.05 * sum(ends.values()) / 256 + 1
    assert packing.pack(documents.limit(0)).count() == 0


@pytest.mark.parametrize("lengths", [[], [1], [2048] * 3, [1000, 1024] * 50, [700, 600, 740] * 400, list(range(1, 2049))])
def test_packing_of_lengths(lengths):
    lengths = np.array(lengths, np.int64)
    sequence, offset = packing.pack_lengths(lengths, 2048)
    used = np.bincount(sequence, lengths, minlength=1) if len(lengths) else np.zeros(1)
    assert used.max() <= 2048 and (used > 0).sum() <= 1.02 * lengths.sum() / 2048 + 2


def test_quality_is_learned_from_text(spark):
    r = random.Random(2)
    prose = lambda: " ".join(r.choice(["the", "river", "ran", "past", "old", "mills", "and", "quiet", "farms"]) for _ in range(r.randint(20, 300)))
    junk = lambda: " | ".join(r.choice(["BUY", "CHEAP", "NOW!!"]) for _ in range(r.randint(20, 200)))
    rows = [(i, junk() if i % 4 == 0 else prose(), "x", None) for i in range(400)] + [(900, None, "x", None), (901, "", None, None), (None, prose() + junk() * 30, "x", None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(3, 1), (5, None), (None, 1), (7, 0)], "doc_id long, quality int")
    network = quality.train(documents, labels)
    scores = quality.score(documents, network)
    assert scores.columns == ["doc_id", "text", "kept", "score"] and scores.count() == len(rows)
    found = {x.doc_id: x.score for x in scores.collect()}
    assert all(0 <= s <= 1 for s in found.values()) and found[900] == found[901]
    assert np.mean([(found[i] > 0.5) == (i % 4 > 0) for i in range(300, 400)]) >= 0.95
    none = quality.train(documents, labels.limit(0))
    assert {round(x.score, 6) for x in quality.score(documents, none).collect()} == {0.5}
    assert quality.score(documents.limit(0), network).count() == 0


def test_frequent_shingles_stand_out_in_many_documents(spark):
    """Rare word sequences count as rare however many documents there are."""
    # Made up for the test: 40 words per document that no other document holds.
    words = F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.hash("id", i).cast("string"))
    rows = spark.range(200_000).select(F.concat_ws(" ", words).alias("text"))
    assert np.median(similarity_join._frequency_classes(rows, 5).value) <= 3


def test_shortened_ngrams_never_hide_what_two_sets_share():
    """Two n-grams of a set that look alike once shortened still count as two."""
    alike = np.array([7, 7, 9], np.uint32)
    assert similarity_join._shared_first([alike, alike])[0, 1] >= 3
