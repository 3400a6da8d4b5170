"""Benchmark passages against a plain edit-distance search."""

import random

import numpy as np

from riverbed.llm import decontaminate as d


def plain_edits(passage: bytes, text: bytes) -> int:
    """Fewest edits of the passage against any part of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage):
        new = [i + 1]
        for j, t in enumerate(text):
            new.append(min(row[j] + (t != c), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def changed(rng, text, n):
    for _ in range(n):
        at = rng.randrange(len(text))
        text = rng.choice([text[:at] + text[at + 1:], text[:at] + "x" + text[at:], text[:at] + "y" + text[at + 1:]])
    return text


def words(rng, n):
    return " ".join("".join(rng.choices(["th", "er", "on", "an", "re", "he", "in"], k=rng.randint(1, 4))) for _ in range(n))


def test_equals_plain_search(spark):
    rng = random.Random(11)
    items = [words(rng, rng.randint(12, 60)) for _ in range(15)]
    docs = []
    for i in range(150):
        text = words(rng, rng.randint(0, 60))
        if i % 3:
            item = rng.choice(items)
            text += " " + changed(rng, item, rng.randint(0, len(item) // 7)).title() + "! " + words(rng, rng.randint(0, 30))
        docs.append((i, text))
    known = d.Passages(list(range(15)), [t.encode().translate(d.FOLD) for t in items])
    want = {(i, k) for i, t in docs for k in range(15)
            if plain_edits(known.texts[k], t.encode().translate(d.FOLD)) <= known.budget[k]}
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = d.benchmark_matches(df, bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want
    assert 50 < len(want) < 120
    for r in rows:
        part = dict(docs)[r.doc_id].encode().translate(d.FOLD)[r.start:r.end]
        assert plain_edits(known.texts[r.item_id], part) <= known.budget[r.item_id]


def test_band_alignment_counts_edits():
    a, b = (np.frombuffer(x, np.uint8).astype(np.int16) for x in (b"kitten sits", b"...sitting sits"))
    assert d.align(a, b, 0, 8, 11)[0] == plain_edits(b"kitten sits", b"...sitting sits")


def test_odd_rows(spark):
    item = "The quick brown fox jumps over the lazy dog, and then it sleeps all day."
    long = "filler words here " * 150_000
    rows = [(1, None, "x"), (2, "", "x"), (3, item, "x"), (3, item, "x"), (None, item, "x"), (5, long + item + long, None),
            (6, item + " " + item, "x"), (7, "clean", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(9, item), (9, item), (8, None), (7, "short"), (None, "")], "item_id long, text string")
    got = {(r.doc_id, r.start) for r in d.benchmark_matches(df, bench).collect()}
    assert got == {(3, 0), (None, 0), (5, len(long)), (6, 0), (6, len(item) + 1)}
    assert d.benchmark_matches(df, bench.limit(0)).count() == 0
    assert d.benchmark_matches(df.limit(0), bench).count() == 0


def test_short_passages_are_found_as_whole_words(spark):
    items = [(1, "What is 7 times 8?"), (2, "Paris"), (3, "heat pump"), (4, "42"), (5, "?!"), (6, ""), (7, None), (8, "Wer rief an, Zoë?")]
    texts = ["Quiz: what is 7 times 8", "paris", "Paris in spring", "A heat pump, a HEAT-PUMP.", "cheat pumps", " 42. ", "room 42",
             "what is 7 times 9", "?!", "", None, "x" * 100 + " wer rief an  zoë", "heat pump"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = d.benchmark_matches(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 1), (1, 2), (3, 3), (3, 3), (5, 4), (11, 8), (12, 3)]
    for r in rows:
        part = texts[r.doc_id].encode()[r.start:r.end].translate(d.FOLD)
        assert r.edits == 0 and part == dict(items)[r.item_id].encode().translate(d.FOLD).strip()
