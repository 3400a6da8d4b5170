"""Toxicity scores on held-out rows; the texts and insults are made up for the test."""

import random
import zlib

from riverbed.llm.toxicity import score_toxicity


def corpus(n):
    rng = random.Random(2)
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(20, 120))
        toxic = int(rng.random() < 0.2)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgle", "vrimpel", "krunx" + rng.choice(plain)]))
        docs.append((i, " ".join(words), "x"))
        labels.append((i, toxic))
    return docs, labels


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = corpus(1500)
    odd = [(5000, None, "x"), (5001, "", None), (5002, "12 !!", "x"), (5003, "word " * 100_000, "x"), (None, "zorgle you", "x"), docs[0]]
    df = spark.createDataFrame(docs + odd, "doc_id long, text string, features string")
    lab = spark.createDataFrame([*labels, (7000, 1), (5000, None), (None, 1), (3, 7)], "doc_id long, toxic int")
    rows = score_toxicity(df, lab).collect()
    assert len(rows) == len(docs) + len(odd)
    truth = dict(labels)
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
    test = [r for r in rows if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in test) >= 0.97 * len(test)
    assert all(r.predicted == 0 for r in rows if r.doc_id in (5000, 5001, 5002, 5003))


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, none).collect()] == [0.0, 0.0]
    assert score_toxicity(docs.limit(0), none).count() == 0
