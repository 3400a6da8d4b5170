"""Predicted languages on held-out rows; the languages are made up for the test."""

import random
import zlib

import numpy as np

from riverbed.llm import languages

LETTERS = {"aa": "aeiklmnu", "bb": "bdeorstz", "cc": "ɣжчшаеио"}


def corpus(n):
    rng = random.Random(4)
    words = {k: ["".join(rng.choices(v, k=rng.randint(2, 8))) for _ in range(300)] for k, v in LETTERS.items()}
    kinds = rng.choices(list(LETTERS), [6, 3, 1], k=n)
    return [(i, " ".join(rng.choices(words[k], k=rng.randint(3, 80))), k) for i, k in enumerate(kinds)]


def test_held_out_accuracy_and_odd_rows(spark):
    docs = corpus(900)
    odd = [(9000, None, "aa"), (9001, "", "bb"), (9002, "12 %%", None), (9003, docs[0][1] * 3000, None), (None, docs[1][1], None), docs[2]]
    df = spark.createDataFrame([(*r, 0.5) for r in docs + odd], "doc_id long, text string, lang string, score double")
    for most in (languages.MAX_TEXTS, 40):
        rows = languages.identify_languages(df, most).collect()
        assert len(rows) == len(docs) + len(odd)
        truth = {i: k for i, _, k in docs}
        assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
        test = [r for r in rows if r.held_out and r.doc_id in truth]
        assert sum(r.lang_pred == truth[r.doc_id] for r in test) >= 0.98 * len(test)
        got = {r.doc_id: r for r in rows}
        assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (9000, 9001, 9002))
        assert got[9003].lang_pred == docs[0][2] and got[None].lang_pred == docs[1][2]
        assert all(0 <= r.score <= 1 for r in rows)


def test_held_out_rows_teach_nothing(spark):
    rows = [(i, "abc" if zlib.crc32(str(i).encode()) % 5 else "xyz", "one" if zlib.crc32(str(i).encode()) % 5 else "two") for i in range(50)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.lang_pred for r in languages.identify_languages(df).collect()} == {"one"}


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "abc", None), (2, None, "aa")], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in languages.identify_languages(df).collect()} == {("und", 0.0)}
    assert languages.identify_languages(df.limit(0)).count() == 0


def test_batch_scores_equal_single_ngrams(monkeypatch):
    """Each n-gram counts once, also where a long text is cut into parts."""
    rng = np.random.default_rng(1)
    model = languages.LanguageModel(["a", "b"], rng.integers(0, 9, (languages.BUCKETS, 2)).astype(float), np.array([3.0, 1.0]))
    texts = ["Abc, d", "", "x", "word " * 50]
    whole = model.log_odds(texts)
    parts = [np.concatenate(list(languages.gram_buckets(t))) for t in texts]
    direct = [model.prior + sum((model.table[g].astype(float) for g in p), np.zeros(2)) for p in parts]
    assert np.allclose(whole, direct)
    monkeypatch.setattr(languages, "PIECE", 7)
    monkeypatch.setattr(languages, "STEP", 20)
    assert np.allclose(model.log_odds(texts), whole)
