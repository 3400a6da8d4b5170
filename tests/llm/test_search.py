"""Ranked search against SQL that scores every document, and on small texts."""

import random

import numpy as np
import pytest

from riverbed.llm import search
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_equals_direct_scores(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(search.benchmark_neighbours(spark, data), duck(data), search.benchmark_neighbours_sql())


def test_pruned_scores_equal_full_sums():
    """Documents are made up of letters, so that many scores tie."""
    rng = random.Random(2)
    weights = np.array([900, 700, 400, 90, 10, 0])
    queries = [np.array(sorted(rng.sample(range(6), n))) for n in (1, 2, 4, 6)]
    best = [search.Ranking(5) for _ in queries]
    full: list[list[tuple]] = [[] for _ in queries]
    for block in range(8):
        docs = [{t: rng.randint(1, 9) for t in range(6) if rng.random() < (t + 1) / 8} for _ in range(40)]
        damping = np.array([rng.randint(50, 200) for _ in docs])
        index = search.Index.of(damping, np.array([len(d) for d in docs]), np.array([t for d in docs for t in d], int),
                                np.array([n for d in docs for n in d.values()], int), weights)
        ids = np.array([block * 40 + i ^ 21 for i in range(40)])
        for query, mine, all_scores in zip(queries, best, full, strict=True):
            scores = index.scores(query, mine)
            good = np.flatnonzero(scores >= mine.least)
            mine.add(scores[good], ids[good], np.zeros(len(good), bool))
            all_scores += [(-sum(int(weights[t]) * (10**9 * d[t] // (1000 * d[t] + 20 * int(m))) for t in query.tolist() if t in d), i)
                           for d, m, i in zip(docs, damping, ids.tolist(), strict=True)]
    for mine, all_scores in zip(best, full, strict=True):
        assert list(zip((-mine.score).tolist(), mine.doc_id.tolist(), strict=True)) == sorted(x for x in all_scores if x[0])[:5]


def test_odd_rows(spark, monkeypatch):
    long = "tree " * 200_000
    docs = spark.createDataFrame([(3, "Big tree, big CAT", 1), (1, "big tree big cat", 1), (None, "big tree big cat", 1), (4, None, 1), (5, "", 1),
                                  (6, " .,; ", 1), (7, long, 1), (8, "Ärger mit Äpfeln", 1), (8, "nothing here", 1), (9, "x y z", 1), (10, "x y z", 1)],
                                 "doc_id long, text string, score int")
    items = spark.createDataFrame([(1, "BIG cat"), (1, "tree"), (2, "Ärger"), (3, None), (4, "unheard of"), (5, "ärger"), (None, "tree")], "item_id long, text string")
    for size in (search.BLOCK_BYTES, 5):
        monkeypatch.setattr(search, "BLOCK_BYTES", size)
        got = sorted(((r.item_id or 0, r.rank, r.doc_id) for r in search.best_documents(docs, items).collect()))
        assert [g for g in got if g[0] != 0] == [(1, 1, 1), (1, 2, 3), (1, 3, None), (1, 4, 7), (2, 1, 8)]
        assert [g[2] for g in got if g[0] == 0] == [7, 1, 3, None]
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0
    assert search.best_documents(docs, items, k=1).count() == 3
