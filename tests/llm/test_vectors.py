"""Vector links against all pairs."""

import math

import numpy as np

from riverbed.llm import vectors


def plain(rows):
    usable = {}
    for i, label, v in rows:
        if i is not None and label is not None and v and all(c is not None and math.isfinite(c) for c in v) and any(v):
            usable[i] = (label, np.array(v) / np.linalg.norm(v))
    ids = sorted(usable)
    links = {i: 0 for i, _, _ in rows}
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, a in enumerate(ids):
        for b in ids[:k]:
            (la, x), (lb, y) = usable[a], usable[b]
            if la == lb and len(x) == len(y) and x @ y >= 0.98:
                links[a] += 1
                links[b] += 1
                p, q = sorted((find(a), find(b)))
                root[q] = p
    return {i: (links[i], find(i) if i in root else i) for i in links if i is not None}


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CLUSTER_ROWS", 150)
    rng = np.random.default_rng(3)
    rows = []
    for label, groups in ((1, 40), (2, 5)):
        for _ in range(groups):
            centre = rng.normal(size=32)
            for _ in range(int(rng.integers(1, 12)) if label == 1 else 60):
                rows.append((len(rows), label, (centre + rng.normal(size=32) * 0.08).tolist()))
    rows += [(len(rows) + i, 1, rng.normal(size=32).tolist()) for i in range(300)]
    odd = [None, [], [0.0] * 32, [None] * 32, [math.nan] + [1.0] * 31, [math.inf] * 32, [1e-200] * 32, [1e200] * 32, [1.0] * 3, rows[0][2], rows[0][2]]
    rows += [(len(rows) + i, 1, v) for i, v in enumerate(odd)] + [(99_999, None, rows[0][2]), (None, 1, rows[0][2])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, unit string")
    want = plain([(i, x, [c / 1e200 for c in v] if v == [1e200] * 32 else [1.0] * 32 if v == [1e-200] * 32 else v) for i, x, v in rows])
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(df).collect() if r.vec_id is not None}
    assert len(got) == len(want)
    assert got == want, [(i, got[i], want[i]) for i in want if got[i] != want[i]][:10]
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0
