"""Periodic runs against a direct search of every period."""

import random

from riverbed.llm import runs


def plain_runs(words, repeats=4, least=6):
    """All runs, by comparing the words of each period directly."""
    n, found = len(words), {}
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j - i >= p:
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted(((s, length, p) for (s, length), p in found.items() if length >= max(least, repeats * p)), key=lambda r: (r[0], r[2]))


def plain_collapse(words, found):
    gone = {i for s, length, p in found for i in range(s + p, s + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def made_up(rng):
    words = []
    while len(words) < rng.randint(0, 60):
        phrase = [rng.choice(b"abc").to_bytes() for _ in range(rng.randint(1, 5))]
        words += phrase * rng.randint(1, 7) + phrase[:rng.randint(0, 2)]
    return words


def test_runs_equal_direct_search():
    rng = random.Random(3)
    texts = [[], [b"x"], [b"x"] * 500, [b"a", b"b"] * 100 + [b"a"], *(made_up(rng) for _ in range(600))]
    for repeats, least in ((4, 6), (2, 2)):
        got = runs.find_runs(texts, repeats, least)
        assert got == [plain_runs(t, repeats, least) for t in texts]
        assert all(runs.collapse(t, r) == plain_collapse(t, r) for t, r in zip(texts, got, strict=True))
    assert runs.find_runs(texts[:1]) == [[]] and runs.find_runs([]) == []


def test_strongest_run_compares_exact_ratios():
    assert runs.strongest([(9, 14, 3), (0, 13, 3), (2, 14, 3)]) == (2, 14, 3)
    assert runs.strongest([]) is None


def test_odd_rows(spark):
    long = "ab cd ef " * 60_000
    rows = [(1, None, 0), (2, "", 0), (3, " \n\t ", 0), (4, "a\u00a0b " * 6, 0), (7, "a b " * 6, 0), (None, "x x x x x x", 0), (5, "x x x x x", 0), (5, "x x x x x", 0), (6, long, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(df).collect()))
    assert got == [(0, [(0, 6, 1)], "x"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 6, 1)], "a\u00a0b"),
                   (5, [], "x x x x x"), (5, [], "x x x x x"), (6, [(0, 180_000, 3)], "ab cd ef"), (7, [(0, 12, 2)], "a b")]
    assert runs.periodic_runs(df.limit(0)).count() == 0


def test_digests(spark):
    import hashlib
    df = spark.createDataFrame([(1, "go on " * 4 + "then stop stop stop stop stop stop"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in runs.run_digests(df).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {1: (2, 9, 6, 1, 6000, sha("0,8,2\n9,6,1\n"), sha("go on then stop")), 2: (0, None, None, None, None, sha(""), sha(""))}
