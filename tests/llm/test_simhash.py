"""SimHash groups against a direct comparison of all pairs."""

import random

import xxhash

from riverbed.llm import simhash


def plain_fingerprint(text):
    out, word = [], ""
    for ch in (text or "") + " ":
        if ch in " \t\n\v\f\r":
            out, word = out + [word] if word else out, ""
        else:
            word += ch.lower() if "A" <= ch <= "Z" else ch
    grams = [" ".join(out[i:i + 3]) for i in range(max(1, len(out) - 2))] if out else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fps: dict) -> dict:
    root = {d: d for d in fps}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(fps)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if (fps[a] ^ fps[b]).bit_count() <= 3:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: find(d) for d in ids}


def texts():
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "délta", "eps ilon", "zeta", "eta", "THETA"]
    base = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(12)]
    out = [None, "", " \n\t", "one", "One two", "one  two"]
    for b in base:
        out += [b, b]
        for _ in range(8):
            w = b.split(" ")
            w[rng.randrange(len(w))] = rng.choice(words)
            out.append(" ".join(w))
    return [*out, "word " * 200_000]


def test_groups_equal_all_pairs(spark):
    rows = list(enumerate(texts()))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    want_fp = {i: plain_fingerprint(t) for i, t in rows if i < len(rows) - 1}
    want_fp[len(rows) - 1] = plain_fingerprint("word word word")
    want = groups(want_fp)
    for block in (simhash.BLOCK, 4):
        got = {r.doc_id: r for r in simhash.near_duplicates(df, block=block).collect()}
        assert {d: int(r.fingerprint, 16) for d, r in got.items()} == want_fp
        assert {d: r.component_id for d, r in got.items()} == want


def test_every_linked_pair_shares_an_anchor():
    import numpy as np
    rng = random.Random(1)
    for _ in range(300):
        x = rng.getrandbits(64)
        y = x
        for bit in rng.sample(range(64), 3):
            y ^= 1 << bit
        a, b = (set(simhash.anchors(np.array([v], np.uint64))[0].tolist()) for v in (x, y))
        assert a & b


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c"), (2, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(df).collect()) \
        == [(0, 2), (0, 2), (2, 2), (3, 2)]
    assert sorted(r.doc_id or 0 for r in simhash.keep_one_per_group(spark, df, "").collect()) == [0, 0, 2]
