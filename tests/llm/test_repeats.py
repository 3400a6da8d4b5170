"""Repeated strings against a count of every string."""

import hashlib
import random
from collections import Counter

from riverbed.llm.repeats import without_repeats


def plain(rows, length):
    texts = [(d, (t or "").encode()) for d, t in rows]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for d, t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        kept = bytes(c for i, c in enumerate(t) if i not in gone)
        out.append((d, len(t), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def corpus():
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice(["the ", "er", "on", "é", "an ", "tion ", "x", "qu", "\n"]) for _ in range(n))
    shared = [text(rng.randint(60, 400)) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [text(rng.randint(0, 200))]
        for _ in range(rng.randint(0, 3)):
            s = rng.choice(shared)
            a = rng.randrange(len(s) // 2)
            parts += [s[a:rng.randint(len(s) // 2, len(s))], text(rng.randint(0, 100))]
        rows.append((i, "".join(parts)))
    near = rows[3][1] + text(500)
    for i in range(150, 170):
        at = rng.randrange(len(near))
        rows.append((i, near[:at] + rng.choice(["", "z", "zz"]) + near[at + 1:]))
    return rows


def test_equals_plain_count(spark):
    rows = corpus() + [(200, "a" * 3000), (201, "ab" * 700), (202, None), (203, ""), (204, "short"), (5, corpus()[7][1]), (5, "b" * 200), (None, "c" * 201)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, chunk string")
    for length, chunk in ((200, 20_000), (50, 5_000)):
        got = without_repeats(df, length, chunk_bytes=chunk)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == plain(rows, length)
    assert without_repeats(df.limit(0)).count() == 0
