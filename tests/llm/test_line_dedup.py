"""Line deduplication against a direct search for earlier windows."""

import random

from riverbed.llm.line_dedup import drop_repeated_lines, without_repeated_lines


def plain(rows: list, window: int) -> dict:
    seen, alone, out = set(), set(), {}
    for doc, text in sorted(rows):
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if x.strip(" ")]
        gone = set()
        for k in range(len(full) - window + 1):
            key = tuple(lines[i] for i in full[k:k + window])
            if key in seen:
                gone |= set(range(full[k], full[k + window - 1] + 1))
            seen.add(key)
        for i in full:
            if len(lines[i].split()) >= 8:
                gone |= {i} if lines[i] in alone else set()
                alone.add(lines[i])
        runs = "".join("x" if i in gone else " " for i in range(len(lines)))
        # A blank line between two deleted runs that touch goes with them.
        for k in range(len(full) - 1):
            if runs[full[k]] == "x" and runs[full[k + 1]] == "x":
                gone |= set(range(full[k], full[k + 1]))
        out[doc] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_equals_direct_search(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice(["a", "b", "c", "d", "", "long line of words", "e f"]) for _ in range(rng.randint(1, 14))))
            for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for window in (1, 2, 3):
        got = {r.doc_id: r.text for r in drop_repeated_lines(df, window=window).collect()}
        assert got == plain(rows, window)


def test_odd_rows(spark):
    schema = "doc_id long, text string, runs string, n_chars long"
    rows = [(1, "a\nb\nc", "x", 5), (2, "z\na\nb\nc", "y", 7), (None, "q\nr", None, 3), (4, None, None, None), (5, "", "", 0),
            (6, "same\nrow", "", 8), (6, "same\nrow", "", 8), (7, "x\ny\n" * 30_000, "", 120_000)]
    df = spark.createDataFrame(rows, schema)
    out = without_repeated_lines(spark, df, "")
    assert out.columns == df.columns
    got = sorted((r.doc_id or 0, r.text, r.n_chars) for r in out.collect())
    assert got == [(0, "q\nr", 3), (1, "a\nb\nc", 5), (2, "z", 1), (4, None, None), (5, "", 0), (6, "same\nrow", 8),
                   (6, "same\nrow", 8), (7, "x\ny\n", 4)]
    assert without_repeated_lines(spark, df.limit(0), "").count() == 0


def test_long_lines_match_alone(spark):
    rng = random.Random(4)
    long = [" ".join(f"{x}{k}" for k in range(n)) for x, n in (("p", 8), ("q", 9), ("r", 60), ("s", 7))]
    rows = [(i, "\n".join(rng.choice([*long, "a", "b", "c", "", *(f"own {i} {k}" for k in range(9))]) for _ in range(rng.randint(1, 9))))
            for i in range(60)]
    rows += [(60, long[2]), (61, f"before\n{long[2]}\nafter")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for window in (2, 3):
        got = {r.doc_id: r.text for r in drop_repeated_lines(df, window=window).collect()}
        assert got == plain(rows, window)
        assert (got[60], got[61]) == ("", "before\nafter")
    unspaced = "\u6587" * 40
    df = spark.createDataFrame([(1, f"a\n{unspaced}"), (2, f"{unspaced}\nb")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(df).collect()} == {1: f"a\n{unspaced}", 2: "b"}
