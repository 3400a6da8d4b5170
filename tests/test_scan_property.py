"""keyed_scan equals a brute-force scan whatever the chunk size and however
the input is partitioned."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riverbed.operators.running import running_items
from riverbed.operators.scan import Concat, Prefix, Shift, Suffix, keyed_scan, seq_chunk


def brute(rows):
    df = pd.DataFrame(rows, columns=["k", "seq", "v", "s"]).drop_duplicates("seq")
    out = {}
    for _, g in df.groupby("k", dropna=False, sort=False):
        g = g.sort_values("seq")
        vals, strs, seqs = g["v"].tolist(), g["s"].tolist(), g["seq"].tolist()
        for i, seq in enumerate(seqs):
            before = [x for x in vals[:i + 1] if x is not None and x == x]
            after = [x for x in vals[i + 1:] if x is not None and x == x]
            text = [x for x in strs[:i + 1] if x is not None]
            out[seq] = (sum(before) if before else None, i + 1, min(before) if before else None,
                        min(after) if after else None,
                        seqs[i - 1] if i > 0 else None, seqs[i + 1] if i + 1 < len(seqs) else None,
                        "|".join(text))
    return out


@pytest.mark.parametrize("seed,chunk,parts", [(1, 3, 1), (2, 5, 7), (3, 1000, 3), (4, 2, 4)])
def test_scan_matches_brute_force(spark, seed, chunk, parts):
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, 121):
        k = "hot" if rnd.random() < 0.35 else rnd.choice([None, "a", "b", "c", "d"])
        v = None if rnd.random() < 0.15 else rnd.randint(-50, 50)
        s = None if rnd.random() < 0.1 else rnd.choice(["x", "y", "", "zz"])
        rows.append((k, seq, v, s))
        if rnd.random() < 0.1:
            rows.append((k, seq, v, s))  # a replayed copy
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, seq long, v long, s string") \
        .repartition(parts, F.rand(seed))
    out = keyed_scan(df, ["k"], ["seq"],
                     [Prefix("sum", "sum", F.col("v")), Prefix("n", "count", F.lit(1)),
                      Prefix("mn", "min", F.col("v")), Suffix("next_min", "min", F.col("v")),
                      Shift("prev", F.col("seq"), -1), Shift("nxt", F.col("seq"), +1),
                      Concat("txt", F.col("s"), "|")],
                     seq_chunk("seq", chunk), ["seq"])
    got = {r.seq: (r["sum"], r.n, r.mn, r.next_min, r.prev, r.nxt, r.txt) for r in out.collect()}
    assert got == brute(rows)


def test_joined_texts_are_built_after_the_last_sort_and_shuffle(spark, capsys):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("seq"), F.col("id").cast("string").alias("s"))
    keyed_scan(df, ["k"], ["seq"], [Concat("txt", F.col("s"), "+")], seq_chunk("seq", 10), ["seq"]).explain()
    plan = capsys.readouterr().out
    last = plan.index("SortMergeJoin")
    for step in ("Exchange", "Sort ", "Window"):
        assert last < plan.index(step)


def test_items_so_far_do_not_depend_on_blocks_or_on_where_earlier_rows_end(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("ab"), n, rnd.choice(["x", "y", "z", "", None])) for n in range(60)]
    place, seen, want, known = {}, {}, {}, {}
    numbered = []
    for k, n, s in rows:
        if n == 25:
            place, known = {}, {k: list(v) for k, v in seen.items()}
        place[k] = place.get(k, 0) + 1
        seen.setdefault(k, []).extend([] if s is None else [s])
        want[n] = ("|".join(seen[k]), [(x, seen[k].count(x)) for x in dict.fromkeys(seen[k])])
        numbered.append((k, n, place[k], s))
    schema = "k string, n long, place long, s string"
    first = running_items(spark.createDataFrame(numbered[:25], schema), ["k"], "place", "s", "|", "txt", "counts", block=4)
    old = spark.createDataFrame([(k, "|".join(v), [(x, v.count(x)) for x in dict.fromkeys(v)]) for k, v in known.items()],
                                "k string, txt string, counts array<struct<x:string,n:bigint>>") \
        .withColumn("counts", F.map_from_entries("counts"))
    then = running_items(spark.createDataFrame(numbered[25:], schema), ["k"], "place", "s", "|", "txt", "counts", old, block=4)
    both = first.unionByName(then).select("n", "txt", F.map_entries("counts").alias("entries"))
    assert {r.n: (r.txt, [tuple(e) for e in r.entries]) for r in both.collect()} == want
