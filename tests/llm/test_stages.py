"""Corpus stages on small tables with clashing columns and rows without an id; the texts are made up for the test."""

import random

from riverbed.llm.decontaminate import without_benchmark_texts
from riverbed.llm.line_dedup import without_repeated_lines
from riverbed.llm.simhash import keep_one_per_group
from riverbed.llm.toxicity import score_toxicity, without_toxic_texts
from tests.tables import write

DOCS = "doc_id long, text string, n_chars long, lines_removed string, score string"
PLAIN = ["river", "harbour", "lantern", "orchard", "window", "market", "winter", "garden", "letter", "bridge"]


def prose(rng, extra=()):
    words = rng.choices(PLAIN, k=40)
    for w in extra:
        words[rng.randrange(40)] = w
    return " ".join(words)


def toxic_corpus(n, bad):
    rng = random.Random(8)
    return [(i, prose(rng, ["grumblefool", "you", "snarkhead"] * 2 if i < bad else ())) for i in range(n)]


def test_few_toxic_labels_still_tell_texts_apart(spark):
    rows = toxic_corpus(60, 8)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 8)) for i, _ in rows], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert min(got[i] for i in range(8)) > max(got[i] for i in range(8, 60))


def test_toxic_and_benchmark_texts_go(spark, tmp_path):
    rows = toxic_corpus(120, 30)
    passage = "The ferry leaves at noon from the old stone pier, and nobody has ever seen it come back before the lamps are lit."
    docs = [(i, t, len(t), "own", None) for i, t in rows] + [(None, rows[0][1], 1, None, None), (500, f"Some words. {passage} More.", 1, None, None),
                                                            (None, passage, 1, None, None), (501, None, None, None, None)]
    write(spark, str(tmp_path), "labels", [(i, int(i < 30)) for i, _ in rows], "doc_id long, toxic int")
    write(spark, str(tmp_path), "benchmark", [(1, passage)], "item_id long, text string")
    df = spark.createDataFrame(docs, DOCS)
    left = without_toxic_texts(spark, df, str(tmp_path))
    assert left.columns == df.columns
    assert sorted(r.doc_id or -1 for r in left.collect()) == [-1, -1, *range(30, 120), 500, 501]
    assert {r.doc_id for r in df.collect()} - {r.doc_id for r in without_benchmark_texts(spark, df, str(tmp_path)).collect()} == {500}


def test_line_stage_keeps_other_columns_and_blank_crlf_lines(spark):
    text = "One line that is here.\r\n\r\nAnother line.\r\n\r\nA third.\r\n"
    df = spark.createDataFrame([(1, text, len(text), "own", None), (2, "x\r\n\r\ny\r\n\r\nz", 9, None, None)], DOCS)
    got = without_repeated_lines(spark, df, "")
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, df.collect()))


def test_one_text_of_a_group_stays(spark):
    rng = random.Random(9)
    text = prose(rng)
    rows = [(4, text), (2, text), (2, text), (None, text), (7, prose(rng))]
    df = spark.createDataFrame([(i, t, 1, None, None) for i, t in rows], DOCS)
    assert sorted(r.doc_id or 0 for r in keep_one_per_group(spark, df, "").collect()) == [0, 2, 2, 7]
