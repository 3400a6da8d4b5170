"""Toxicity scores from boosted trees over dense text features.

The word list is learned: words and word beginnings that labelled toxic texts
hold far more often than others.  Trees then weigh how densely such words occur,
how near they are to a second-person pronoun, and how much of the text is
capitals, exclamation and disguised words.  An isotonic fit on rows that the
trees have not seen turns their margin into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.common import small_batches, stored
from riverbed.session import ship_package
from riverbed.sources.tables import read_table

# Labelled texts that the word list, the trees and the calibration are fitted on, at most.
MAX_LABELLED = 20_000
# Entries of the learned word list, at most; texts and odds an entry needs.
MAX_TERMS = 20_000
MIN_TEXTS = 4
MIN_ODDS = 2.0
FOLDS = 4
TREES = 20
NEAR = 5
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("""you your yours yourself ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre
    vos tú ti usted ustedes vosotros tus""".split())
WORD = re.compile(r"[^\W\d_]+")
# Letters with a digit or symbol between them, as in id1ot or st*pid.
DISGUISED = re.compile(r"[^\W\d_][@$!*013457]+[^\W\d_]")
BEGINNINGS = (4, 5, 6)
FEATURES = "array<double>"


def terms(word: str) -> list[str]:
    """The word and its beginnings, which are marked with a trailing dash."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


class Lexicon:
    """Log odds of each term, from counts of toxic and other texts per fold.

    A text that the counts come from is scored without its own fold's counts.
    """

    def __init__(self, counts: dict[str, tuple], totals: tuple) -> None:
        def odds(without: int | None) -> dict[str, float]:
            use = [f for f in range(FOLDS) if f != without]
            of = lambda row, kind: sum(row[kind * FOLDS + f] for f in use)
            base = math.log((of(totals, 1) + 1) / (of(totals, 0) + 1))
            found = {t: math.log((of(c, 1) + .5) / (of(c, 0) + .5)) - base for t, c in counts.items() if of(c, 1) >= MIN_TEXTS - 1}
            return {t: w for t, w in found.items() if w >= MIN_ODDS}

        self.odds = {f: odds(f) for f in (None, *range(FOLDS))}
        self.words: dict = defaultdict(dict)

    def weights(self, words: list[str], fold: int | None) -> np.ndarray:
        known, odds = self.words[fold], self.odds[fold]
        if len(known) > 500_000:
            known.clear()
        for w in words:
            if w not in known:
                known[w] = max(odds.get(t, 0.0) for t in terms(w))
        return np.fromiter(map(known.__getitem__, words), float, len(words))


def features(text: str, lexicon: Lexicon, fold: int | None = None) -> list[float]:
    """Densities per word or character; all zero for a text without words."""
    words = WORD.findall(text.lower())
    if not words:
        return [0.0] * 9
    weights = lexicon.weights(words, fold)
    hits = np.flatnonzero(weights)
    near = 0
    if len(hits):
        spoken = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON], int)
        if len(spoken):
            after = np.searchsorted(spoken, hits)
            gap = np.minimum(np.abs(hits - spoken[np.maximum(after - 1, 0)]), np.abs(spoken[np.minimum(after, len(spoken) - 1)] - hits))
            near = int((gap <= NEAR).sum())
    n, chars = len(words), len(text)
    top = np.sort(weights[hits])[::-1]
    return [len(hits) / n, float(weights.sum()) / n, float(top[0]) if len(top) else 0.0, float(top[1]) if len(top) > 1 else 0.0,
            math.log1p(float(weights.sum())), near / n, sum(map(str.isupper, text)) / chars,
            (text.count("!") + text.count("?")) / chars, len(DISGUISED.findall(text)) / n]


def _featured(docs: DataFrame, lexicon: Lexicon, keep: str) -> DataFrame:
    """``docs`` (columns of ``keep``, fold, text) with ``features`` for fold and text."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n = batch.num_columns
            rows = [features(t or "", shared.value, f) for f, t in
                    zip(batch.column(n - 2).to_pylist(), batch.column(n - 1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n - 2], pa.array(rows, pa.list_(pa.float64()))],
                                             names=[*batch.schema.names[:n - 2], "features"])

    return docs.mapInArrow(of, f"{keep}, features {FEATURES}")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label and fold that hold a term, summed per batch; the empty term counts texts."""
    for batch in batches:
        counts: Counter = Counter()
        for toxic, fold, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            slot = toxic * FOLDS + fold
            held = {t for w in set(WORD.findall((text or "").lower())) for t in terms(w)}
            counts.update((t, slot) for t in held | {""})
        yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in counts], pa.string()), pa.array([s for _, s in counts], pa.int32()),
                                          pa.array(counts.values(), pa.int64())], names=["term", "slot", "n"])


def _learn_lexicon(rows: DataFrame) -> Lexicon:
    counts = rows.select("toxic", "fold", "text").mapInArrow(_count_terms, "term string, slot int, n long")
    slots = [F.sum(F.when(F.col("slot") == s, F.col("n")).otherwise(0)).alias(f"s{s}") for s in range(2 * FOLDS)]
    toxic, other = (sum((F.col(f"s{k * FOLDS + f}") for f in range(FOLDS)), F.lit(0)) for k in (1, 0))
    table = counts.groupBy("term").agg(*slots).withColumn("toxic", toxic).where(F.col("toxic") >= MIN_TEXTS) \
        .orderBy(F.col("term") != "", F.desc(F.col("toxic") / (other + 1)), "term").limit(MAX_TERMS + 1)
    found = {r[0]: tuple(r)[1:1 + 2 * FOLDS] for r in table.collect()}
    return Lexicon(found, found.pop("", (0,) * 2 * FOLDS))


def held_out(doc_id: Column) -> Column:
    """Rows that no fit may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text, learning from the labelled ones that are not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are left out).
    At most ``MAX_LABELLED`` labelled texts are used, picked by a hash of their
    id.  Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` per row.
    Texts that are null or have no words get the score of a text without any
    sign of toxicity.  The word list keeps the ``MAX_TERMS`` terms with the highest
    odds.  With fewer than ``FOLDS`` texts of a label the scores are not calibrated.
    If no text, or only a held-out one, has one of the labels, every score is the
    share of toxic labels, or 0 if there are none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, MAX_LABELLED / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit("pick")), F.lit(1_000_000)) < int(share * 1_000_000))
    # Folds are dealt within each label, so a rare one is in as many of them as it can be.
    dealt = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")) % FOLDS
    # The bound on labelled rows is what allows the broadcast.
    rows = texts.join(F.broadcast(picked.limit(2 * MAX_LABELLED).withColumn("fold", dealt)), "doc_id").select("toxic", "fold", "text")
    rows = stored(rows, "labelled-texts")
    lexicon = _learn_lexicon(rows)
    train = stored(_featured(rows.select("toxic", "fold", F.col("fold").alias("f"), "text"), lexicon, "toxic int, fold int"), "labelled-features")
    train = train.select(F.col("toxic").cast("double").alias("label"), "fold", array_to_vector("features").alias("features")).coalesce(6)
    seen = {(r[0], r[1]): r[2] for r in train.groupBy("label", F.col("fold") == 0).count().collect()}
    scored = _featured(texts.select("doc_id", F.lit(None).cast("int").alias("fold"), "text"), lexicon,
                       f"doc_id {docs.schema[id_col].dataType.simpleString()}")
    if {(0.0, False), (1.0, False)} <= seen.keys():
        trees = GBTClassifier(maxIter=TREES, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=1).fit(train.where("fold > 0"))
        margin = vector_to_array("rawPrediction")[1]
        scored = trees.transform(scored.withColumn("features", array_to_vector("features"))).withColumn("margin", margin)
        score = 1 / (1 + F.exp(-2 * F.col("margin")))
        if {(0.0, True), (1.0, True)} <= seen.keys():
            fitted = trees.transform(train.where("fold = 0")).select("label", margin.alias("margin"))
            curve = IsotonicRegression(featuresCol="margin", predictionCol="level").fit(fitted)
            scored = curve.transform(scored.select("doc_id", "margin"))
            # A trace of the margin keeps the order among texts on one step of the curve.
            score = 0.99 * F.col("level") + 0.01 * score
        scored = scored.withColumn("score", score)
    else:
        total = sum(seen.values())
        scored = scored.withColumn("score", F.lit(sum(n for (label, _), n in seen.items() if label) / total if total else 0.0))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_toxicity(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))


def without_toxic_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Corpus stage: documents predicted to be toxic go.

    Verdicts are matched by id: rows without one stay, and of rows that share an
    id all go if one does."""
    found = score_toxicity(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"])).where("predicted = 1").select("doc_id")
    return docs.join(found.distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
