"""Language of texts: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, and every run of characters that are not letters counts as
one space.  Each n-gram of one to four characters falls in one of ``BUCKETS``
counters.  The table of log probabilities, one row per bucket and one column per
language, goes to every task; a batch of texts is then scored by summing the rows
that its n-grams point at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import small_batches
from riverbed.session import ship_package
from riverbed.sources.tables import read_table

# Labelled texts of each language that the counts are taken from, at most (about).
MAX_TEXTS = 5_000
BUCKETS = 1 << 16
SIZES = (1, 2, 3, 4)
# Added to every count, so that an n-gram new to a language does not rule it out.
SMOOTHING = 0.1
UNKNOWN = "und"
# Characters of a text looked at in one step, and n-grams scored in one step.
PIECE = 1 << 18
STEP = 1 << 20
NOT_LETTERS = re.compile(r"[\W\d_]+")
# Odd multipliers that spread n-grams over the buckets.
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """The bucket of every n-gram of a text, repeats included, in parts of bounded size."""
    chars = np.frombuffer(f" {NOT_LETTERS.sub(' ', text.lower()).strip()} ".encode("utf-32-le"), np.uint32)
    for at in range(0, len(chars), PIECE):
        part = chars[at:at + PIECE + SIZES[-1] - 1]
        mixed = np.zeros(len(part), np.uint32)
        for n in SIZES:
            starts = len(part) - n + 1
            if starts > 0:
                mixed = mixed[:starts] + part[n - 1:] * FACTORS[n - 1]
                spread = (mixed ^ (mixed >> np.uint32(15))) * FACTORS[0]
                yield (spread[:PIECE] >> np.uint32(16)).astype(np.int64)


class LanguageModel:
    """``languages`` and the log probability of each bucket (row) in each of them (column)."""

    def __init__(self, languages: list[str], counts: np.ndarray, texts: np.ndarray) -> None:
        smooth = counts + SMOOTHING
        self.languages = languages
        self.table = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)
        self.prior = np.log(texts / texts.sum())

    def log_odds(self, texts: list[str]) -> np.ndarray:
        """Log probability of each text (row) together with each language (column)."""
        total = np.tile(self.prior, (len(texts), 1))
        held, owners, size = [], [], 0
        for i, text in enumerate(texts):
            for part in gram_buckets(text):
                held.append(part)
                owners.append(i)
                size += len(part)
                if size >= STEP:
                    self._add(total, held, owners)
                    held, owners, size = [], [], 0
        if held:
            self._add(total, held, owners)
        return total

    def _add(self, total: np.ndarray, held: list[np.ndarray], owners: list[int]) -> None:
        starts = np.cumsum([0, *map(len, held[:-1])])
        np.add.at(total, owners, np.add.reduceat(self.table[np.concatenate(held)], starts, axis=0, dtype=np.float64))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        odds = self.log_odds(texts)
        odds -= odds.max(axis=1, keepdims=True, initial=-np.inf)
        best = odds.argmax(axis=1)
        return [self.languages[i] for i in best], 1 / np.exp(odds).sum(axis=1)


def learn_languages(texts: DataFrame, max_texts: int = MAX_TEXTS) -> LanguageModel | None:
    """Fit the model on rows of ``doc_id``, ``text`` and ``lang``; null if none has a text and a language.

    About ``max_texts`` texts of each language are counted, picked by a hash of
    their id; how common the languages are is taken from all rows.
    """
    known = texts.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = sorted(known.groupBy("lang").count().collect())
    if not found:
        return None
    languages, sizes = [r[0] for r in found], np.array([r[1] for r in found], float)
    rates = texts.sparkSession.createDataFrame([(r[0], i, min(1.0, max_texts / r[1])) for i, r in enumerate(found)],
                                               "lang string, slot int, rate double")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    picked = known.join(F.broadcast(rates), "lang").where(F.coalesce(draw, F.lit(0.0)) < F.col("rate")).select("slot", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                mine = counts.setdefault(slot, np.zeros(BUCKETS, np.int64))
                for part in gram_buckets(text):
                    mine += np.bincount(part, minlength=BUCKETS)
        for slot, mine in counts.items():
            used = np.flatnonzero(mine)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), slot, np.int32)), pa.array(used.astype(np.int32)), pa.array(mine[used])],
                                             names=["slot", "bucket", "n"])

    table = picked.mapInArrow(count, "slot int, bucket int, n long").groupBy("slot", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((BUCKETS, len(languages)))
    counts[table["bucket"].to_numpy(), table["slot"].to_numpy()] = table["n"].to_numpy()
    return LanguageModel(languages, counts, sizes)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that the model may not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame, max_texts: int = MAX_TEXTS, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Predict the language of every text, learning from the rows that name one and are not held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (the
    probability of that language) per row.  Texts that are null or have no
    letter, and all texts if there is nothing to learn from, are ``und`` with
    score 0.  Rows that repeat or lack an id are scored like any other.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    model = learn_languages(texts.where(~held_out()).where(F.col("text").rlike(r"\p{L}")), max_texts)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(2).to_pylist()
            found, score = shared.value.predict([t or "" for t in texts])
            found = [UNKNOWN if t is None else lang for t, lang in zip(texts, found, strict=True)]
            score[[t is None for t in texts]] = 0
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(score)],
                                             names=["doc_id", "held_out", "lang_pred", "score"])

    kind = f"doc_id {docs.schema[id_col].dataType.simpleString()}, held_out boolean, lang_pred string, score double"
    rows = texts.select("doc_id", held_out().alias("held_out"), F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    if model is None:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(predict, kind)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents."""
    return identify_languages(read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]))
