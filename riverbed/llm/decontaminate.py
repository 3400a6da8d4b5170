"""Finding benchmark passages in documents by q-gram counting and alignment.

A passage of ``m`` characters that occurs with at most ``e`` edits shares at
least ``m + 1 - q * (e + 1)`` of its q-grams with the text, all on diagonals
(text position minus passage position) at most ``e`` away from each other.  The
shared q-grams are counted per passage and band of diagonals; bands overlap by
half, so one of them holds the whole match.  Bands that reach the bound are
aligned within the band, and only those within the edit budget are reported.

Short passages have no edit budget: they are found where they stand letter for
letter as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import as_bytes, small_batches
from riverbed.session import ship_package
from riverbed.sources.tables import read_table

Q = 8
ERROR_RATE = 0.1
# Passages of fewer characters are short ones.
MIN_CHARS = 40
# Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 8_000_000
# Bytes of a document handled at a time; longer ones are read in overlapping pieces.
PIECE = 1 << 20

# A-Z become a-z, ASCII punctuation and white space become spaces, so offsets stay.
FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 48 or 58 <= c <= 64 or 91 <= c <= 96 or 123 <= c <= 127 else c
             for c in range(256))
MATCHES = "doc_id long, item_id long, start long, end long, edits int"


def grams(text: bytes) -> np.ndarray:
    """The q-gram at each position, its eight bytes read as one number."""
    n = max(0, len(text) - Q + 1)
    return np.ndarray((n,), "<u8", text, 0, (1,)).copy() if n else np.zeros(0, np.uint64)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and how often each occurs."""
    values = np.sort(values)
    start = np.flatnonzero(np.diff(values, prepend=-1))
    return values[start], np.diff(np.append(start, len(values)))


@dataclass
class Passages:
    """Benchmark passages with an index of their q-grams.

    Those that are ``short`` get a space on either side, as do the documents, so
    that they match whole words only."""

    ids: list[int]
    texts: list[bytes]
    short: bool = False

    def __post_init__(self) -> None:
        if self.short:
            self.texts = [b" " + t.strip() + b" " for t in self.texts]
        self.size = np.array([len(t) for t in self.texts])
        self.budget = (self.size * (0 if self.short else ERROR_RATE)).astype(int)
        self.least = self.size + 1 - Q * (self.budget + 1)
        self.step = 2 * self.budget + 2
        codes = [grams(t) for t in self.texts]
        item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        at = np.concatenate([np.arange(len(c)) for c in codes])
        code = np.concatenate(codes)
        order = np.argsort(code, kind="stable")
        self.item, self.at = item[order], at[order]
        self.codes, self.first, self.count = np.unique(code[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)

    def bands(self, text: bytes) -> list[tuple[int, int]]:
        """(passage, first diagonal) of each band with enough shared q-grams."""
        codes = grams(text)
        at = np.flatnonzero(self.seen[self._slot(codes)])
        found = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        real = self.codes[found] == codes[at]
        at, found = at[real], found[real]
        n = self.count[found]
        entry = np.repeat(self.first[found] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item = self.item[entry]
        diagonal = np.repeat(at, n) - self.at[entry]
        band = (diagonal + self.size.max()) // self.step[item] + 1
        hits = np.concatenate([band, band - 1]) * len(self.ids) + np.concatenate([item, item])
        key, total = counted(hits)
        key = key[total >= self.least[key % len(self.ids)]]
        if len(key):
            # Frequent q-grams meet many times; each place in the passage counts once.
            on = np.flatnonzero(np.isin(hits, key))
            places, _ = counted(hits[on] * self.size.max() + self.at[entry[on % len(entry)]])
            key, total = counted(places // self.size.max())
        band, item = np.divmod(key, len(self.ids))
        full = total[:len(key)] >= self.least[item]
        return [(int(i), int((b - 1) * self.step[i] - self.size.max())) for b, i in zip(band[full], item[full], strict=True)]


def align(passage: np.ndarray, text: np.ndarray, low: int, width: int, budget: int, anchored: bool = False) -> tuple[int, int]:
    """Fewest edits of the passage against text on diagonals ``low`` to
    ``low + width``, and where in the text that match ends.

    The match may start anywhere on the band, or only on its first diagonal if
    ``anchored``.  A band that is over ``budget`` everywhere is left early.
    """
    at = np.arange(width + 1)
    padded = np.zeros(len(passage) + width + 1, np.int16) - 1
    a, b = max(0, low), min(len(text), low + len(padded))
    if b > a:
        padded[a - low:b - low] = text[a:b]
    cost = at.copy() if anchored else np.zeros(width + 1, int)
    for i, c in enumerate(passage):
        new = cost + (padded[i:i + width + 1] != c)
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(new - at) + at
        if i % 8 == 7 and cost.min() > budget:
            break
    best = int(cost.argmin())
    return int(cost[best]), low + best + len(passage)


def occurrences(text: bytes, passages: Passages) -> list[tuple[int, int, int, int]]:
    """(passage, start, end, edits) of each benchmark passage in a folded text."""
    if passages.short:
        return _short_occurrences(text, passages)
    return _matches(text, passages)


def _short_occurrences(text: bytes, passages: Passages) -> list[tuple[int, int, int, int]]:
    """As ``occurrences``; passages too short for a q-gram must be the whole text."""
    whole = b" " + text.strip() + b" "
    at = len(text) - len(text.lstrip())
    tiny = [(i, at, at + len(whole) - 2, 0) for i, t in enumerate(passages.texts) if t == whole] if 2 < len(whole) < Q else []
    return tiny + [(item, start, end - 2, 0) for item, start, end, _ in _matches(b" " + text + b" ", passages)]


def _matches(text: bytes, passages: Passages) -> list[tuple[int, int, int, int]]:
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    overlap = int((passages.size + 4 * passages.step).max())
    for at in range(0, max(1, len(text)), PIECE):
        piece = text[at:at + PIECE + overlap]
        chars = np.frombuffer(piece, np.uint8).astype(np.int16)
        for item, low in passages.bands(piece):
            passage = np.frombuffer(passages.texts[item], np.uint8).astype(np.int16)
            edits, end = align(passage, chars, low, 2 * int(passages.step[item]), int(passages.budget[item]))
            if edits <= passages.budget[item] and end <= len(piece) + edits:
                end = min(end, len(piece))
                budget = int(passages.budget[item])
                _, back = align(passage[::-1], chars[:end][::-1], 0, budget, len(passage), anchored=True)
                hit = (edits, at + max(0, end - back), at + end)
                # One match can reach the bound in two bands and two pieces.
                near = next((k for k in found if k[0] == item and abs(k[1] - hit[2]) <= budget), (item, hit[2]))
                found[near] = min(found.get(near, hit), hit)
    return [(item, start, end, edits) for (item, _), (edits, start, end) in sorted(found.items())]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size, whatever its own size."""
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                             (F.length(text_col) < MIN_CHARS).alias("short")).where(F.length("text") > 0)
    for short, total in sorted(items.groupBy("short").agg(F.sum(F.octet_length("text"))).collect()):
        n = -(-total // BLOCK_BYTES)
        for block in range(n):
            rows = items.where((F.col("short") == short) & (F.pmod(F.xxhash64("text"), F.lit(n)) == block)).collect()
            if rows:
                yield Passages([r.id for r in rows], [r.text.encode().translate(FOLD) for r in rows], short)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id") -> DataFrame:
    """Every place where a document holds a benchmark passage.

    One row per match: ``doc_id``, ``item_id``, ``start`` and ``end`` (byte
    offsets in the document) and ``edits``.  Letter case and the choice of
    punctuation don't count as edits; up to a tenth of the passage's bytes
    may.  Passages under ``MIN_CHARS`` characters must occur without edits and
    as whole words, and those under six bytes as the whole text.  Documents
    without a match, null and empty texts give no row, nor do passages without
    a letter or digit among the short ones.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    out = spark.createDataFrame([], MATCHES)
    for passages in _blocks(benchmark, item_col, "text"):
        shared = spark.sparkContext.broadcast(passages)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in small_batches(batches):
                rows = [(d, known.ids[i], start, end, edits)
                        for d, t in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True)
                        for i, start, end, edits in occurrences(t.translate(FOLD), known)]
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                kinds = [pa.int64()] * 4 + [pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 names=["doc_id", "item_id", "start", "end", "edits"])

        out = out.union(texts.mapInArrow(search, MATCHES))
    return out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_matches(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                             read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Corpus stage: documents that hold a benchmark passage go.

    Matches are known by id: rows without one stay, and of rows that share an id
    all go if one does."""
    found = benchmark_matches(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return docs.join(found.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
