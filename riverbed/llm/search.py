"""Ranked search: the documents that match each query text best.

A document's score is the sum, over the query's terms, of the term's weight (rare
terms weigh more) times how often the document holds it, damped for long texts.

Documents are scored in batches, each with its own small inverted index.  A query's
terms are taken one at a time, the rarest first, and every document met gets an
accumulator.  Once the terms still to come cannot lift a new document to the k-th
best score so far, no accumulators are created any more; those that exist are
updated to the end, so every score that counts is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.common import as_bytes, small_batches, stored
from riverbed.session import ship_package
from riverbed.sources.tables import read_table

BEST = 50
# Bytes of query text that one pass over the documents serves.
BLOCK_BYTES = 2_000_000
# The best documents of a query are first picked within this many parts of the corpus.
PARTS = 256
# A-Z become a-z and all other ASCII characters but digits become spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
FOUND = "item_id long, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text: stretches of letters, digits and non-ASCII characters."""
    return text.translate(FOLD).split()


@dataclass
class Queries:
    """Query texts as lists of term numbers; ``weights`` are known once the documents are counted."""

    ids: list[int | None]
    slots: dict[bytes, int]
    terms: list[np.ndarray]
    weights: np.ndarray | None = None

    def weigh(self, holders: np.ndarray, documents: int) -> None:
        """Set the weights from the number of documents that hold each term, and put rare terms first."""
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        self.terms = [t[np.argsort(holders[t], kind="stable")] for t in self.terms]


class Ranking:
    """The best ``k`` documents of one query so far, by score and then by id, null last."""

    def __init__(self, k: int) -> None:
        self.k, self.score = k, np.zeros(0, np.int64)
        self.doc_id, self.no_id = self.score, np.zeros(0, bool)

    @property
    def least(self) -> int:
        """A document below this score is not among the best."""
        return int(self.score[-1]) if len(self.score) == self.k else 1

    def add(self, score: np.ndarray, doc_id: np.ndarray, no_id: np.ndarray) -> None:
        score, doc_id, no_id = (np.concatenate(x) for x in ((self.score, score), (self.doc_id, doc_id), (self.no_id, no_id)))
        first = np.lexsort((doc_id, no_id, -score))[:self.k]
        self.score, self.doc_id, self.no_id = score[first], doc_id[first], no_id[first]


@dataclass
class Index:
    """What each term adds to the score of the documents of one batch that hold it."""

    size: int
    terms: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    gains: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, damping: np.ndarray, per_doc: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> Index:
        doc = np.repeat(np.arange(len(damping)), per_doc)
        gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * damping[doc]))
        order = np.argsort(terms, kind="stable")
        found, starts = np.unique(terms[order], return_index=True)
        gains = gains[order]
        most = np.maximum.reduceat(gains, starts) if len(starts) else gains
        return cls(len(damping), found, np.append(starts, len(terms)), doc[order], gains, most)

    def scores(self, terms: np.ndarray, best: Ranking) -> np.ndarray:
        """Each document's score for a query; 0 for those that cannot be among its best."""
        total = np.zeros(self.size, np.int64)
        at = np.searchsorted(self.terms, terms)
        at = at[self.terms[np.minimum(at, len(self.terms) - 1)] == terms] if len(self.terms) else at[:0]
        to_come, creating = np.cumsum(self.most[at][::-1])[::-1], True
        for i, most in zip(at.tolist(), to_come.tolist(), strict=True):
            docs, gains = self.docs[self.starts[i]:self.starts[i + 1]], self.gains[self.starts[i]:self.starts[i + 1]]
            if creating:
                least = best.least
                if most >= least and np.count_nonzero(total) >= best.k:
                    least = max(least, int(np.partition(total, -best.k)[-best.k]))
                creating = most >= least
            if not creating:
                known = total[docs] > 0
                docs, gains = docs[known], gains[known]
            total[docs] += gains
        return total


def _term_counts(texts: DataFrame, queries: Queries) -> DataFrame:
    """Per document with any term: its number of terms, and how often it holds each query term."""
    shared = texts.sparkSession.sparkContext.broadcast(queries.slots)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, held = [], []
            for text in as_bytes(batch.column(1)):
                words = terms_of(text)
                found = Counter(map(shared.value.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                held.append(found)
            ends = pa.array(np.cumsum([0, *map(len, held)]), pa.int32())
            terms = pa.array([t for found in held for t in found], pa.int32())
            counts = pa.array([n for found in held for n in found.values()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, terms),
                                              pa.ListArray.from_arrays(ends, counts)], names=["doc_id", "n", "terms", "counts"])

    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0")


def _best_rows(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(texts: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark = texts.sparkSession
    counted = stored(_term_counts(texts, queries), "term-counts")
    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    # One row per query term at most.
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders = np.zeros(len(queries.slots), np.int64)
    holders[held["term"].to_numpy()] = held["count"].to_numpy()
    queries.weigh(holders, documents)
    shared = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        best = [Ranking(k) for _ in known.ids]
        for batch in batches:
            ids, no_id = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(zero_copy_only=False)
            terms, counts = batch.column(2), batch.column(3)
            index = Index.of(batch.column(1).to_numpy(), terms.value_lengths().to_numpy(), terms.flatten().to_numpy(),
                             counts.flatten().to_numpy(), known.weights)
            for wanted, mine in zip(known.terms, best, strict=True):
                scores = index.scores(wanted, mine)
                good = np.flatnonzero(scores >= mine.least)
                if len(good):
                    mine.add(scores[good], ids[good], no_id[good])
        items = [i for i, mine in zip(known.ids, best, strict=True) for _ in mine.score]
        doc_id, no_id, score = (np.concatenate([getattr(mine, c) for mine in best]) for c in ("doc_id", "no_id", "score"))
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(doc_id, mask=no_id), pa.array(score)],
                                         names=["item_id", "doc_id", "score"])

    damping = F.expr(f"50 + (50 * n * CAST({documents} AS DECIMAL(20))) div {length}")
    return counted.select("doc_id", damping.alias("damping"), "terms", "counts").mapInArrow(search, FOUND)


def _blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of bounded size, whatever their number."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // BLOCK_BYTES)
    for block in range(n):
        wanted: dict[int | None, set[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == block).collect():
            wanted.setdefault(row.item_id, set()).update(terms_of((row.text or "").encode()))
        slots = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
        if slots:
            yield Queries(list(wanted), slots, [np.array(sorted(slots[t] for t in terms), np.int64) for terms in wanted.values()])


def best_documents(docs: DataFrame, queries: DataFrame, k: int = BEST, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Equal scores
    are ranked by id, null last.  Query rows that share an id are one query with the
    terms of all of them; a query without terms, or whose terms no document holds,
    gives no row.  Null and empty documents are never found and don't count in the
    statistics; documents that repeat an id are ranked each on its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = spark.createDataFrame([], FOUND)
    for block in _blocks(queries.select(F.col(item_col).cast("long").alias("item_id"), F.col(query_col).alias("text"))):
        found = found.union(_search_block(texts, block, k))
    # A query's candidates come from every task, so they are thinned out part by part.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    thinned = _best_rows(found.withColumn("part", part), ["item_id", "part"], k).drop("part", "rank")
    return _best_rows(thinned, ["item_id"], k).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                          read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def benchmark_neighbours_sql() -> str:
    """DuckDB SQL that scores every document for every item directly."""
    return resources.files("riverbed.llm").joinpath("benchmark_neighbours.sql").read_text(encoding="utf-8")
