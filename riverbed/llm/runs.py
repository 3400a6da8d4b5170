"""Periodic runs of words: text that repeats one phrase over and over.

An enhanced suffix array finds them.  Suffixes are ranked by prefix doubling,
and the ranks of every round are kept: two positions agree on the next 2^t words
if their ranks of round t are equal, which gives common prefixes of suffixes, and
common stretches before two positions, in a few steps.

A square is a phrase that occurs twice in a row.  The last square of period p in
a run starts where the suffixes i and i + p agree on exactly p words, so both lie
in one LCP interval of depth p, in different children.  For each border between
two children, the suffixes of the smaller side look up whether the one p words
on, or p words back, stands in the other side.  Each square found is then moved
left as long as it stays a square, and squares that end up as the same stretch
are one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.common import as_bytes, small_batches
from riverbed.session import ship_package

# A run repeats its phrase this many times at least and is this many words long.
MIN_REPEATS = 4
MIN_WORDS = 6
# Texts are searched together up to this many words; a longer one is searched alone.
GROUP_WORDS = 1 << 17
# Suffixes looked up in one step.
STEP = 1 << 20
RUN = "struct<start: long, length: long, period: long>"


def ranked_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and the ranks by the first 1, 2, 4, ... symbols.

    The last symbol must occur nowhere else.  The last of the rank arrays has no
    ties, so it is the inverse of the suffix array.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranks, tied, width = [], np.arange(n), 1
    keys = symbols[order]
    current = np.empty(n, np.int32)
    while True:
        # ``tied`` holds the places in ``order`` whose suffixes were not told apart before.
        new = np.ones(len(tied), bool)
        new[1:] = (keys[1:] != keys[:-1])
        group = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        current = current.copy()
        current[order[tied]] = group
        ranks.append(current)
        alone = new & np.append(new[1:], True)
        tied, group = tied[~alone], group[~alone]
        if not len(tied):
            return order, ranks
        suffixes = order[tied]
        keys = group.astype(np.int64) * n + current[np.minimum(suffixes + width, n - 1)]
        place = np.argsort(keys, kind="stable")
        order[tied], keys = suffixes[place], keys[place]
        width *= 2


def _bounds(lcp: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border ``at``, the last border before it that is lower and the
    first one after it that is not higher."""
    depth = lcp[at]
    least = [lcp]
    while 2 << (len(least) - 1) < len(lcp):
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    left, right = at.copy(), at + 1
    for level in range(len(least) - 1, -1, -1):
        size, low = 1 << level, least[level]
        # Borders left - size .. left - 1 all reach the depth: pass them.
        found = (left >= size) & (low[np.maximum(left - size, 0)] >= depth)
        left = np.where(found, left - size, left)
        found = (right + size <= len(lcp)) & (low[np.minimum(right, len(low) - 1)] > depth)
        right = np.where(found, right + size, right)
    return left - 1, right


def find_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Start and period of the last square of every run, and the ranks."""
    order, ranks = ranked_suffixes(symbols)
    n = len(order)
    a, b = order[:-1].copy(), order[1:].copy()
    lcp = np.zeros(n, np.int32)
    for t in range(len(ranks) - 2, -1, -1):
        same = ranks[t][np.minimum(a, n - 1)] == ranks[t][np.minimum(b, n - 1)]
        same &= (a < n) & (b < n)
        a, b = a + (same << t), b + (same << t)
        lcp[1:] += same.astype(np.int32) << t
    border = np.flatnonzero(lcp)
    if not len(border):
        return border, border, ranks
    left, right = _bounds(lcp, border)
    # Suffixes left .. border - 1 stand on one side, border .. right - 1 on the other.
    small_left = border - left <= right - border
    low, size = np.where(small_left, left, border), np.where(small_left, border - left, right - border)
    other, other_end = np.where(small_left, border, left), np.where(small_left, right, border)
    starts, periods, ends = [], [], np.cumsum(size)
    inverse, at = ranks[-1], 0
    while at < len(border):
        until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + STEP)))
        part = slice(at, until)
        which = np.repeat(np.arange(at, until), size[part])
        inside = np.arange(len(which)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        suffix, depth = order[low[which] + inside], lcp[border[which]]
        for ahead in (depth, -depth):
            partner = suffix + ahead
            found = (partner >= 0) & (partner < n)
            place = inverse[np.where(found, partner, 0)]
            found &= (place >= other[which]) & (place < other_end[which])
            starts.append(np.minimum(suffix, partner)[found])
            periods.append(depth[found])
        at = until
    return np.concatenate(starts), np.concatenate(periods), ranks


def find_runs(texts: list[list[bytes]], min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs in each list of words, by start and then period."""
    symbols, starts = [], [0]
    for words in texts:
        # Every text has its own symbols and one that ends it, so no match leaves it.
        known = dict.fromkeys(words)
        for i, w in enumerate(known, starts[-1]):
            known[w] = i
        symbols.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        symbols.append(np.array([starts[-1] + len(words)]))
        starts.append(starts[-1] + len(words) + 1)
    begin, period, ranks = find_squares(np.concatenate(symbols)) if texts else (np.zeros(0, int), np.zeros(0, int), [])
    end = begin + 2 * period
    for t in range(len(ranks) - 2, -1, -1):
        back = begin - (1 << t)
        same = (back >= 0) & (ranks[t][np.maximum(back, 0)] == ranks[t][np.maximum(back + period, 0)])
        begin = np.where(same, back, begin)
    # A phrase written twice is also a period of the same stretch: the smallest stays.
    order = np.lexsort((period, end, begin))
    begin, end, period = begin[order], end[order], period[order]
    first = np.ones(len(begin), bool)
    first[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    first &= end - begin >= np.maximum(min_words, min_repeats * period)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    text = np.searchsorted(starts, begin[first], side="right") - 1
    for k, b, e, p in zip(text.tolist(), begin[first].tolist(), end[first].tolist(), period[first].tolist(), strict=True):
        found[k].append((b - starts[k], e - b, p))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that only repeat a run's phrase."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, int)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run that repeats its phrase most often; of equal ones the first, then the shortest phrase."""
    return min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and words of texts, as many at a time as may be searched together."""
    ids, texts, held = [], [], 0
    for batch in small_batches(batches, 64):
        for doc_id, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
            words = text.split()
            if texts and held + len(words) > GROUP_WORDS:
                yield ids, texts
                ids, texts, held = [], [], 0
            ids.append(doc_id)
            texts.append(words)
            held += len(words) + 1
    if texts:
        yield ids, texts


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_repeats: int = MIN_REPEATS,
                  min_words: int = MIN_WORDS) -> DataFrame:
    """The runs of every text and the text without their repetitions.

    Words are separated by ASCII white space.  Returns ``doc_id``, ``runs`` (start
    word, length and period, by start), ``longest`` (the run with most
    repetitions, null without runs) and ``collapsed`` (the kept words, joined by
    single spaces).  Null and empty texts have no runs and an empty
    ``collapsed``; rows that repeat or lack an id each keep a row of their own.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        as_run = lambda r: dict(zip(("start", "length", "period"), r, strict=True)) if r else None
        for ids, texts in _groups(batches):
            runs = find_runs(texts, min_repeats, min_words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array([[as_run(r) for r in found] for found in runs], pa.list_(run)),
                 pa.array([as_run(strongest(found)) for found in runs], run),
                 pa.array([b" ".join(collapse(w, found)) for w, found in zip(texts, runs, strict=True)], pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "longest", "collapsed"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(search, f"doc_id {kind}, runs array<{RUN}>, longest {RUN}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: number of runs, the strongest run, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = F.col("longest")
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
