"""Deleting long byte strings that repeat anywhere in a corpus.

The texts are cut by content (prefix-free parsing): a phrase starts wherever a
hash of the next bytes hits a trigger, so equal passages are cut alike.  The
distinct phrases form the dictionary, the order in which texts use them the
parse, and both together decide which strings repeat:

* A string that holds a phrase found nowhere else in the corpus can't repeat.
  That settles nearly all ordinary text.
* If a phrase and all that a string starting in it can reach occurs again, all
  strings that start in the phrase repeat.  That settles the inside of copies,
  one row per phrase instead of one per byte.
* What is left starts near the edge of a copy.  These strings are compared one
  by one, with each other and with one stand-in for every repeated phrase.

Only equality up to ``length`` bytes matters here, so strings are ordered by
hash, not by letter.  Texts are handled in chunks.  A chunk sends its hashes,
each once, to buckets by value; the bucket answers which ones other places have
too.  A passage that a third of all texts share is one entry per chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riverbed.session import ship_package
from riverbed.sources.tables import read_table

LENGTH = 200
# Bytes that a trigger looks at; one position in 32 is one on average, so that
# nearly every string of 200 bytes holds a whole phrase.
TRIGGER = 8
# Bytes of text in a chunk, and of all text per bucket of hashes.
CHUNK_BYTES, BUCKET_BYTES = 1_000_000, 8_000_000
MIN_BUCKETS = 64
MESSAGE = "chunk long, bucket int, keys binary, many binary"
ANSWER = "chunk long, step int, bucket int, flags binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
FAR = np.iinfo(np.int64).max


class Parse:
    """Phrases of one text: where they start and end, the hash of each phrase
    between two triggers, and the hash of all that strings starting in it reach
    (0 where a text's end cuts either short)."""

    def __init__(self, data: bytes, length: int) -> None:
        self.data, self.length = data, length
        n = len(data)
        codes = np.ndarray((max(0, n - TRIGGER + 1),), "<u8", data, 0, (1,)) if n >= TRIGGER else np.zeros(0, np.uint64)
        cuts = np.flatnonzero(codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(59) == 0)
        led = len(cuts) > 0 and cuts[0] == 0
        self.starts = cuts if led else np.append(0, cuts)
        self.ends = np.append(self.starts[1:], n)
        a, b = self.starts.tolist(), self.ends.tolist()
        m = len(a)
        self.phrase, self.reach = np.zeros(m, np.uint64), np.zeros(m, np.uint64)
        first = 0 if led else 1
        inner = range(first, m - 1)
        if len(inner):
            self.phrase[first:m - 1] = np.fromiter(map(xxh64_intdigest, [data[a[i]:b[i] + TRIGGER] for i in inner], repeat(1)), np.uint64, len(inner))
            full = [i for i in inner if b[i] + length - 1 <= n]
            self.reach[full] = np.fromiter(map(xxh64_intdigest, [data[a[i]:b[i] + length - 1] for i in full], repeat(2)), np.uint64, len(full))

    def open(self, alone: np.ndarray, settled: np.ndarray, tied: np.ndarray) -> np.ndarray:
        """Starts of strings to compare one by one: not in ``settled`` phrases,
        without a phrase that stands ``alone``, and from phrases ``tied`` to the
        next one only those that end before it does."""
        after = np.where(alone, self.ends + TRIGGER, FAR)
        after = np.append(np.minimum.accumulate(after[::-1])[::-1][1:], FAR)
        last = np.minimum(np.minimum(self.ends, len(self.data) - self.length + 1), after - self.length)
        last = np.where(tied, np.minimum(last, np.append(self.ends[1:], FAR) + np.array([TRIGGER - self.length])), last)
        count = np.where(settled, 0, np.maximum(last - self.starts, 0))
        return np.repeat(self.starts - np.cumsum(count) + count, count) + np.arange(count.sum())

    def strings(self, starts: np.ndarray) -> np.ndarray:
        data, length = self.data, self.length
        return np.fromiter(map(xxh64_intdigest, [data[s:s + length] for s in starts.tolist()], repeat(3)), np.uint64, len(starts))


def _texts(chunk: pa.Table) -> tuple[list, list[bytes]]:
    """Ids and texts of a chunk in an order that every pass repeats."""
    rows = sorted(zip(chunk.column("doc_id").to_pylist(), chunk.column("text").cast(pa.binary()).to_pylist(), strict=True),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1] or b""))
    return [r[0] for r in rows], [r[1] or b"" for r in rows]


def _message(chunk: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """The chunk's different keys, cut into buckets by their top bits."""
    keys, count = np.unique(keys, return_counts=True)
    cuts = np.searchsorted(keys, np.arange(buckets, dtype=np.uint64) << np.uint64(65 - buckets.bit_length()))
    ends = np.append(cuts[1:], len(keys))
    some = np.flatnonzero(ends > cuts)
    many = count.astype(np.uint32)
    return pa.table({"chunk": np.full(len(some), chunk), "bucket": some.astype(np.int32),
                     "keys": pa.array([keys[cuts[b]:ends[b]].tobytes() for b in some], pa.binary()),
                     "many": pa.array([many[cuts[b]:ends[b]].tobytes() for b in some], pa.binary())})


def _answer(step: int):
    """Per key of a bucket, twice the number of its places, plus one in the first chunk that has it."""
    def of(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("chunk")
        parts = [np.frombuffer(k, np.uint64) for k in bucket.column("keys").to_pylist()]
        many = np.frombuffer(b"".join(bucket.column("many").to_pylist()), np.uint32)
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        total = np.minimum(np.add.reduceat(many[order].astype(np.int64), first), 2 ** 31 - 1)
        flags = np.repeat(2 * total, np.diff(np.append(first, len(keys)))).astype(np.uint32)
        flags[first] += 1
        back = np.empty_like(flags)
        back[order] = flags
        ends = np.cumsum([len(p) for p in parts])
        return pa.table({"chunk": bucket.column("chunk"), "step": np.full(len(parts), step, np.int32), "bucket": bucket.column("bucket"),
                         "flags": pa.array([back[e - len(p):e].tobytes() for e, p in zip(ends, parts, strict=True)], pa.binary())})
    return of


def _flags(answers: pa.Table, step: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The answer for each key, and whether the key stands there for the first time in the chunk."""
    rows = sorted((b, f) for s, b, f in zip(*(answers.column(c).to_pylist() for c in ("step", "bucket", "flags")), strict=True) if s == step)
    flags = np.frombuffer(b"".join(f for _, f in rows), np.uint32)
    _, first, at = np.unique(keys, return_index=True, return_inverse=True)
    return flags[at] if len(keys) else flags, first[at] == np.arange(len(keys))


def _phrase_keys(parses: list[Parse]) -> np.ndarray:
    keys = np.concatenate([np.zeros(0, np.uint64), *(x for p in parses for x in (p.phrase, p.reach))])
    return keys[keys > 0]


def _open_strings(parses: list[Parse], answers: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, the phrases settled as repeated and the starts to compare one by one."""
    flags, first = _flags(answers, 1, _phrase_keys(parses))
    at = 0
    for p in parses:
        found = []
        for keys in (p.phrase, p.reach):
            has = np.flatnonzero(keys)
            flag, new = np.zeros(len(keys), np.uint32), np.zeros(len(keys), bool)
            flag[has], new[has] = flags[at:at + len(has)], first[at:at + len(has)]
            at += len(has)
            found += [flag, new]
        phrase, _, reach, new = found
        settled, stands_in = reach > 3, (reach & 1 > 0) & new
        # If the next phrase occurs only in this setting, no string outside it can match one that holds both.
        tied = settled & (np.append(phrase[1:], 0) >> 1 == reach >> 1)
        yield settled, p.open((p.phrase > 0) & (phrase < 4), settled & ~stands_in, tied)


def removed_bytes(repeated: np.ndarray, length: int) -> np.ndarray:
    """Which bytes the strings that start at ``repeated`` places cover."""
    total = np.cumsum(repeated)
    total[length:] -= total[:-length].copy()
    return total > 0


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                    chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also
    starts anywhere else, in the same text or another.

    Returns per row ``doc_id``, ``n_bytes`` of the text in UTF-8, ``n_removed``,
    ``n_spans`` (unbroken removed stretches) and ``kept_sha256`` of what is
    left.  All copies go, the first one too; matches never cross texts.  Null
    texts count as empty, and rows with the same id are separate texts.
    """
    ship_package(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks = max(1, -(-total // chunk_bytes))
    buckets = max(MIN_BUCKETS, 1 << (total // BUCKET_BYTES).bit_length())
    texts = docs.select(F.pmod(F.xxhash64(id_col), F.lit(chunks)).alias("chunk"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def phrases(chunk: pa.Table) -> pa.Table:
        return _message(chunk.column("chunk")[0].as_py(), _phrase_keys([Parse(t, length) for t in _texts(chunk)[1]]), buckets)

    def strings(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        parses = [Parse(t, length) for t in _texts(chunk)[1]]
        keys = [p.strings(starts) for p, (_, starts) in zip(parses, _open_strings(parses, answers), strict=True)]
        return _message(chunk.column("chunk")[0].as_py(), np.concatenate(keys), buckets)

    def clean(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        ids, data = _texts(chunk)
        parses = [Parse(t, length) for t in data]
        found = list(_open_strings(parses, answers))
        flags, _ = _flags(answers, 2, np.concatenate([p.strings(starts) for p, (_, starts) in zip(parses, found, strict=True)]))
        rows, at = [], 0
        for doc, p, (settled, starts) in zip(ids, parses, found, strict=True):
            own = flags[at:at + len(starts)] > 3
            at += len(starts)
            if not own.any() and not settled.any():
                rows.append((doc, len(p.data), 0, 0, hashlib.sha256(p.data).hexdigest()))
                continue
            repeated = np.repeat(settled, p.ends - p.starts)
            repeated[starts[own]] = True
            gone = removed_bytes(repeated, length)
            kept = np.frombuffer(p.data, np.uint8)[~gone]
            rows.append((doc, len(p.data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        kinds = [pa.int64()] * 4 + [pa.string()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    by_chunk = texts.groupBy("chunk")
    known = by_chunk.applyInArrow(phrases, MESSAGE).groupBy("bucket").applyInArrow(_answer(1), ANSWER)
    compared = by_chunk.cogroup(known.groupBy("chunk")).applyInArrow(strings, MESSAGE)
    answers = known.union(compared.groupBy("bucket").applyInArrow(_answer(2), ANSWER))
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(clean, RESULT)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the long strings that repeat."""
    return without_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
