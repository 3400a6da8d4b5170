"""SimHash near-duplicates of texts, linked through anchor points of a covering code.

Each text gets a 64-bit SimHash of its word shingles.  Two fingerprints are
linked when they differ in at most three bits, so in one of their 32-bit halves
they differ in at most one.  The anchors of a half are the words of a perfect
one-error-correcting code: every half lies within one bit of an anchor, and a
half one bit away from it lies within two bits of the same anchor.  Sending each
fingerprint to all anchors within two bits therefore brings every linked pair
together, and only the fingerprints at one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import as_bytes, connected_components, small_batches, stored
from riverbed.session import ship_package
from riverbed.sources.tables import read_table

MAX_BITS = 3
SHINGLE_WORDS = 3
# Fingerprints at one anchor that one task compares at a time; beyond it the
# anchor's fingerprints are compared in pairs of blocks.
BLOCK = 65_536


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    A-Z count as a-z, words are separated by ASCII white space, a text with
    fewer words than a shingle is one shingle, and one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(42)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 16_384):
        part = hashes[at:at + 16_384]
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every row."""
    ship_package(docs.sparkSession)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            fps = np.array([fingerprint(t, shingle) for t in as_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(of, "doc_id long, fp long")


def _code_tables() -> tuple[np.ndarray, np.ndarray]:
    """For the Hamming code of length 31 with one free bit on top: the
    syndrome of each value of each byte, and per syndrome the flips of at most
    two bits that lead to a code word (short rows repeat their first flip)."""
    label = [*range(1, 32), 0]
    syndromes = np.zeros((4, 256), np.uint8)
    for byte in range(4):
        for value in range(256):
            for bit in range(8):
                if value >> bit & 1:
                    syndromes[byte, value] ^= label[8 * byte + bit]
    flips = []
    for s in range(32):
        one = 1 << (s - 1) if s else 0
        two = [1 << (i - 1) | 1 << ((i ^ s) - 1) for i in range(1, 32) if s and i < i ^ s]
        flips.append([one, one | 1 << 31, *two])
    width = max(map(len, flips))
    return syndromes, np.array([f + f[:1] * (width - len(f)) for f in flips], np.uint64)


SYNDROMES, FLIPS = _code_tables()


def anchors(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within two bits of either half, as (anchor, fingerprint) pairs."""
    keys, members = [], []
    for half in range(2):
        x = fps >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)
        parts = x.astype("<u4").view(np.uint8).reshape(-1, 4)
        syndrome = np.bitwise_xor.reduce([SYNDROMES[i][parts[:, i]] for i in range(4)], axis=0)
        reach = x[:, None] ^ FLIPS[syndrome]
        first = np.ones(reach.shape, bool)
        first[syndrome == 0, 2:] = False
        keys.append((reach | np.uint64(half << 32))[first])
        members.append(np.broadcast_to(fps[:, None], reach.shape)[first])
    return np.concatenate(keys), np.concatenate(members)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, members = anchors(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(members.view(np.int64))],
                                         names=["anchor", "fp"])


def stars(fps: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Tie the fingerprints that reach each other through links to one of them.

    Each one is compared only with those not reached yet, so a dense group of
    copies takes few comparisons and gives one pair per member.
    """
    left, out = fps, []
    while len(left) > 1:
        root, todo, left = left[0], [left[0]], left[1:]
        while todo and len(left):
            near = np.bitwise_count(left ^ todo.pop()) <= max_bits
            if near.any():
                todo.extend(left[near])
                out.extend((int(x), int(root)) for x in left[near])
                left = left[~near]
    return out


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by group; the last group of a batch waits for the next."""
    kept = np.zeros((2, 0), np.int64)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(rows[0])) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, rows.shape[1])
        several = ends - starts > 1
        pairs = [p for a, b in zip(starts[several], ends[several], strict=True)
                 for p in stars(np.unique(rows[1, a:b]).view(np.uint64))]
        table = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], names=["u", "v"])

    for batch in batches:
        rows = np.hstack([kept, np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(2)])])
        last = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
        kept = rows[:, last:]
        if last:
            yield linked(rows[:, :last])
    if kept.shape[1]:
        yield linked(kept)


def _in_blocks(reached: DataFrame, block: int) -> DataFrame:
    """Give each anchor's rows a group number; an anchor with more than
    ``block`` fingerprints becomes one group per pair of its blocks."""
    busy = stored(reached.groupBy("anchor").count().where(F.col("count") > block), "busy-anchors")
    if busy.isEmpty():
        return reached.select(F.col("anchor").alias("grp"), "fp")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / block).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("n")).cast("int")
    split = reached.join(busy, "anchor", "left").withColumn("n", blocks).withColumn("own", own)
    other = split.select("anchor", "fp", "n", "own", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
    pair = F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other"))
    return other.select(F.when(F.col("n") == 1, F.col("anchor")).otherwise(pair).alias("grp"), "fp")


def linked_fingerprints(fps: DataFrame, block: int = BLOCK) -> DataFrame:
    """``node`` and ``root`` for each distinct fingerprint that has a link;
    fingerprints with one root reach each other through links."""
    ship_package(fps.sparkSession)
    reached = fps.select("fp").distinct().mapInArrow(_to_anchors, "anchor long, fp long")
    links = _in_blocks(reached, block).repartition("grp").sortWithinPartitions("grp") \
        .mapInArrow(_link, "u long, v long")
    return connected_components(links)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, block: int = BLOCK) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in the group.  Null and empty texts
    have fingerprint zero and form a group like any other; rows without an id
    stay in the result but never name a group that has ids.  Other columns are
    ignored.
    """
    fps = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    owners = fps.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = linked_fingerprints(fps, block)
    named = owners.join(roots, owners.fp == roots.node, "left") \
        .select("fp", "first", F.coalesce("root", "fp").alias("root"))
    named = stored(named, "fingerprint-groups")
    groups = named.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = named.join(groups, "root").select("fp", "component_id")
    return fps.join(classes, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                          "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Corpus stage: of each near-duplicate group only the smallest id stays,
    with all rows that share it.  Rows without an id stay too."""
    gone = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(gone.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
