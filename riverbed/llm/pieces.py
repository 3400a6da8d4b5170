"""SentencePiece encoding with sampled segmentations, and decoding.

A text has many segmentations into pieces of a vocabulary.  They are the paths
of a lattice whose edges are pieces, and a path's probability is the product of
its pieces' probabilities, scaled to sum to one.  ``samples`` different
segmentations are drawn without replacement: each path's log-probability plus
its own Gumbel noise ranks the paths, and the best ones are the sample.

The search never lists the paths.  The noise of a whole set of paths follows
from the set's total probability, so a best-first search starts with all paths,
draws the best one, cuts the rest into sets that leave it at one of its edges,
bounds each by a noise value drawn below its parent's, and goes on with the set
of the highest bound.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import small_batches
from riverbed.session import ship_package
from riverbed.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
# Lattice nodes a worker keeps for words it has met before it starts afresh.
KEPT_NODES = 3_000_000
# Pieces don't cross from letters to other characters or over a line's end.
UNIT = re.compile(r" *(?:[^\W\d_]+|[^\w \n]+|[\d_]+)| +|\n")
SAMPLED = "doc_id long, sample int, ids array<int>, n_pieces int, log_prob double, perturbed double, " \
          "log_inclusion double, exact boolean"
END = -1
# Edges of a path that are looked at first, and more than noise can differ by.
FIRST_LOOK = 256
MOST_NOISE = 45.0


class Vocabulary:
    """The pieces of a SentencePiece model as UTF-8 bytes with log-probabilities.

    A BPE model scores pieces by merge rank only; its pieces get probabilities
    that fall off with the rank, as word frequencies do.
    """

    def __init__(self, path: str) -> None:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        if np.array_equal(scores, np.round(scores)):
            scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 1.0)
        scores -= np.log(np.exp(scores).sum())
        text = self.text = [b""] * n
        codes = []
        for i in plain:
            text[i] = model.id_to_piece(i).replace("▁", " ").encode()
            code = np.zeros(1, np.uint64)
            for byte in text[i]:
                code = rolled(code, np.array([byte], np.uint8))
            codes.append(code[0])
        order = np.argsort(codes)
        self.codes, self.ids, self.scores = np.array(codes)[order], np.array(plain)[order], scores[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.codes >> np.uint64(44)] = True
        self.longest = max(map(len, text))
        self.bytes = np.zeros(256, np.int64)
        for i in range(n):
            if model.is_byte(i):
                byte = int(model.id_to_piece(i)[3:5], 16)
                self.bytes[byte], text[i] = i, bytes([byte])
        self.spelt = np.frombuffer(b"".join(text), np.uint8)
        self.sizes = np.array([len(t) for t in text], np.int32)
        self.begin = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.rare = float(scores.min())

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashed strings are pieces, and their places in ``ids``."""
        at = np.flatnonzero(self.seen[codes >> np.uint64(44)])
        which = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        real = self.codes[which] == codes[at]
        return at[real], which[real]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text that the pieces spell, without the space put before it."""
        ids = np.asarray(ids, np.int32)
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self.begin[ids] - (ends - sizes), sizes)
        at += np.arange(len(at))
        return self.spelt[at].tobytes()[1:].decode("utf-8", "replace")


class Lattice:
    """Piece lattices of the words met so far, joined into flat arrays.

    A node is a byte position in a word.  The edges of a node lie side by side,
    likeliest first, each with the probability of the edges up to it.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        # The arrays have room to spare, so new words don't move the old ones.
        self._upto, self._log_p = np.zeros(1 << 16, np.float32), np.zeros(1 << 16, np.float32)
        self._piece, self._to = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32)
        self._first = np.zeros(1 << 16, np.int64)
        self.clear()

    def clear(self) -> None:
        self.start: dict[str, int] = {}
        self.nodes = self.edges = 0
        self._show()

    def _show(self) -> None:
        """Point the public arrays at the part in use."""
        self.upto, self.log_p = self._upto[:self.edges], self._log_p[:self.edges]
        self.piece, self.to = self._piece[:self.edges], self._to[:self.edges]
        self.first = self._first[:self.nodes + 1]

    def _edges(self, text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Node, length, piece and score of every piece in the words; a character
        without a piece, and the rest of one, goes byte by byte."""
        live, code = np.arange(len(text)), np.zeros(len(text), np.uint64)
        found = []
        for n in range(1, self.vocabulary.longest + 1):
            on = left[live] >= n
            live, code = live[on], code[on]
            if not len(live):
                break
            code = rolled(code, text[live + n - 1])
            at, which = self.vocabulary.look_up(code)
            found.append((live[at], np.full(len(at), n), self.vocabulary.ids[which], self.vocabulary.scores[which]))
        node, size, piece, score = (np.concatenate(x) for x in zip(*found, strict=True))
        bare = np.ones(len(text), bool)
        bare[node] = False
        bare = np.flatnonzero(bare)
        return (np.append(node, bare), np.append(size, np.ones(len(bare), int)),
                np.append(piece, self.vocabulary.bytes[text[bare]]), np.append(score, np.full(len(bare), self.vocabulary.rare)))

    def add(self, words: set[str]) -> None:
        """Build the lattices of new words, all at once from their ends backwards."""
        if not words:
            return
        texts = [w.encode() for w in words]
        sizes = np.array([len(t) for t in texts])
        starts = np.cumsum(sizes) - sizes
        self.start.update(zip(words, (starts + self.nodes).tolist(), strict=True))
        text = np.frombuffer(b"".join(texts), np.uint8)
        left = np.repeat(starts + sizes, sizes) - np.arange(len(text))
        node, size, piece, score = self._edges(text, left)
        # By node, then by what is left of the word: short numbers sort in linear time.
        order = np.argsort(node, kind="stable")
        node, size, piece, score = node[order], size[order], piece[order], score[order]
        remains = left[node]
        order = np.argsort(remains.astype(np.min_scalar_type(remains.max())), kind="stable")
        after = np.zeros(len(text) + 1)
        weight = np.zeros(len(node))
        cuts = np.append(0, np.cumsum(np.bincount(remains)))
        for a, b in zip(cuts[1:], cuts[2:], strict=False):
            if a == b:
                continue
            e = order[a:b]
            at = node[e]
            w = score[e] + np.where(size[e] < remains[e], after[at + size[e]], 0.0)
            heads = np.flatnonzero(np.diff(at, prepend=-1))
            top = np.maximum.reduceat(w, heads)
            each = np.repeat(top, np.diff(np.append(heads, len(e))))
            total = top + np.log(np.add.reduceat(np.exp(w - each), heads))
            after[at[heads]] = total
            weight[e] = w - after[at]
        # One number that sorts by node, then likeliest first.
        order = np.argsort(2.0 * node - np.exp(weight), kind="stable")
        node, weight = node[order], np.minimum(weight[order], 0.0)
        count = np.bincount(node, minlength=len(text))
        first = np.cumsum(count) - count
        p = np.cumsum(np.exp(weight))
        upto = p - np.repeat(np.append(0, p)[first], count)
        upto[first + count - 1] = 2.0
        to = np.where(size[order] < left[node], node + size[order] + self.nodes, END)
        self._upto, self._log_p = put(self._upto, self.edges, upto), put(self._log_p, self.edges, weight)
        self._piece, self._to = put(self._piece, self.edges, piece[order]), put(self._to, self.edges, to)
        self._first = put(self._first, self.nodes, np.append(first, len(node)) + self.edges)
        self.nodes += len(text)
        self.edges += len(node)
        self._show()

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from each node to its word's end; ``keys`` seed the draws.

        Returns the edges of all paths, one path after the other, and the
        length of each.
        """
        steps, length = [], np.zeros(len(nodes), np.int64)
        live = np.flatnonzero(nodes != END)
        at = nodes[live]
        while len(live):
            draw = uniform(keys[live] + np.uint64(len(steps) << 40))
            edge = self.first[at]
            over = np.flatnonzero(self.upto[edge] <= draw)
            while len(over):
                edge[over] += 1
                over = over[self.upto[edge[over]] <= draw[over]]
            steps.append((live, edge))
            length[live] += 1
            to = self.to[edge]
            on = to != END
            live, at = live[on], to[on]
        begin = np.cumsum(length) - length
        edges = np.zeros(int(length.sum()), np.int64)
        for k, (who, edge) in enumerate(steps):
            edges[begin[who] + k] = edge
        return edges, length


def put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """``array`` with ``values`` written from ``at`` on, in a longer copy if they don't fit."""
    if at + len(values) > len(array):
        longer = np.zeros(max(2 * len(array), at + len(values)), array.dtype)
        longer[:at] = array[:at]
        array = longer
    array[at:at + len(values)] = values
    return array


def rolled(code: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """The hash of each string with one more byte."""
    return (code + byte + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


def uniform(keys: np.ndarray) -> np.ndarray:
    """A number in [0, 1) that depends on each key only."""
    x = keys * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x * (2.0 ** -64 * (1 - 2.0 ** -52))


def below(total: np.ndarray, bound: float, draws: np.ndarray) -> np.ndarray:
    """Gumbel noise of sets with log-probability ``total``, given that it is under ``bound``."""
    return total - np.logaddexp(total - bound, np.log(-np.log(draws + 2.0 ** -60)))


class Search:
    """Best-first search over one text's segmentations."""

    def __init__(self, lattice: Lattice, key: int, edges: np.ndarray, samples: int) -> None:
        self.lattice, self.key, self.samples = lattice, key, samples
        noise = -math.log(-math.log(float(uniform(np.array([key], np.uint64))[0]) + 2.0 ** -60))
        self.open: list[tuple[float, np.ndarray, int, tuple]] = []
        self.found: list[tuple[np.ndarray, float]] = []
        self.take(edges, noise, 0, ())

    def take(self, edges: np.ndarray, noise: float, fixed: int, barred: tuple) -> None:
        """Keep a path and open the sets of paths that leave it at an edge from
        ``fixed`` on; the edges ``barred`` there were left for earlier ones."""
        self.found.append((edges, noise))
        if fixed >= len(edges):
            return
        blocked = np.exp(self.lattice.log_p[list(barred)]).sum() if barred else 0.0
        node = np.searchsorted(self.lattice.first, edges[fixed], "right")
        if self.lattice.first[node] - self.lattice.first[node - 1] == len(barred) + 1:
            blocked = 1.0
        # Each edge makes the sets after it less likely.  Those too unlikely for any
        # noise to lift them among the wanted ones are not looked at.
        reach = fixed + FIRST_LOOK
        while True:
            log_p = self.lattice.log_p[edges[:reach]]
            rest = -np.expm1(log_p[fixed:])
            rest[0] -= blocked
            upto = np.cumsum(log_p)
            with np.errstate(divide="ignore"):
                total = (upto - log_p)[fixed:] + np.log(np.maximum(rest, 0.0))
            if reach >= len(edges) or upto[-1] < np.partition(total, -self.samples - 1)[-self.samples - 1] - MOST_NOISE:
                break
            reach *= 4
        keys = np.uint64(self.key) + np.arange(len(total), dtype=np.uint64) + np.uint64(len(self.found) << 32)
        bounds = below(total, noise, uniform(keys))
        # No more than one set per sample can still be wanted from this path.
        most = np.argpartition(-bounds, self.samples)[:self.samples] if len(bounds) > self.samples else range(len(bounds))
        for k in most:
            if bounds[k] > -np.inf:
                self.open.append((float(bounds[k]), edges, fixed + int(k), (*(barred if k == 0 else ()), int(edges[fixed + k]))))

    def best(self) -> float:
        return max((x[0] for x in self.open), default=-math.inf)

    def turn(self) -> tuple[np.ndarray, float, int, tuple, int] | None:
        """Take the best open set and draw the edge at which it leaves its path."""
        if not self.open:
            return None
        chosen = max(self.open, key=lambda x: x[0])
        self.open.remove(chosen)
        noise, edges, at, barred = chosen
        node = int(np.searchsorted(self.lattice.first, edges[at], "right")) - 1
        others = np.array([e for e in range(self.lattice.first[node], self.lattice.first[node + 1]) if e not in barred])
        weight = np.exp(self.lattice.log_p[others]).cumsum()
        draw = float(uniform(np.array([self.key ^ len(self.found) << 48], np.uint64))[0])
        return edges, noise, at, barred, int(others[min(np.searchsorted(weight, draw * weight[-1], "right"), len(others) - 1)])


def sample(texts: list[str], keys: list[int], lattice: Lattice, samples: int) -> list[tuple[list[tuple[np.ndarray, float]], float]]:
    """Per text, up to ``samples`` different segmentations as lattice edges with
    their noisy log-probabilities, best first, and the bound of all others."""
    units = [UNIT.findall(" " + t) if t else [] for t in texts]
    if lattice.nodes > KEPT_NODES:
        lattice.clear()
    lattice.add({u for u in set().union(*units) if u not in lattice.start})
    nodes = [np.fromiter(map(lattice.start.__getitem__, found), np.int64, len(found)) for found in units]
    seeds = [np.uint64(k) + (np.arange(len(n), dtype=np.uint64) << np.uint64(8)) for k, n in zip(keys, nodes, strict=True)]
    searches: list[Search] = []
    todo = [(n, s) for n, s in zip(nodes, seeds, strict=True)]
    turns: list = [None] * len(texts)
    for turn in range(samples):
        edges, length = lattice.walk(np.concatenate([n for n, _ in todo]), np.concatenate([s for _, s in todo]) + np.uint64(turn << 56))
        upto = np.append(0, np.cumsum(length))
        at = 0
        for i, (n, _) in enumerate(todo):
            path = edges[upto[at]:upto[at + len(n)]]
            if turn == 0:
                searches.append(Search(lattice, keys[i], path, samples))
            elif turns[i]:
                old, noise, cut, barred, edge = turns[i]
                searches[i].take(np.concatenate([old[:cut], [edge], path]), noise, cut, barred)
            at += len(n)
        if turn + 1 < samples:
            for i, search in enumerate(searches):
                turns[i] = search.turn()
                todo[i] = _after(lattice, turns[i], nodes[i], seeds[i]) if turns[i] else (nodes[i][:0], seeds[i][:0])
    return [(s.found, s.best()) for s in searches]


def _after(lattice: Lattice, turn: tuple, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the walk goes on after a turn: the rest of its word, then the words after it."""
    old, _, cut, _, edge = turn
    word = int(np.count_nonzero(lattice.to[old[:cut]] == END))
    return np.append(lattice.to[edge], nodes[word + 1:]), seeds[word:]


@lru_cache(1)
def _lattice(path: str) -> Lattice:
    return Lattice(Vocabulary(path))


def sampled_pieces(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   samples: int = SAMPLES) -> DataFrame:
    """``samples`` different segmentations of each text, best first.

    ``folder`` holds the model and defaults to ``TOKENIZER_DIR``.  One row per
    text and sample: ``doc_id``, ``sample`` (from 0), the piece ``ids``,
    ``n_pieces``, ``log_prob`` of the segmentation, ``perturbed`` (with its
    noise), ``log_inclusion`` (log of the chance that it is in the sample,
    given the bound of all segmentations left out; it weights estimates over
    the sample) and ``exact`` (the pieces decode to the text).

    Draws depend on the row's id only.  A null or empty text has one
    segmentation without pieces; a text with fewer segmentations than
    ``samples`` gives each of them once.
    """
    ship_package(docs.sparkSession)
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(path)
        for batch in small_batches(batches, 256):
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            keys = [xxhash.xxh64_intdigest(str(i)) for i in ids]
            columns: list[list] = [[] for _ in range(8)]
            for doc, text, (found, bound) in zip(ids, texts, sample(texts, keys, lattice, samples), strict=True):
                for k, (edges, noise) in enumerate(found):
                    pieces = lattice.piece[edges]
                    log_prob = float(lattice.log_p[edges].sum())
                    gap = log_prob - bound
                    inclusion = gap if gap < -30 else math.log(-math.expm1(-math.exp(min(gap, 700.0))))
                    exact = lattice.vocabulary.decode(pieces) == text
                    for column, value in zip(columns, (doc, k, pieces, len(pieces), log_prob, noise, inclusion, exact), strict=True):
                        column.append(value)
            offsets = np.append(0, np.cumsum(columns[3])).astype(np.int32)
            flat = np.concatenate(columns[2]) if columns[2] else np.zeros(0, np.int32)
            columns[2] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int32)))
            kinds = [pa.int64(), pa.int32(), None, pa.int32(), pa.float64(), pa.float64(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([c if k is None else pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "sample", "ids", "n_pieces", "log_prob", "perturbed", "log_inclusion", "exact"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, SAMPLED)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled segmentations of all documents."""
    return sampled_pieces(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def encode_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Corpus stage: the documents that are left, as sampled piece sequences."""
    return sampled_pieces(docs)
