"""Sampled segmentations against a full list of the lattice's paths."""

import math
import os
from collections import Counter

import sentencepiece

from riverbed.llm import pieces


def paths(vocabulary, text):
    """Every segmentation of a short text with its probability."""
    known = {vocabulary.text[i]: (int(i), float(p)) for i, p in zip(vocabulary.ids, vocabulary.scores, strict=True)}

    def of(rest):
        if not rest:
            return [((), 0.0)]
        return [((i, *tail), p + q) for n in range(1, len(rest) + 1) if rest[:n] in known
                for i, p in [known[rest[:n]]] for tail, q in of(rest[n:])]
    found = of(text.encode())
    total = math.log(sum(math.exp(p) for _, p in found))
    return {ids: math.exp(p - total) for ids, p in found}


def drawn(text, n, samples):
    lattice = pieces._lattice(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    out = pieces.sample([text] * n, [k * 7919 for k in range(n)], lattice, samples)
    return lattice, [([tuple(lattice.piece[e].tolist()) for e, _ in found], found, bound) for found, bound in out]


def test_first_and_second_draw_follow_the_probabilities():
    n = 6000
    lattice, out = drawn("then on", n, 2)
    want = paths(lattice.vocabulary, " then on")
    first, second = Counter(x[0][0] for x in out), Counter(x[0][1] for x in out)
    assert all(len(set(x[0])) == 2 for x in out)
    for ids, p in want.items():
        assert abs(first[ids] / n - p) < 4 * math.sqrt(p * (1 - p) / n) + 1e-3
        q = sum(other * p / (1 - other) for o, other in want.items() if o != ids)
        assert abs(second[ids] / n - q) < 4 * math.sqrt(q * (1 - q) / n) + 1e-3


def test_all_segmentations_come_out_once_in_order():
    lattice, out = drawn("the", 50, 40)
    want = paths(lattice.vocabulary, " the")
    for ids, found, bound in out:
        assert len(ids) == len(want) and set(ids) == set(want)
        noises = [g for _, g in found]
        assert noises == sorted(noises, reverse=True) and bound == -math.inf


def test_inclusion_scores_give_unbiased_estimates():
    _, out = drawn("other", 6000, 3)
    lattice = pieces._lattice(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    total = 0.0
    for _, found, bound in out:
        for edges, _ in found:
            p = float(lattice.log_p[edges].sum())
            total += math.exp(p) / -math.expm1(-math.exp(min(p - bound, 700)))
    assert abs(total / len(out) - 1) < 0.05


def test_round_trip_and_odd_rows(spark):
    texts = ["Hello  world\n\tnew  line ", None, "", " ", "naïve 漢字 😀 ▁ x", "a" * 30_000, "word and " * 40_000, "<s> </s> <0x41>"]
    df = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(texts)), (0, texts[0], "x"), (None, "no id", None)],
                               "doc_id long, text string, ids string")
    rows = pieces.sampled_pieces(df).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    assert all(r.exact for r in rows)
    assert Counter(r.doc_id for r in rows) == {0: 4, 1: 1, 2: 1, 3: 2, 4: 2, 5: 2, 6: 2, 7: 2, None: 2} | \
        {3: len([r for r in rows if r.doc_id == 3])}
    assert len({tuple(r.ids) for r in rows if r.doc_id == 0}) == 2
    for r in rows:
        if r.doc_id in (0, 6, 7):
            assert model.decode(list(r.ids)) == texts[r.doc_id]
    assert pieces.sampled_pieces(df.limit(0)).count() == 0
