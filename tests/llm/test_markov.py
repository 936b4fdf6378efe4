import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from odd_documents import odd_texts, table
from pyspark.sql import functions as F

from martlens.llm import markov


def _chain(rng, states=3, symbols=5):
    part = lambda shape, axis: (x := rng.random(shape)) / x.sum(axis, keepdims=True)
    return markov.Chain(part(states, 0), part((states, states), 1), part((symbols, states), 0))


def _by_all_paths(chain, symbols):
    """Likelihood, and expected starts, moves and emissions, by adding up every path through the states."""
    n = len(chain.start)
    total, starts, moves, emitted = 0.0, np.zeros(n), np.zeros((n, n)), np.zeros(chain.emission.shape)
    for path in itertools.product(range(n), repeat=len(symbols)):
        p = chain.start[path[0]] * math.prod(chain.emission[w, s] for w, s in zip(symbols, path, strict=True))
        p *= math.prod(chain.moves[a, b] for a, b in itertools.pairwise(path))
        total += p
        starts[path[0]] += p
        for a, b in itertools.pairwise(path):
            moves[a, b] += p
        for w, s in zip(symbols, path, strict=True):
            emitted[w, s] += p
    return total, starts / total, moves / total, emitted / total


def test_recursions_match_the_sum_over_all_paths():
    rng = np.random.default_rng(2)
    chain = _chain(rng)
    texts = [rng.integers(0, 5, n) for n in (4, 1, 6, 4, 2)]
    plain = [_by_all_paths(chain, t.tolist()) for t in texts]
    assert markov.likelihoods(chain, texts) == pytest.approx([math.log10(p[0]) for p in plain])
    starts, moves, emitted, total = markov.expected_counts(chain, texts)
    assert total == pytest.approx(sum(math.log10(p[0]) for p in plain))
    for got, place in ((starts, 1), (moves, 2), (emitted, 3)):
        assert got == pytest.approx(sum(p[place] for p in plain))


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("sent", [0, 12, 10_000])
def test_base_scores_match_plain_counts(spark, scratch, monkeypatch, sent):
    monkeypatch.setattr(markov.vocabulary, "__defaults__", (sent, 6))
    texts = odd_texts()
    held_out = lambda i: zlib.crc32(str("" if i is None else i).encode()) % 10 == 0
    counts = Counter(w for i, t in texts if not held_out(i) for w in _tokens(t))
    n, v = sum(counts.values()), len(counts)
    expected = []
    for i, t in texts:
        own = _tokens(t)
        score = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        expected.append((i, held_out(i), len(own), sum(counts[w] > 0 for w in own), n, round(score, 4)))
    docs = table(spark, scratch, texts)
    rows = markov.text_likelihoods(docs, markov.fold("doc_id", 10) == 0, rounds=1).collect()
    key = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted([(*r[:5], round(r.base_score, 4)) for r in rows], key=key) == sorted(expected, key=key)
    assert all(r.score < 0 for r in rows)


def test_states_make_held_out_texts_likelier(spark, scratch):
    pick = random.Random(5)
    groups = [[f"{a}{b}" for b in range(300)] for a in "xyz"]
    texts = [(i, " ".join(pick.choice(groups[i % 3]) for _ in range(pick.randrange(20, 60)))) for i in range(600)]
    rows = markov.text_likelihoods(table(spark, scratch, texts), F.col("doc_id") % 10 == 0).where("held_out").collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gain > 0.35  # three groups of words: log10(3) = 0.48 at best


def test_words_that_are_not_sent_learn_their_own_states(spark, scratch, monkeypatch):
    """Three or four words have symbols from the start; all others end alike, and are joined or sent."""
    pick = random.Random(6)
    groups = [[f"{a}{b}zzz" for b in range(60)] for a in "xyz"]
    one = lambda g: "abc"[g] if pick.random() < 0.3 else pick.choice(groups[g])
    texts = [(i, " ".join(one(i % 3) for _ in range(pick.randrange(20, 60)))) for i in range(600)]
    docs, scores = table(spark, scratch, texts), []
    for sent in (4, 10_000):
        monkeypatch.setattr(markov.vocabulary, "__defaults__", (sent, 4))
        rows = markov.text_likelihoods(docs, F.col("doc_id") % 10 == 0).where("held_out").collect()
        gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
        assert gain > 0.35
        scores.append({r.doc_id: r.score for r in rows})
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)


def test_probabilities_of_all_words_add_up_to_one(spark, scratch, monkeypatch):
    """Every known word and one unknown word per ending, from the parts that make up a score."""
    monkeypatch.setattr(markov.vocabulary, "__defaults__", (10_000, 5))
    pick = random.Random(7)
    words = [f"w{i}" for i in range(200)]
    texts = [(i, " ".join(pick.choices(words, [1 / (k + 1) for k in range(200)], k=30))) for i in range(80)]
    learned = table(spark, scratch, texts)
    counts = markov.word_counts(learned)
    vocab = markov.vocabulary(counts)
    coded = learned.select(markov.coded(F.col("text").cast("binary"), vocab, spark).alias("c")).select("c.*")
    chain = markov.train(coded, vocab, 3, 2)
    model = markov.word_model(markov.word_states(coded, vocab, chain), vocab, chain)
    times = np.append(np.where(vocab.rare, vocab.counts + markov.ADDED, 1), np.full(markov.ENDINGS, markov.ADDED))
    assert (vocab.counts[vocab.own :] >= markov.LEAST).any() and vocab.rare.any()
    assert (model.chain.emission * times[:, None]).sum(0) == pytest.approx(1, abs=1e-4)


def test_no_training_texts_and_no_rows(spark, scratch):
    rows = markov.text_likelihoods(table(spark, scratch, [(1, "a b"), (2, None)]), F.lit(True)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows) == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]
    assert markov.text_likelihoods(table(spark, f"{scratch}/none", []), F.lit(False)).count() == 0
