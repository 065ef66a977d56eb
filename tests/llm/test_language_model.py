"""Test the interpolated n-gram model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from loadcast.llm import language_model, ngram_counts
from loadcast.llm.language_model import COUNT_BUCKETS
from tests.llm.corpus import (
    documents,
    in_document_order,
    with_edge_case_rows,
    split_words,
)


def generate_markov_text(rng: random.Random, length: int) -> str:
    """Generate synthetic text in which the previous two words usually determine the next."""
    words = [rng.randrange(12), rng.randrange(12)]
    while len(words) < length:
        likely_word = (words[-1] + 5 * words[-2]) % 12
        words.append(likely_word if rng.random() < 0.8 else rng.randrange(12))
    return " ".join(f"{rng.choice('wW')}{word}" for word in words)


def tokens_with_contexts(text: str | None):
    """Yield each token with its contexts of length 0, 1 and 2."""
    tokens = [" start", " start", *split_words(text, lower=True), " end"]
    for a, b, token in zip(tokens, tokens[1:], tokens[2:]):
        yield token, [(), (b,), (a, b)]


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(5)
    texts = [generate_markov_text(rng, rng.randint(2, 120)) for _ in range(300)]
    texts[2] = generate_markov_text(rng, 200)
    texts[9] = " ".join(rng.sample(texts[2].split(), 200))
    rows = with_edge_case_rows(texts)
    captured_weights = []
    original_learn_weights = language_model.learn_weights

    def capture_weights(*args):
        captured_weights.append(original_learn_weights(*args))
        return captured_weights[0]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "learn_weights", capture_weights)
        result = language_model.score_documents(
            documents(spark, rows), col("doc_id") % 7 != 0
        )
    return rows, in_document_order(result), captured_weights[0]


def test_scores_match_reference_implementation(scored):
    rows, actual, weights = scored
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 7]
    ngrams = [
        (c, token)
        for text in train_texts
        for token, contexts in tokens_with_contexts(text)
        for c in contexts
    ]
    counts = Counter(ngrams)
    context_counts = Counter(context for context, _ in ngrams)
    total = context_counts[()]
    vocab_size = sum(not context for context, _ in counts)

    def compute_probability(token, token_contexts) -> float:
        known = [context for context in token_contexts if context_counts[context]]
        mixture = weights[
            len(known) * COUNT_BUCKETS + context_counts[known[-1]].bit_length()
        ]
        estimates = [
            1 / (vocab_size + 1),
            *(counts[c, token] / context_counts[c] for c in known),
        ]
        return sum(
            weight * estimate for weight, estimate in zip(mixture.tolist(), estimates)
        )

    assert len(actual) == len(rows)
    for row, (doc_id, text) in zip(actual, rows):
        unigram_counts = [counts[(), token] for token, _ in tokens_with_contexts(text)]
        score = sum(
            math.log10(compute_probability(*event))
            for event in tokens_with_contexts(text)
        )
        assert row == pytest.approx(
            {
                "doc_id": doc_id,
                "held_out": doc_id is None or doc_id % 7 == 0,
                "n_tokens": len(unigram_counts),
                "n_known": np.count_nonzero(unigram_counts),
                "train_tokens": total,
                "base_score": sum(
                    math.log10((c + 0.1) / (total + 0.1 * (vocab_size + 1)))
                    for c in unigram_counts
                ),
                "score": score,
                "perplexity": 10 ** (-score / len(unigram_counts)),
            }
        )


def test_weights_sum_to_one_and_held_out_text_outscores_shuffled_text(scored):
    _, actual, weights = scored
    original, shuffled = actual[2], actual[9]
    assert original["held_out"] and shuffled["held_out"]
    assert original["base_score"] == pytest.approx(shuffled["base_score"])
    assert original["score"] > 0.5 * original["base_score"] > shuffled["score"]
    assert weights.sum(axis=1) == pytest.approx(1)
    assert not weights[: 3 * COUNT_BUCKETS, 3].any()


def test_expectation_maximisation_recovers_mixture_weights_per_bucket():
    components = np.random.default_rng(0).dirichlet(np.full(50, 0.2), size=3).T
    mixtures = {
        2 * COUNT_BUCKETS + 1: [0.1, 0.2, 0.7],
        2 * COUNT_BUCKETS + 5: [0.5, 0.4, 0.1],
    }
    token_counts = np.concatenate(
        [1e6 * components @ mixture for mixture in mixtures.values()]
    )
    weights = language_model.fit_interpolation_weights(
        np.repeat(list(mixtures), 50), token_counts, np.tile(components, (2, 1))
    )
    assert weights[list(mixtures)] == pytest.approx(
        np.array(list(mixtures.values())), abs=1e-3
    )


def test_perplexity_is_one_without_training_rows(spark):
    result = language_model.score_documents(
        documents(spark, [(1, "a b")]), lit(False), order=2
    )
    assert tuple(result.first()) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)


@given(st.lists(st.integers(0, 2**62), min_size=1))
def test_varint_encoding_round_trips(values):
    encoded = ngram_counts._encode_varints(np.array(values), np.array([0, len(values)]))
    assert ngram_counts._decode_varints(encoded[0].as_py()).tolist() == values
