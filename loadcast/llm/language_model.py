"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of
every order. The weights depend on the token's *bucket*, defined by the length and frequency of its
longest observed context. Each bucket's weights are fitted by expectation-maximisation on a tuning
subset of the training documents, which is excluded from the counts during that step.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from loadcast.llm import arrays
from loadcast.llm.frames import Columns, to_utf8_bytes
from loadcast.llm.ngram_counts import Chunk, NgramCounts, CorpusTotals, count_ngrams
from loadcast.session import staged, staging

MAX_ORDER = 5
TUNING_SAMPLE_MODULUS = 10
BASE_PSEUDO_COUNT = 0.1

# Context counts are bucketed by bit length.
COUNT_BUCKETS = 64

# Tuning tokens are aggregated into at most 2**CELL_BITS cells per bucket, regardless of corpus size.
CELL_BITS = 16
MAX_ITERATIONS, TOLERANCE = 200, 1e-5


def score_documents(docs: DataFrame, training: Column, *, order: int = 3) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    Text is tokenized into words with A-Z lowercased, followed by an end token, so null or empty text
    has one token. Tokens are identified by 64-bit hashes. For each input row, the result has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``score`` (log10 probability of the text), ``perplexity``, and ``base_score`` from a unigram
    model with add-0.1 smoothing. Other columns are ignored.

    Rows with a null ``training`` are held out, and null ids are preserved. Duplicate rows are each
    counted and scored. With no training rows, every token has probability 1. Empty input returns
    no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    training = coalesce(training, lit(False))
    # Sample by text hash so duplicates land in the same split, which prevents data leakage.
    tuning = training & (
        pmod(xxhash64(to_utf8_bytes()), lit(TUNING_SAMPLE_MODULUS)) == 0
    )
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        to_utf8_bytes().alias("text"),
        training.alias("training"),
        tuning.alias("tuning"),
    )
    with staging(docs.sparkSession) as stage:
        counts = count_ngrams(texts, order, stage)
        weights = learn_weights(counts, order)
        return staged(
            counts.map_chunks(
                partial(
                    _score, totals=counts.training, types=counts.types, weights=weights
                ),
                """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
            base_score double, score double, perplexity double""",
            )
        )


def learn_weights(counts: NgramCounts, order: int) -> np.ndarray:
    """Fit interpolation weights by bucket (rows) and order (columns, uniform distribution first)."""
    estimate_columns = [f"estimate_{length}" for length in range(order + 1)]
    partial_sums = counts.map_chunks(
        partial(
            _aggregate_token_estimates, totals=counts.without_tuning, types=counts.types
        ),
        f"cell long, tokens long, {', '.join(f'{name} double' for name in estimate_columns)}",
        tuning=True,
    )
    means = ((F.sum(name) / F.sum("tokens")).alias(name) for name in estimate_columns)
    cell_stats = (
        partial_sums.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"), *means)
        .toArrow()
    )
    cell_ids, tokens, *estimates = (
        column.to_numpy() for column in cell_stats.sort_by("cell").columns
    )
    return fit_interpolation_weights(
        cell_ids >> CELL_BITS, tokens, np.column_stack(estimates)
    )


def fit_interpolation_weights(
    bucket_ids: np.ndarray, tokens: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Run expectation-maximisation on rows of ``estimates``, weighted by the counts in ``tokens``.

    Orders with an unseen context get zero weight. All others get a pseudo-count of one token, which
    keeps sparse buckets close to uniform weights and avoids zero probabilities.
    """
    num_components = estimates.shape[1]
    known_orders = np.arange(num_components * COUNT_BUCKETS) // COUNT_BUCKETS
    prior = (np.arange(num_components) <= known_orders[:, None]).astype(float)
    weights = prior / prior.sum(axis=1, keepdims=True)
    for _ in range(MAX_ITERATIONS):
        responsibilities = weights[bucket_ids] * estimates
        responsibilities *= (tokens / responsibilities.sum(axis=1))[:, None]
        expected_counts = prior + np.column_stack(
            [np.bincount(bucket_ids, r, len(prior)) for r in responsibilities.T]
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
    return weights


def _estimate_probabilities(
    chunk: Chunk, counts: np.ndarray, totals: CorpusTotals, types: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket id and its probability estimates, with one row per order."""
    num_tokens = len(chunk.tokens)
    estimates = np.empty((len(counts) + 1, num_tokens))
    bucket_ids = np.zeros(num_tokens, np.int32)
    estimates[0], context_counts = 1 / (types + 1), np.full(num_tokens, totals.tokens)
    for order, ngram_counts in enumerate(counts, 1):
        estimates[order] = ngram_counts / np.maximum(context_counts, 1)
        bucket_ids = np.where(
            context_counts > 0,
            order * COUNT_BUCKETS + np.frexp(context_counts)[1],
            bucket_ids,
        )
        # Every word is followed by a token, so a context's count equals its own n-gram count.
        context_counts = chunk.preceding(ngram_counts, totals.documents)
    return bucket_ids, estimates


def _aggregate_token_estimates(
    chunk: Chunk, counts: np.ndarray, totals: CorpusTotals, types: int
) -> Columns:
    """Aggregate tokens by quantized estimate ratios, since only the ratios affect the weights."""
    bucket_ids, estimates = _estimate_probabilities(chunk, counts, totals, types)
    estimates /= estimates.max(axis=0)
    bits_per_order = CELL_BITS // len(estimates)
    cell_ids = bucket_ids.astype(np.int64) << CELL_BITS
    for order, ratio in enumerate(estimates):
        neg_log_ratio = -np.log2(np.maximum(ratio, 2.0**-15))
        cell_ids |= (neg_log_ratio * (1 << bits_per_order) / 16).astype(
            np.int64
        ) << order * bits_per_order
    unique_cells, cell_indices = np.unique(cell_ids, return_inverse=True)
    sums = {
        f"estimate_{n}": np.bincount(cell_indices, ratio)
        for n, ratio in enumerate(estimates)
    }
    return {"cell": unique_cells, "tokens": np.bincount(cell_indices), **sums}


def _score(
    chunk: Chunk,
    counts: np.ndarray,
    totals: CorpusTotals,
    types: int,
    weights: np.ndarray,
) -> Columns:
    bucket_ids, estimates = _estimate_probabilities(chunk, counts, totals, types)
    interpolated_probs = sum(
        weight[bucket_ids] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    unigram_probs = (counts[0] + BASE_PSEUDO_COUNT) / (
        totals.tokens + BASE_PSEUDO_COUNT * (types + 1)
    )
    lengths = np.diff(chunk.offsets)
    score = arrays.segment_sums(np.log10(interpolated_probs), chunk.offsets, float)
    return {
        "doc_id": chunk.doc_ids,
        "held_out": ~chunk.training,
        "n_tokens": lengths,
        "n_known": arrays.segment_sums(counts[0] > 0, chunk.offsets),
        "train_tokens": np.full(len(lengths), totals.tokens),
        "base_score": arrays.segment_sums(
            np.log10(unigram_probs), chunk.offsets, float
        ),
        "score": score,
        "perplexity": 10 ** (-score / lengths),
    }
