"""A supervised text classifier over averaged subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. Their mean embedding
feeds a linear layer and a softmax. The embeddings and layer are trained with stochastic gradient
descent (SGD): each task trains on its own shard, and parameters are averaged after each epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from loadcast.llm import arrays
from loadcast.llm.frames import (
    SLICE_BYTES,
    Columns,
    batch_udf,
    map_groups,
    map_partitions,
    slice_by_size,
    to_utf8_bytes,
)
from loadcast.llm.words import Words, is_space
from loadcast.session import Stage, small_table, staging

CHARACTER_NGRAMS = (3, 4)

# Replaces the bigram hash when a word repeats, so all consecutive repeats share one feature.
REPEAT_MARKER = arrays.GOLDEN_GAMMA

MAX_EXAMPLES = 20_000
EXAMPLES_PER_SHARD = 2_500
# Small shards repeat their examples to reach this many SGD steps per epoch.
MIN_STEPS_PER_EPOCH = 1_500

# Model parameters are split into numbered parts for the shuffle.
PARAMETER_PART_SCHEMA = "part long, parameters binary"
PARAMETERS_PER_PART = 1 << 11

# Each embedding gets only a small fraction of a text's gradient, so use a higher learning rate.
EMBEDDING_LR_MULTIPLIER = 1000


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters."""

    bucket_bits: int = 18
    dimensions: int = 8
    classes: int = 2
    epochs: int = 3
    learning_rate: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class SubwordClassifier:
    """A linear classifier over hashed subword embeddings.

    ``embeddings`` has one row per hash bucket; ``output`` has one per dimension plus a bias row.
    """

    embeddings: np.ndarray
    output: np.ndarray

    def probability(self, text: str = "text", label: int = 1) -> Column:
        """Return the predicted probability of ``label``, using the full text as the only input.

        Null or blank text maps to the zero vector, so its probability depends only on the bias.
        """
        # The output layer is linear, so it can be applied to the embeddings before averaging.
        logits = np.ascontiguousarray((self.embeddings @ self.output[:-1]).T)
        broadcast_logits = SparkSession.active().sparkContext.broadcast(logits)
        predict = partial(
            _predict, logits=broadcast_logits, bias=self.output[-1], label=label
        )
        return batch_udf(predict, "double")(to_utf8_bytes(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table."""
        row = (
            self.embeddings.shape[1],
            self.embeddings.tobytes(),
            self.output.tobytes(),
        )
        schema = "dimensions int, embeddings binary, output binary"
        small_table(spark, [row], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubwordClassifier:
        """Load a model written by :meth:`save`."""
        dimensions, *buffers = spark.read.parquet(path).first()
        embeddings, output = (np.frombuffer(buffer, np.float32) for buffer in buffers)
        return cls(
            embeddings.reshape(-1, dimensions), output.reshape(dimensions + 1, -1)
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    training: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train a classifier on ``text`` from ``docs`` and the class index ``label`` from ``labels``.

    The tables are joined on ``doc_id``. Up to ``max_examples`` labelled documents are sampled by
    id hash, and their text is not truncated. Null ids and null or out-of-range labels are ignored.
    Rows with the same id are deduplicated into one example, using the minimum label and the last
    text in byte order. Other columns are ignored. With no examples, the model predicts a uniform
    distribution over the classes.
    """
    valid_labels = labels.filter(col("label").between(0, training.classes - 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min(col("label").cast("int")).alias("label")
    )
    matched_labels = deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampling_key = xxhash64(lit(training.seed), "doc_id")
    model = _init_classifier(training)

    with staging(docs.sparkSession) as stage:
        sampled_labels = broadcast(
            matched_labels.orderBy(sampling_key, "doc_id").limit(max_examples)
        )
        texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
        texts_by_id = texts.join(sampled_labels, "doc_id").groupBy("doc_id", "label")
        examples = stage(texts_by_id.agg(F.max("text").alias("text")))
        num_examples = examples.count()
        for epoch in range(training.epochs if num_examples else 0):
            model = _run_epoch(examples, num_examples, model, epoch, training, stage)
    return model


def subword_features(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of all occurrences and per-text offsets for each n-gram type."""
    words = Words(texts)
    hashes, (_, positions) = words.hashes(), arrays.expand_indices(words.counts)
    prev_hashes = np.where(positions > 0, np.roll(hashes, 1), np.uint64(0))
    bigrams = np.where(
        prev_hashes == hashes, REPEAT_MARKER, arrays.combine_hashes(prev_hashes, hashes)
    )
    for ngrams in (hashes, bigrams):
        yield (ngrams >> 64 - bucket_bits).astype(np.uint32), words.offsets

    # Character n-grams may include a word's surrounding spaces but never span multiple words.
    decoded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    in_word = ~is_space(code_points)
    offsets = arrays.counts_to_offsets(list(map(len, decoded)))
    code_points = np.where(in_word, code_points, np.uint32(ord(" ")))
    multiplier = np.uint32(arrays.GOLDEN_GAMMA >> 32)
    ngrams = (code_points[:-1] * multiplier ^ code_points[1:]) * multiplier
    is_valid = np.ones(len(ngrams), bool)
    for length in range(3, max(CHARACTER_NGRAMS) + 1):
        ngrams = (
            ngrams[:-1] ^ ngrams[:-1] >> 15 ^ code_points[length - 1 :]
        ) * multiplier
        is_valid = is_valid[:-1] & in_word[length - 2 : -1]
        if length in CHARACTER_NGRAMS:
            starts = np.flatnonzero(is_valid)
            yield ngrams[starts] >> 32 - bucket_bits, np.searchsorted(starts, offsets)


def _init_classifier(training: TrainingConfig) -> SubwordClassifier:
    """Initialise a model with zero embeddings, so n-grams unseen in training add no signal."""
    rng = np.random.default_rng(training.seed)
    output = rng.standard_normal(
        (training.dimensions + 1, training.classes), np.float32
    )
    output[-1] = 0
    shape = (1 << training.bucket_bits, training.dimensions)
    return SubwordClassifier(np.zeros(shape, np.float32), output)


def _run_epoch(
    examples: DataFrame,
    num_examples: int,
    model: SubwordClassifier,
    epoch: int,
    training: TrainingConfig,
    stage: Stage,
) -> SubwordClassifier:
    """Train each shard for one epoch and return the averaged model.

    Sharding and example order are derived from the data, so results are reproducible on any
    cluster. Executors average the parameters part by part, so the driver collects only the mean,
    regardless of the number of shards.
    """
    num_shards = math.ceil(num_examples / EXAMPLES_PER_SHARD)
    shuffle_key = xxhash64(lit(training.seed), lit(epoch), "doc_id")
    sharded = examples.repartitionById(
        num_shards, pmod(shuffle_key, lit(num_shards)).cast("int")
    )
    broadcast_params = examples.sparkSession.sparkContext.broadcast(
        (model.embeddings, model.output)
    )
    train_shard = partial(
        _train_shard,
        start=broadcast_params,
        size=num_examples / num_shards,
        epoch=epoch,
        training=training,
    )
    parts = map_partitions(
        sharded.sortWithinPartitions(shuffle_key, "text"),
        train_shard,
        PARAMETER_PART_SCHEMA,
    )
    averaged_parts = stage(
        map_groups(
            parts, col("part"), num_shards, _average_parameters, PARAMETER_PART_SCHEMA
        )
    )
    broadcast_params.destroy()

    sorted_parts = averaged_parts.toArrow().sort_by("part")["parameters"]
    flat_params = np.frombuffer(b"".join(sorted_parts.to_pylist()), np.float32)
    embeddings, output = np.split(flat_params, [model.embeddings.size])
    return SubwordClassifier(
        embeddings.reshape(model.embeddings.shape), output.reshape(model.output.shape)
    )


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    start: Broadcast,
    size: float,
    epoch: int,
    training: TrainingConfig,
) -> Iterator[Columns]:
    """Run one epoch of SGD on a shard and yield the updated parameters.

    The learning rate decays linearly across all epochs.
    """
    embeddings, output = (values.copy() for values in start.value)
    repeats = math.ceil(MIN_STEPS_PER_EPOCH / size)
    steps = 0
    for batch in batches:
        for rows in slice_by_size(batch["text"], SLICE_BYTES):
            bags = _build_ngram_bags(batch["text"][rows], training.bucket_bits)
            examples = list(zip(bags, batch["label"][rows].to_pylist()))
            for (buckets, frequencies), label in examples * repeats:
                progress = (epoch + min(steps / (size * repeats), 1)) / training.epochs
                learning_rate = training.learning_rate * (1 - progress)
                steps = steps + 1
                _step(embeddings, output, buckets, frequencies, label, learning_rate)
    if steps:
        flat_params = np.concatenate([embeddings.ravel(), output.ravel()])
        offsets = np.append(
            np.arange(0, len(flat_params), PARAMETERS_PER_PART), len(flat_params)
        )
        yield {
            "part": np.arange(len(offsets) - 1),
            "parameters": arrays.binary_column(flat_params, offsets),
        }


def _average_parameters(parts: pa.Table) -> Columns:
    """Average each parameter part across shards, sorting first for deterministic summation."""
    rows = sorted(zip(parts["part"].to_pylist(), parts["parameters"].to_pylist()))
    means = {}
    for part, shard_rows in groupby(rows, itemgetter(0)):
        values = [np.frombuffer(buffer, np.float32) for _, buffer in shard_rows]
        means[part] = (
            np.mean(values, axis=0, dtype=np.float64).astype(np.float32).tobytes()
        )
    return {"part": list(means), "parameters": list(means.values())}


def _build_ngram_bags(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct n-gram buckets and their relative frequencies."""
    features = list(subword_features(texts, bucket_bits))
    for row in range(len(texts)):
        text_buckets = np.concatenate(
            [buckets[offsets[row] : offsets[row + 1]] for buckets, offsets in features]
        )
        unique_buckets, counts = np.unique(text_buckets, return_counts=True)
        yield unique_buckets, (counts / max(len(text_buckets), 1)).astype(np.float32)


def _step(
    embeddings: np.ndarray,
    output: np.ndarray,
    buckets: np.ndarray,
    frequencies: np.ndarray,
    label: int,
    learning_rate: float,
) -> None:
    """Apply an in-place SGD update for one example's cross-entropy loss."""
    vectors = embeddings.take(buckets, axis=0)
    hidden = np.append(frequencies @ vectors, np.float32(1))
    error = _softmax(hidden @ output)
    error[label] -= 1
    embeddings[buckets] = vectors - np.outer(
        frequencies, EMBEDDING_LR_MULTIPLIER * learning_rate * output[:-1] @ error
    )
    output -= np.outer(hidden, learning_rate * error)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _predict(
    texts: pa.Array, logits: Broadcast, bias: np.ndarray, label: int
) -> np.ndarray:
    logit_table = logits.value
    logit_sums = np.zeros((len(logit_table), len(texts)))
    counts = 0
    for buckets, offsets in subword_features(
        texts, logit_table.shape[1].bit_length() - 1
    ):
        logit_sums += [
            arrays.segment_sums(class_logits.take(buckets), offsets, float)
            for class_logits in logit_table
        ]
        counts += np.diff(offsets)
    return _softmax(logit_sums / np.maximum(counts, 1) + bias[:, None])[label]
