"""Test the subword classifier's held-out accuracy, features, training and persistence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from loadcast.llm.quality_classifier import (
    SubwordClassifier,
    TrainingConfig,
    subword_features,
    train_classifier,
)
from loadcast.session import session_settings, small_table
from tests.llm.corpus import (
    documents,
    in_document_order,
    generate_text,
    with_edge_case_rows,
)

# Transformations that turn synthetic text into low-quality examples.
TEXT_CORRUPTIONS = (
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: "### ".join(words),
    lambda words: " ".join(word for word in words[:5] for _ in range(12)),
)


def make_text(doc_id: int) -> str:
    text = generate_text(doc_id, 15 + doc_id % 70)
    return text if doc_id % 3 else TEXT_CORRUPTIONS[doc_id % 4](text.split())


def make_labels(spark, rows):
    return small_table(spark, rows, "doc_id long, label int")


def predict_scores(model, docs) -> list[float]:
    return [
        row["p"] for row in in_document_order(docs.withColumn("p", model.probability()))
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_text(n)) for n in range(300)]
    docs = documents(spark, [*rows, rows[0], (300, None), (301, ""), (None, "no id")])
    labels = [(n, int(n % 3 > 0)) for n in range(302)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (3, 1), (999, 0)]
    return train_classifier(docs, make_labels(spark, labels + edge_case_labels))


def test_classifies_held_out_texts_accurately(spark, model):
    held_out_ids = range(1000, 1240)
    scores = predict_scores(
        model, documents(spark, [(n, make_text(n)) for n in held_out_ids])
    )
    assert (
        np.mean(
            [(score >= 0.3) == (n % 3 > 0) for n, score in zip(held_out_ids, scores)]
        )
        >= 0.98
    )


def test_scores_match_softmax_of_mean_embedding_including_edge_cases(spark, model):
    rows = with_edge_case_rows([make_text(3), make_text(4)])
    for score, (_, text) in zip(
        predict_scores(model, documents(spark, rows)), rows, strict=True
    ):
        feature_groups = subword_features(
            pa.array([(text or "").encode()]), TrainingConfig().bucket_bits
        )
        vectors = model.embeddings[
            np.concatenate([buckets for buckets, _ in feature_groups])
        ]
        mean = vectors.sum(axis=0, dtype=float) / max(len(vectors), 1)
        exp_logits = np.exp(np.append(mean, 1) @ model.output)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


def test_features_include_unigrams_bigrams_and_character_ngrams():
    feature_groups = list(
        subword_features(pa.array(["a  café".encode(), b"", "\ncafé".encode()]), 18)
    )
    counts = [np.diff(offsets).tolist() for _, offsets in feature_groups]
    assert counts == [[2, 0, 1], [2, 0, 1], [1 + 4, 0, 4], [0 + 3, 0, 3]]
    assert feature_groups[2][0][1:5].tolist() == feature_groups[2][0][5:].tolist()


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = SubwordClassifier.load(spark, str(tmp_path / "model"))
    assert (loaded.embeddings == model.embeddings).all() and (
        loaded.output == model.output
    ).all()


def test_training_on_capped_sample_is_independent_of_partitioning(spark):
    docs = documents(spark, [(n, make_text(n)) for n in range(3000)])
    labels = make_labels(spark, [(n, int(n % 3 > 0)) for n in range(3000)])
    baseline_model, repartitioned_model = (
        train_classifier(
            df, labels, max_examples=2600, training=TrainingConfig(12, epochs=1)
        )
        for df in (docs, docs.repartition(3))
    )
    assert (
        baseline_model.embeddings.any()
        and (baseline_model.embeddings == repartitioned_model.embeddings).all()
    )


def test_shard_averaged_model_is_accurate_and_independent_of_shuffle_partitions(spark):
    docs = documents(spark, [(n, make_text(n)) for n in range(2600)])
    labels = make_labels(spark, [(n, int(n % 3 > 0)) for n in range(2600)])

    def train_model(num_partitions: int) -> SubwordClassifier:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return train_classifier(docs, labels, training=TrainingConfig(14, epochs=1))

    baseline_model = train_model(1)
    partitioned_model = train_model(5)
    assert (baseline_model.embeddings == partitioned_model.embeddings).all() and (
        baseline_model.output == partitioned_model.output
    ).all()
    held_out_ids = range(5000, 5240)
    scores = predict_scores(
        partitioned_model, documents(spark, [(n, make_text(n)) for n in held_out_ids])
    )
    assert (
        np.mean(
            [(score >= 0.3) == (n % 3 > 0) for n, score in zip(held_out_ids, scores)]
        )
        >= 0.98
    )


def test_training_without_labels_yields_neutral_score(spark):
    docs = documents(spark, [(1, "some text")])
    assert predict_scores(train_classifier(docs, make_labels(spark, [])), docs) == [0.5]


def test_training_deduplicates_examples_by_doc_id(spark):
    labels = small_table(spark, [(1, 1), (2, 0)], "doc_id long, label int")
    rows = [(1, "zebras graze quietly"), (2, "buy buy buy")]
    duplicate_id_rows = [(1, f"another text {n}") for n in range(500)]
    config = TrainingConfig(bucket_bits=10, epochs=1)
    baseline_model, duplicates_model = (
        train_classifier(
            documents(spark, input_rows), labels, max_examples=2, training=config
        )
        for input_rows in (rows, [*rows, *duplicate_id_rows, (1, None)])
    )
    assert (
        baseline_model.embeddings.any()
        and (baseline_model.embeddings == duplicates_model.embeddings).all()
    )
