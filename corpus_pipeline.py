"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last returns only the ``documents`` columns. Null text is treated as empty,
other nulls are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from loadcast.llm import jobs, line_dedup, mixing, simhash
from loadcast.session import staged, staging

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Keep all rows if there are no labels."""
    score = jobs.quality_score(docs, jobs.read_table(spark, sf_dir, "labels"))
    return docs.select(*COLUMNS).filter(score >= jobs.QUALITY_THRESHOLD)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, and drop documents that lose all their words."""
    deduped_df = line_dedup.dedupe_lines(docs.select(*COLUMNS))
    filtered_df = deduped_df.filter(
        "n_lines = 0 OR n_lines > n_exact_copies + n_near_copies"
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        *COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the first document in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        docs.select(*COLUMNS), shingle_words=3, radius=3
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the mixture weights, emitting each row zero to three times."""
    return mixing.explode_copies(jobs.mix_by_words(docs, *COLUMNS)).select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing its text with ``token_ids``."""
    encoded_df = jobs.load_tokenizer(spark).encode(docs.select(*COLUMNS))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_copied_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_transform) = STAGES
    with staging(spark) as materialize:
        for _, transform in upstream_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return staged(final_transform(spark, docs, sf_dir))
