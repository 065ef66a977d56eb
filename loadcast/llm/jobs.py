"""Corpus jobs. Each applies one operator to a full table in ``data_dir`` and returns the results."""

from __future__ import annotations

import hashlib
import os
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, crc32, lit, lower, lpad, sha2, size

from loadcast.errors import NoDataError
from loadcast.llm import mixing, quality_rules, simhash
from loadcast.llm.bpe import Tokenizer
from loadcast.llm.frames import batch_udf
from loadcast.llm.html_extraction import extract_main_text
from loadcast.llm.language_model import score_documents
from loadcast.llm.line_dedup import dedupe_lines
from loadcast.llm.neighbours import nearest_neighbours
from loadcast.llm.quality_classifier import MAX_EXAMPLES, train_classifier
from loadcast.llm.substring_dedup import remove_duplicate_substrings, span_bytes
from loadcast.session import staged
from loadcast.sources import files

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labels": "doc_id BIGINT, quality INT",
}

RANK_FILE = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHT_CYCLE = (1, 2, 3)

# One in every N documents is held out from training for evaluation.
CLASSIFIER_HELD_OUT = 5
LANGUAGE_MODEL_HELD_OUT = 10


def deduplicated_lines(
    spark: SparkSession, data_dir: str, max_edits: int = 1
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedupe_lines(docs, max_edits=max_edits)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the cosine nearest neighbours of each vector whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k=k
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = simhash.near_duplicate_groups(docs)
    return groups.select("doc_id", hex_fingerprint, "component_id", "component_size")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select("page_id", "url", "text", "n_chars")


def quality_ledger(
    spark: SparkSession,
    data_dir: str,
    policy_version: int = quality_rules.CURRENT_POLICY.version,
) -> DataFrame:
    """Compute each document's quality metrics and failed rules, then apply a filtering policy."""
    rule_results = quality_rules.evaluate_rules(
        read_table(spark, data_dir, "documents")
    )
    policy_results = quality_rules.apply_policy(
        rule_results, quality_rules.POLICIES[policy_version]
    )
    base_failed = (~quality_rules.BASE_POLICY.keeps(col("failed_rules"))).alias(
        "base_failed"
    )
    metric_columns = list(quality_rules.MEASUREMENTS)
    status_columns = (base_failed, "kept", "failed_rules", "policy_version")
    return policy_results.select(
        "doc_id", *metric_columns[:5], *status_columns, *metric_columns[5:]
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score each document with an n-gram model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, ~held_out(LANGUAGE_MODEL_HELD_OUT), order=order)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 hashes of the token ids and decoded text."""
    tokenizer = load_tokenizer(spark, tokenizer_dir)
    encoded = tokenizer.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        batch_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        sha2(tokenizer.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document with source weights 1, 2, 3, 1, ..."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_by_words(docs, "doc_id", "source")
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document with a classifier trained on at most ``max_examples`` quality labels."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(docs, read_table(spark, data_dir, "labels"), max_examples)
    scored = docs.select("doc_id", held_out(CLASSIFIER_HELD_OUT), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_substrings(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove all occurrences of long duplicate substrings and hash each document's remaining bytes.

    ``n_later_removed`` counts the bytes that would still be removed if first occurrences were kept.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(
        docs, min_bytes=min_bytes, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        span_bytes("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        span_bytes("later_spans").alias("n_later_removed"),
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    path = f"{folder}/{table}.parquet"
    if not files.exists(spark, path):
        raise NoDataError(f"table {table} is missing from {folder}")
    return spark.read.schema(SCHEMAS[table]).parquet(files.literal_path(path))


def held_out(modulus: int) -> Column:
    """Flag one in ``modulus`` documents as held out from training, based on a CRC32 of the id."""
    return (crc32(col("doc_id").cast("string")) % modulus == 0).alias("held_out")


def quality_score(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Column:
    """Fit a classifier on the training split and return the probability that a text is high quality."""
    training_split = labels.filter(~held_out(CLASSIFIER_HELD_OUT))
    training_labels = training_split.select("doc_id", col("quality").alias("label"))
    return train_classifier(
        docs, training_labels, max_examples=max_examples
    ).probability()


def mix_by_words(docs: DataFrame, *columns: str) -> DataFrame:
    """Mix sources by word count, passing ``columns`` through.

    A document's weight is halved for each quality rule it fails.
    """
    quality = F.pow(lit(0.5), bit_count("failed_rules")).alias("quality")
    doc_metrics = staged(
        quality_rules.evaluate_rules(docs).select(*columns, "n_words", quality)
    )
    weights = mixing.cyclic_weights(doc_metrics, SOURCE_WEIGHT_CYCLE)
    return mixing.mix_sources(doc_metrics, weights, size="n_words")


def load_tokenizer(spark: SparkSession, folder: str | None = None) -> Tokenizer:
    """Load the byte-level tokenizer from ``folder``, defaulting to the local ``$TOKENIZER_DIR``."""
    if folder is None and "TOKENIZER_DIR" not in os.environ:
        raise NoDataError(f"name the folder of {RANK_FILE}, or set TOKENIZER_DIR")
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return Tokenizer.load(spark, f"{folder}/{RANK_FILE}")


def load_reference_queries() -> dict[str, str]:
    """Load the DuckDB queries in ``sql/``, keyed by job, that compute its result without Spark."""
    sql_files = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _hash_token_ids(id_lists: pa.Array) -> list[str]:
    rows = id_lists.to_numpy(zero_copy_only=False)
    return [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in rows]
