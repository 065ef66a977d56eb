"""Test the corpus jobs and pipeline on sample tables, edge-case rows and empty tables."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from loadcast import catalog, cli
from loadcast.llm import jobs
from loadcast.session import small_table, staged
from tests.llm.corpus import (
    documents,
    in_document_order,
    run_reference_sql,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, records, submit_concurrently

LEADING_COLUMNS = {
    jobs.deduplicated_lines: "doc_id text n_lines n_exact_copies n_near_copies",
    jobs.nearest_embeddings: "query_id rank vec_id score",
    jobs.simhash_components: "doc_id fingerprint component_id",
    jobs.page_articles: "page_id url text n_chars",
    jobs.quality_ledger: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words",
    jobs.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    jobs.token_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    jobs.source_mix: "doc_id size source_size target taken",
    jobs.quality_scores: "doc_id held_out score predicted",
    jobs.repeated_substrings: "doc_id n_bytes n_removed n_spans kept_sha256",
    corpus_pipeline.run: "doc_id lang source n_tokens token_ids",
}


@pytest.fixture(scope="module")
def results(spark, sample_dir, tmp_path_factory):
    data_dirs = {"sample": sample_dir, "empty": str(tmp_path_factory.mktemp("empty"))}
    for table, schema in jobs.SCHEMAS.items():
        small_table(spark, [], schema).write.parquet(
            f"{data_dirs['empty']}/{table}.parquet"
        )

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    yield from submit_concurrently(
        {
            (job, name): partial(run_job, job, data_dir)
            for name, data_dir in data_dirs.items()
            for job in LEADING_COLUMNS
        }
    )


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    """Return the rows of each sample table, keyed by id."""
    tables = {
        name: records(jobs.read_table(spark, sample_dir, name)) for name in jobs.SCHEMAS
    }
    return {
        name: {next(iter(row.values())): row for row in rows}
        for name, rows in tables.items()
    }


@pytest.mark.parametrize("job", LEADING_COLUMNS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(results, job):
    populated, empty = (results[job, name].result() for name in ("sample", "empty"))
    assert " ".join(populated.column_names).startswith(LEADING_COLUMNS[job])
    assert (empty.schema.types, len(empty)) == (populated.schema.types, 0) and len(
        populated
    ) > 0


@pytest.mark.parametrize("job", [jobs.nearest_embeddings, jobs.quality_ledger])
def test_job_matches_reference_sql(results, sample_dir, job):
    assert_same_rows(
        results[job, "sample"].result(), run_reference_sql(job.__name__, sample_dir)
    )


def test_extracted_text_matches_article_element(results, sample):
    for row in results[jobs.page_articles, "sample"].result().to_pylist():
        page = sample["pages"][row["page_id"]]["html"]
        article = re.search("<article>(.*)</article>", page, re.DOTALL)
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<.*?>", article[1])
        )
        assert row["text"] == "\n".join(filter(None, blocks))


def test_decoded_digests_match_input_text(results, sample):
    actual = results[jobs.token_round_trip, "sample"].result().to_pylist()
    assert {row["doc_id"]: row["decoded_sha256"] for row in actual} == {
        doc_id: hashlib.sha256(row["text"].encode()).hexdigest()
        for doc_id, row in sample["documents"].items()
    }


def test_classifier_accuracy_on_held_out_labels(results, sample):
    predictions = results[jobs.quality_scores, "sample"].result().to_pylist()
    labels = sample["labels"]
    eval_rows = [
        row for row in predictions if row["held_out"] and row["doc_id"] in labels
    ]
    n_correct = sum(
        row["predicted"] == labels[row["doc_id"]]["quality"] for row in eval_rows
    )
    assert n_correct >= 0.9 * len(eval_rows) > 0


def test_cli_runs_job_with_options(spark, sample_dir, tmp_path):
    output = str(tmp_path / "ledger")
    argv = ["quality_ledger", sample_dir, "--policy-version", "1", "--output", output]
    assert cli.main(argv, catalog.get_module_jobs(jobs)) == 0
    assert spark.read.parquet(output).filter("kept = base_failed").isEmpty()


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample_dir, sample):
    edge_cases = [
        (n and n + 10**6, text, None, None, None)
        for n, text in with_edge_case_rows([])
        if n != 0
    ]
    rows = [*(tuple(row.values()) for row in sample["documents"].values()), *edge_cases]
    stage_dfs = [documents(spark, rows, ", lang string, source string, n_chars long")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(staged(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(tuple(df.columns) == corpus_pipeline.COLUMNS for df in stage_dfs[1:-1])
    raw, filtered, line_deduped, doc_deduped, mixed, encoded = map(
        in_document_order, stage_dfs
    )

    retained_ids = {row["doc_id"] for row in filtered}
    matches = [
        (doc_id in retained_ids) == row["quality"]
        for doc_id, row in sample["labels"].items()
    ]
    assert len(filtered) < len(raw) and sum(matches) >= 0.95 * len(matches)

    texts = {row["doc_id"]: row["text"] or "" for row in line_deduped}
    line_counts = Counter(
        tuple(split_words(line)) for text in texts.values() for line in text.split("\n")
    )
    assert {count for words, count in line_counts.items() if words} == {1}
    assert all(
        (row["n_chars"] or 0) == len(texts[row["doc_id"]]) for row in line_deduped
    )

    assert (
        len({tuple(split_words(row["text"])) for row in doc_deduped})
        == len(doc_deduped)
        < len(line_deduped)
    )

    doc_counts = Counter(row["doc_id"] for row in mixed)
    assert (
        set(doc_counts) < {row["doc_id"] for row in doc_deduped}
        and max(doc_counts.values()) == 3
    )

    decoded = stage_dfs[-1].withColumn(
        "bytes", jobs.load_tokenizer(spark).decode("token_ids")
    )
    assert [row["doc_id"] for row in encoded] == [row["doc_id"] for row in mixed]
    assert all(
        row["bytes"].decode() == texts[row["doc_id"]]
        for row in in_document_order(decoded)
    )
