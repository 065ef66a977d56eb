"""Test quality metrics, rule failure bitmasks, policies and ablations."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from loadcast.llm import jobs, quality_rules
from loadcast.llm.quality_rules import (
    BASE_POLICY,
    QualityRule,
    evaluate_rules,
    rule_mask,
)
from loadcast.session import small_table
from tests.llm.corpus import (
    documents,
    in_document_order,
    generate_text,
    run_reference_sql,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, physical_plan


def test_quality_ledger_matches_reference_sql_on_edge_cases(spark, tmp_path):
    ngram = "a b c d e f g h"
    texts = [
        f"{ngram} x {ngram}",
        ngram,
        ngram,
        "z " * 8,
        "z " * 9,
        "a\n a\na\n \n \n<#>",
    ]
    rows = [
        row for row in with_edge_case_rows(texts)[:-2] if len(row[1] or "") < 10_000
    ]
    docs = small_table(
        spark, [(*row, None, None, None) for row in rows], jobs.SCHEMAS["documents"]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = jobs.quality_ledger(spark, str(tmp_path))
    assert_same_rows(result, run_reference_sql("quality_ledger", tmp_path))
    assert [row["n_repeat_words"] for row in in_document_order(result)][:5] == [
        16,
        0,
        0,
        0,
        9,
    ]


def test_computes_full_text_metrics_in_one_pass_and_overwrites_output_columns(spark):
    rows = with_edge_case_rows([])
    ledger = evaluate_rules(documents(spark, rows).withColumn("n_words", lit("stale")))
    assert [row["n_words"] for row in in_document_order(ledger)][-4:] == [
        110_000,
        90,
        90,
        130,
    ]
    plan = physical_plan(quality_rules.apply_policy(ledger).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_policy_versions_reject_different_documents(spark):
    # One clean text, followed by synthetic examples with one quality defect each.
    words = generate_text(1, 60).split()
    texts = [
        " ".join(words),
        " ".join(words[:19]),
        " | ".join(words),
        " ".join(f"{word} {word}" for word in words),
        " ".join(words).upper(),
        "! ".join(words),
        "!!!!!! ".join(words),
    ]
    ledger = evaluate_rules(documents(spark, enumerate(texts)))
    kept_by_version = {
        version: [
            row["kept"]
            for row in in_document_order(quality_rules.apply_policy(ledger, policy))
        ]
        for version, policy in quality_rules.POLICIES.items()
    }
    assert kept_by_version[1] == [True, False, True, True, True, True, True]
    assert kept_by_version[2] == [True, False, False, False, False, True, False]


def test_ablations_count_exclusive_rejections_per_rule(spark):
    short_mask, repeat_mask, symbol_mask = (
        1 << rule.bit for rule in quality_rules.RULES[:3]
    )
    rows = [
        (0, 100),
        (short_mask, 5),
        (short_mask, 7),
        (short_mask | repeat_mask, 9),
        (short_mask | symbol_mask, 11),
    ]
    ledger = small_table(spark, rows, "failed_rules long, n_words long")
    ablations = {
        row[0]: row[1:]
        for row in quality_rules.compute_rule_ablations(ledger, BASE_POLICY).collect()
    }
    assert ablations["too_short"] == (4, 2, 3, 23, 0)
    assert ablations["repeated_passages"] == (1, 0, 0, 0, rule_mask(["too_short"]))
    assert ablations["too_long"] == (0, 0, 0, 0, 0)
    assert {
        row[1:]
        for row in quality_rules.compute_rule_ablations(ledger.limit(0)).collect()
    } == {(0,) * 5}


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        evaluate_rules(
            documents(spark, []),
            [QualityRule(1, "a", "true"), QualityRule(1, "b", "false")],
        )
