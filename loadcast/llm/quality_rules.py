"""Heuristic quality rules, recorded as per-document metrics and a bitmask of failed rules.

Texts are scanned once, by :func:`evaluate_rules`. Persist its output: any policy version, and the
effect of removing any rule, can then be derived from the ``failed_rules`` column alone.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from loadcast.llm import arrays
from loadcast.llm.frames import batch_udf, to_utf8_bytes, with_struct_fields
from loadcast.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of eight that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_echo_words": "words that equal the word before",
    "n_letters": "letters A-Z and a-z, and characters outside ASCII",
    "n_capitals": "letters A-Z",
    "n_exclamations": "exclamation marks",
}


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate on the metrics that sets ``bit`` in ``failed_rules`` when true."""

    bit: int
    name: str
    fails_if: str


# Persisted results depend on these bits: assign each new rule a new bit, and never reuse one.
RULES = (
    QualityRule(0, "too_short", "n_words < 20"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    QualityRule(3, "echoed_words", "100 * n_echo_words > 30 * n_words"),
    QualityRule(4, "mostly_capitals", "100 * n_capitals > 60 * n_letters"),
    QualityRule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(6, "few_letters", "100 * n_letters < 60 * word_chars"),
    QualityRule(
        7, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    QualityRule(8, "many_exclamations", "100 * n_exclamations > 20 * n_words"),
    QualityRule(9, "too_long", "n_words > 100000"),
)


def rule_mask(names: Iterable[str], rules: Sequence[QualityRule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    masks_by_name = {rule.name: 1 << rule.bit for rule in rules}
    return reduce(operator.or_, (masks_by_name[name] for name in names), 0)


@dataclass(frozen=True)
class FilterPolicy:
    """Keep documents that fail no ``fatal`` rule and at most ``tolerated`` ``warnings`` rules."""

    version: int
    fatal: int
    warnings: int = 0
    tolerated: int = 0

    def keeps(self, failed_rules: Column) -> Column:
        """Return a boolean column that is true where ``failed_rules`` passes this policy."""
        warning_count = bit_count(failed_rules.bitwiseAND(self.warnings))
        return (failed_rules.bitwiseAND(self.fatal) == 0) & (
            warning_count <= self.tolerated
        )


BASE_POLICY = FilterPolicy(1, fatal=rule_mask(["too_short", "repeated_passages"]))
CURRENT_POLICY = FilterPolicy(
    2,
    fatal=BASE_POLICY.fatal
    | rule_mask(["many_symbols", "echoed_words", "mostly_capitals"]),
    warnings=rule_mask(
        [
            "repeated_lines",
            "few_letters",
            "odd_word_length",
            "many_exclamations",
            "too_long",
        ]
    ),
    tolerated=1,
)
POLICIES = {policy.version: policy for policy in (BASE_POLICY, CURRENT_POLICY)}


def evaluate_rules(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Add the ``MEASUREMENTS`` columns and a ``failed_rules`` bitmask to each document.

    Rows are evaluated independently, without a shuffle. All metrics are 0 for null or empty text.
    See :mod:`loadcast.llm` for how duplicate rows, null ids, empty tables and extra columns are
    handled.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    metrics_udf = batch_udf(
        _measure_texts, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )
    failure_bits = (
        when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), failure_bits, lit(0).cast("long")
    )
    return with_struct_fields(docs, metrics_udf(to_utf8_bytes())).withColumn(
        "failed_rules", mask
    )


def apply_policy(
    rule_results: DataFrame, policy: FilterPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    is_kept = policy.keeps(col("failed_rules"))
    return rule_results.withColumns(
        {"kept": is_kept, "policy_version": lit(policy.version)}
    )


def compute_rule_ablations(
    rule_results: DataFrame,
    policy: FilterPolicy = CURRENT_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return one row per rule with its impact under ``policy``; empty input yields zeros.

    ``n_failed`` counts the documents that fail the rule, and ``n_failed_alone`` those that fail no
    other. Removing the rule would keep ``n_rescued`` more documents with ``rescued_words`` words.
    ``implies`` is the bitmask of other rules failed by every document that fails this one.
    """
    counts_by_mask = rule_results.groupBy("failed_rules").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    mask = col("failed_rules")

    def sum_if(col_name: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(col_name))), lit(0))

    def summarise_rule(rule: QualityRule) -> Column:
        fails_rule = mask.bitwiseAND(1 << rule.bit) != 0
        other_failures = mask.bitwiseAND(~(1 << rule.bit))
        newly_kept = policy.keeps(other_failures) & ~policy.keeps(mask)
        return struct(
            lit(rule.name).alias("rule"),
            sum_if("documents", fails_rule).alias("n_failed"),
            sum_if("documents", fails_rule & (other_failures == 0)).alias(
                "n_failed_alone"
            ),
            sum_if("documents", newly_kept).alias("n_rescued"),
            sum_if("words", newly_kept).alias("rescued_words"),
            coalesce(bit_and(when(fails_rule, other_failures)), lit(0)).alias(
                "implies"
            ),
        )

    return counts_by_mask.agg(
        array(*map(summarise_rule, rules)).alias("effects")
    ).select(inline("effects"))


def _measure_texts(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    data, hashes = words.data, words.hashes()
    text_idx, word_pos = arrays.expand_indices(words.counts)
    lowered = data | 0x20
    nonblank_lines = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts.to_pylist()
    ]
    return arrays.struct_column(
        n_words=words.counts,
        word_chars=words.count_bytes(words.in_word & (data & 0xC0 != 0x80)),
        n_symbols=words.count_bytes(
            reduce(operator.or_, (data == symbol for symbol in SYMBOLS))
        ),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in nonblank_lines]
        ),
        n_repeat_words=words.count_words(_in_repeated_windows(hashes, text_idx)),
        n_lines=np.array([len(lines) for lines in nonblank_lines]),
        n_echo_words=words.count_words(~arrays.changes(hashes) & (word_pos > 0)),
        n_letters=words.count_bytes(
            (lowered >= ord("a")) & (lowered <= ord("z")) | (data >= 0xC0)
        ),
        n_capitals=words.count_bytes((data >= ord("A")) & (data <= ord("Z"))),
        n_exclamations=words.count_bytes(data == ord("!")),
    )


def _in_repeated_windows(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    # Mix the text index into each word hash so n-grams that cross a text boundary are unique.
    ngrams = arrays.combine_hashes(hashes, text_idx.view(np.uint64))
    width = 1
    while width < REPEAT_WINDOW_WORDS:
        step = min(width, REPEAT_WINDOW_WORDS - width)
        ngrams = arrays.combine_hashes(ngrams[:-step], ngrams[step:])
        width = width + step
    order = np.argsort(ngrams)
    duplicate_idx = np.flatnonzero(~arrays.changes(ngrams[order]))
    starts = np.concatenate([order[duplicate_idx], order[duplicate_idx - 1]])
    covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        covered[starts + offset] = True
    return covered
