"""Rule-based quality filtering using per-document failure bitmasks.

The corpus is scanned once to produce a table of rule results (the ledger) with each document's
measurements and a bitmask of failed rules. A policy is just a pair of masks, so changing a policy,
comparing policies or running rule ablations never requires rescanning the text.

Most rules follow Rae et al., "Scaling language models", 2021, appendix A.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.measurements import measure_text

# Failure predicate for each rule. A rule's position here is its bit index. Persisted rule results
# depend on this order, so append new or changed rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "mostly_repeated": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "few_letter_words": "100 * n_letter_words < 80 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "stuttering": "100 * n_stutters > 20 * n_words",
    "garbled": "100 * n_garbled > word_chars",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "digit_heavy": "100 * n_digits > 25 * word_chars",
    "many_duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "long_duplicate_lines": "100 * dup_line_chars > 20 * (word_chars + n_words)",
    "one_word_dominates": "100 * top_word_count > 25 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "unpunctuated": "100 * n_punctuation < n_words",
    "endless_word": "longest_word > 1000",
    "too_long": "n_words > 100000",
}

BASE_RULES = ("too_short", "mostly_repeated")
_JUNK_RULES = ("symbol_heavy", "few_letter_words", "shouting", "stuttering", "garbled")


class Policy(NamedTuple):
    """Keeps documents that fail no ``fatal`` rules and at most ``tolerance`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failure_mask: Column) -> Column:
        within_tolerance = (
            F.bit_count(failure_mask.bitwiseAND(rule_mask(self.minor)))
            <= self.tolerance
        )
        return (failure_mask.bitwiseAND(rule_mask(self.fatal)) == 0) & within_tolerance


BASE_POLICY = Policy("base-1", BASE_RULES)
STRICT_POLICY = Policy("strict-1", tuple(RULES))
DEFAULT_POLICY = Policy(
    "balanced-1",
    fatal=BASE_RULES + _JUNK_RULES,
    minor=tuple(rule for rule in RULES if rule not in BASE_RULES + _JUNK_RULES),
    tolerance=1,
)
POLICIES = {
    policy.version: policy for policy in (BASE_POLICY, DEFAULT_POLICY, STRICT_POLICY)
}


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the measurements, and the ``failed_rules`` and ``checked_rules`` bitmasks.

    Produces one row per input row, regardless of ID. Null or empty text has all-zero measurements
    and fails only ``too_short``. A value exactly at a rule's threshold passes.
    """
    measured = docs.select("doc_id", measure_text("text").alias("counts"))
    failure_bits = [
        F.expr(predicate).cast("long") * rule_mask([rule])
        for rule, predicate in RULES.items()
    ]
    checked_mask = F.lit(rule_mask(RULES)).cast("long")
    counts = measured.select("doc_id", "counts.*")
    return counts.withColumns(
        {"failed_rules": sum(failure_bits), "checked_rules": checked_mask}
    )


def apply_policy(rule_results: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the ``policy`` version to the rule results."""
    is_kept = policy.keeps(_validated_failure_mask(policy))
    return rule_results.withColumns({"kept": is_kept, "policy": F.lit(policy.version)})


def failed_rule_names(failure_mask: Column) -> Column:
    """Decode a failure bitmask into an array of rule names."""
    names = [
        F.when(failure_mask.bitwiseAND(rule_mask([rule])) != 0, rule) for rule in RULES
    ]
    return F.array_compact(F.array(names))


def compute_rule_ablations(
    rule_results: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the effect of removing each rule from a policy. Empty input yields no rows.

    For each ``rule``, ``n_failed`` counts the documents that fail it. ``n_regained`` and
    ``words_regained`` count the additional documents and words the policy would keep without it.
    """
    rules = [
        F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).alias("bit"))
        for r in RULES
    ]
    mask_rule_pairs = _aggregate_by_failure_mask(rule_results, policy).select(
        "*", F.inline(F.array(rules))
    )
    failure_mask, bit = F.col("failed"), F.col("bit")
    is_regained = policy.keeps(
        failure_mask.bitwiseAND(F.bitwise_not(bit))
    ) & ~policy.keeps(failure_mask)
    return mask_rule_pairs.groupBy("rule").agg(
        _sum_where(failure_mask.bitwiseAND(bit) != 0, "n_docs").alias("n_failed"),
        _sum_where(is_regained, "n_docs").alias("n_regained"),
        _sum_where(is_regained, "n_words").alias("words_regained"),
    )


def compare_policies(
    rule_results: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Aggregate ``n_docs`` and ``n_words`` by ``kept_before`` and ``kept_after``."""
    failure_mask = F.col("failed")
    kept_flags = old_policy.keeps(failure_mask).alias("kept_before"), new_policy.keeps(
        failure_mask
    ).alias("kept_after")
    totals = [F.sum(name).alias(name) for name in ("n_docs", "n_words")]
    return (
        _aggregate_by_failure_mask(rule_results, old_policy, new_policy)
        .groupBy(*kept_flags)
        .agg(*totals)
    )


def _validated_failure_mask(*policies: Policy) -> Column:
    """Return the failure bitmask, failing the query if the results predate a required rule."""
    required_mask = rule_mask(
        rule for policy in policies for rule in policy.fatal + policy.minor
    )
    is_current = F.col("checked_rules").bitwiseAND(required_mask) == required_mask
    stale_error = F.raise_error(
        "the ledger is older than a rule of the policy; write it again"
    )
    return F.when(is_current, F.col("failed_rules")).otherwise(stale_error)


def _aggregate_by_failure_mask(rule_results: DataFrame, *policies: Policy) -> DataFrame:
    """Aggregate document and word counts by failure bitmask, which has low cardinality."""
    grouped = rule_results.groupBy(_validated_failure_mask(*policies).alias("failed"))
    return grouped.agg(F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
