"""Tests for text metrics, quality rules and the discriminant model, using synthetic text."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, words
from tests.support import collect_multiset, create_df, collect_tuples
from tillvoice.llm import quality_rules as rules
from tillvoice.llm.measurements import measure
from tillvoice.llm.quality_model import (
    fit_discriminant,
    quality_score,
    train_quality_model,
)

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXT_FRAGMENTS = [
    "a ",
    "b ",
    "a",
    "A",
    "\n",
    "\n",
    "\r",
    " ",
    "\v",
    "\u00a0",
    "😀",
    "#",
    "<",
]


def plain_counts(text: str | None) -> list[int]:
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    ]


def junk(rng: random.Random, count: int) -> str:
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "$$$ "),
        lambda text: " ".join(
            word for word in text.split()[: count // 10] for _ in range(10)
        ),
    ]
    return rng.choice(corruptions)(prose(rng, count))


def create_rule_results_df(spark, failures: list[list[str]], checked=rules.RULES):
    rows = [
        (10, rules.rule_mask(failed), rules.rule_mask(checked)) for failed in failures
    ]
    return create_df(spark, "n_words long, failed_rules long, checked_rules long", rows)


class TestMeasurements:
    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
        )
    )
    def test_base_counts_match_python_reference(self, texts):
        counts = measure(pa.array(texts))
        actual = np.column_stack([counts[name] for name in BASE_COUNTS]).tolist()
        assert actual == list(map(plain_counts, texts))

    def test_extended_counts(self):
        counts = measure(pa.array(["x", "- Été Été 42\nso...\n- Été Été 42\n\ufffd"]))
        assert {
            name: values[1]
            for name, values in counts.items()
            if name not in BASE_COUNTS
        } == {
            "n_letters": 14,
            "n_capitals": 4,
            "n_digits": 4,
            "n_punctuation": 5,
            "n_garbled": 1,
            "n_distinct_words": 5,
            "n_letter_words": 5,
            "n_stutters": 2,
            "top_word_count": 4,
            "longest_word": 5,
            "n_lines": 4,
            "dup_line_chars": 12,
            "n_bullet_lines": 2,
            "n_ellipsis_lines": 1,
        }


class TestRules:
    def test_thresholds_and_failed_rule_names(self, spark):
        distinct_words = [f"word{n}," for n in range(50)]
        half_repeated = distinct_words[:30] + distinct_words[30:45] * 2
        texts = [
            distinct_words,
            distinct_words[1:],
            half_repeated,
            half_repeated[1:],
            map(str.upper, distinct_words),
        ]
        docs_df = documents(
            spark, [" ".join(text).replace("word", "letter") for text in texts]
        )
        result_df = rules.apply_policy(rules.evaluate_rules(docs_df))
        assert collect_tuples(
            result_df.select(rules.failed_rule_names(F.col("failed_rules")), "kept")
        ) == [
            ([], True),
            (["too_short"], False),
            ([], True),
            (["mostly_repeated"], False),
            (["shouting", "digit_heavy"], False),
        ]

    def test_policies_and_ablations_are_computed_from_bitmasks(self, spark):
        failures = [
            [],
            ["digit_heavy"],
            ["digit_heavy", "bullet_list"],
            ["shouting"],
            ["shouting"],
        ]
        rule_results_df = create_rule_results_df(
            spark, failures + [["shouting", "too_short"]]
        )
        retained_counts = {
            version: rules.apply_policy(rule_results_df, policy).filter("kept").count()
            for version, policy in rules.POLICIES.items()
        }
        assert retained_counts == {"base-1": 5, "balanced-1": 2, "strict-1": 1}
        assert sorted(
            collect_tuples(
                rules.compute_rule_ablations(rule_results_df).filter("n_failed > 0")
            )
        ) == [
            ("bullet_list", 1, 1, 10),
            ("digit_heavy", 2, 1, 10),
            ("shouting", 3, 2, 20),
            ("too_short", 1, 0, 0),
        ]
        comparison_df = rules.compare_policies(
            rule_results_df, rules.DEFAULT_POLICY, rules.STRICT_POLICY
        )
        assert sorted(collect_tuples(comparison_df)) == [
            (0, 0, 4, 40),
            (1, 0, 1, 10),
            (1, 1, 1, 10),
        ]

    def test_rejects_stale_results_missing_a_required_rule(self, spark):
        stale_df = create_rule_results_df(spark, [[]], checked=rules.BASE_RULES)
        assert rules.apply_policy(stale_df, rules.BASE_POLICY).first().kept
        with pytest.raises(Exception, match="ledger is older"):
            rules.apply_policy(stale_df).collect()

    def test_edge_case_rows(self, odd_docs, no_docs):
        rule_results_df = rules.evaluate_rules(odd_docs)
        expected = Counter(
            (doc_id, *plain_counts(text)) for doc_id, text in EDGE_CASE_ROWS
        )
        assert (
            collect_multiset(rule_results_df.select("doc_id", *BASE_COUNTS)) == expected
        )
        assert rule_results_df.first().failed_rules == rules.rule_mask(["too_short"])
        assert rules.compute_rule_ablations(rules.evaluate_rules(no_docs)).isEmpty()


class TestDiscriminant:
    def test_log_odds_match_gaussian_log_density_ratio(self):
        rng = np.random.default_rng(0)
        class_samples = [
            rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + n / 99
            for n in (99, 299)
        ]
        design_matrices = [
            np.column_stack([np.ones(len(samples)), samples])
            for samples in class_samples
        ]
        model = fit_discriminant(
            np.array([x.T @ x for x in design_matrices]), pooling=0, shrinkage=1e-12
        )

        def log_density(samples: np.ndarray, points: np.ndarray) -> np.ndarray:
            covariance = np.cov(samples.T, bias=True)
            centered = points - samples.mean(axis=0)
            squared_distance = np.sum(
                centered @ np.linalg.inv(covariance) * centered, axis=1
            )
            return -0.5 * (squared_distance + np.linalg.slogdet(covariance)[1])

        points = rng.normal(size=(20, 3))
        expected = (
            log_density(class_samples[1], points)
            - log_density(class_samples[0], points)
            + np.log(3)
        )
        np.testing.assert_allclose(model.log_odds(points), expected, rtol=1e-5)

    def test_separates_low_quality_text_from_prose_on_held_out_data(
        self, spark, labels_of
    ):
        rng = random.Random(0)
        is_good = np.arange(900) % 6 > 0
        texts = [
            (prose if good else junk)(rng, rng.randint(30, 400)) for good in is_good
        ]
        docs_df = documents(spark, texts)
        model = train_quality_model(
            docs_df, labels_of(enumerate(is_good[:500].astype(int).tolist()))
        )
        scores = np.array(collect_tuples(docs_df.select(quality_score("text", model))))[
            500:, 0
        ]
        assert np.mean((scores >= 0.3) == is_good[500:]) > 0.99

    def test_edge_case_rows(self, odd_docs, labels_of):
        model = train_quality_model(
            odd_docs, labels_of([(1, 0), (5, 1), (4, None), (99, 0)])
        )
        scores = [
            score
            for (score,) in collect_tuples(
                odd_docs.select(quality_score("text", model))
            )
        ]
        assert all(0 <= score <= 1 for score in scores)
        assert scores[0] == scores[1] < 0.5 < scores[4] == scores[5]

    @pytest.mark.parametrize(
        ("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)]
    )
    def test_falls_back_to_prior_when_a_class_is_missing(
        self, spark, labels_of, labels, expected
    ):
        docs_df = documents(spark, words(random.Random(0), 3))
        scores_df = docs_df.select(
            quality_score("text", train_quality_model(docs_df, labels_of(labels)))
        )
        np.testing.assert_allclose(collect_tuples(scores_df), expected)
