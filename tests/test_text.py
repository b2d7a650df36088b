"""Tests for tokenization, feature hashing and rule-based sentiment scoring."""

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer

from tests.awkward_tables import generate_review_text
from tests.support import (
    collect_multiset,
    create_df,
    create_reviews_df,
    collect_tuples,
    get_max_stage_tasks,
)
from tillvoice import sizing
from tillvoice.functions.stop_words import STOP_WORDS
from tillvoice.functions.text import (
    has_text,
    tokenize_with_negation,
    terms,
    tokens,
    words,
)
from tillvoice.operators import sentiment, vocabulary
from tillvoice.operators.tfidf import TfIdfModel, explode_vector, with_term_counts


@pytest.fixture(scope="module")
def reviews(spark):
    rng = random.Random(1)
    return create_reviews_df(
        spark,
        [generate_review_text(rng) for _ in range(300)] + ["good " * 30_000 + "bad"],
    )


@pytest.mark.parametrize(
    ("text", "expected_tokens", "expected_terms"),
    [
        ("Good  Film!", ["good", "", "film!"], ["good", "", "film!"]),
        (" a b  ", ["", "a", "b"], ["", "b"]),
        ("x\ty\r\nz\v\f", ["x", "y", "", "z"], ["x", "y", "", "z"]),
        ("A\N{NO-BREAK SPACE}É", ["a\N{NO-BREAK SPACE}é"], ["a\N{NO-BREAK SPACE}é"]),
        ("The the, THE", ["the", "the,", "the"], ["the,"]),
        (" \t ", [], []),
        ("", None, None),
        (None, None, None),
    ],
)
def test_extracts_tokens_terms_and_words(spark, text, expected_tokens, expected_terms):
    expected_words = expected_terms and [term for term in expected_terms if term]
    tokenized = create_reviews_df(spark, [text]).select(tokens(), terms(), words())
    assert collect_tuples(tokenized) == [
        (expected_tokens, expected_terms, expected_words)
    ]


def test_tokenizer_strips_markup_and_preserves_negation(spark):
    reviews = create_reviews_df(spark, ["It is NOT great.<br/>The knot isn't dull!"])
    (actual_tokens,) = reviews.select(tokenize_with_negation()).first()
    assert {"not_great", "knot", "not_dull"} <= set(actual_tokens)
    assert not {"great", "dull", "br", "the"} & set(actual_tokens)


def test_stop_words_match_spark_ml_defaults(spark):
    assert STOP_WORDS == sorted(StopWordsRemover.loadDefaultStopWords("english"))


def test_terms_hash_to_expected_buckets(spark):
    term_counts = with_term_counts(create_reviews_df(spark, ["good  bad GOOD é"]))
    entries = explode_vector(term_counts, [], "term_counts", "n")
    assert dict(collect_tuples(entries)) == {8: 2, 12: 1, 16: 1, 3: 1}


@pytest.mark.parametrize("width", [20, 1024])
def test_tfidf_features_match_spark_ml_pipeline(reviews, width):
    texts = reviews.filter(has_text())
    stages = [Tokenizer(), StopWordsRemover(), HashingTF(numFeatures=width), IDF()]
    columns = ["review_str", "split", "kept", "hashed", "expected"]
    for stage, input_col, output_col in zip(stages, columns, columns[1:]):
        stage.setInputCol(input_col).setOutputCol(output_col)
    features = TfIdfModel.fit(reviews, width).transform(texts)
    for row in Pipeline(stages=stages).fit(texts).transform(features).collect():
        np.testing.assert_allclose(
            row.features.toArray(), row.expected.toArray(), rtol=1e-12
        )


def test_reloaded_model_preserves_weights_and_handles_unseen_terms(spark, tmp_path):
    fitted = TfIdfModel.fit(
        create_reviews_df(spark, ["good film", "film", " ", "", None]), 1024
    )
    fitted.save(spark, str(tmp_path))
    loaded = TfIdfModel.load(spark, str(tmp_path))
    assert (loaded.width, loaded.num_docs) == (1024, 3)
    weights = (
        loaded.transform(create_reviews_df(spark, ["unseen unseen film"]))
        .first()
        .features.values
    )
    assert sorted(weights) == pytest.approx([np.log(4 / 3), 2 * np.log(4)])


def test_score_by_features_matches_score_by_presence(reviews):
    columns = ["review_id", "sentiment", "positive_review"]
    feature_scores = collect_multiset(sentiment.score_by_features(reviews)[columns])
    assert feature_scores == collect_multiset(
        sentiment.score_by_presence(reviews)[columns]
    )
    assert {row[1:] for row in feature_scores} == {
        ("positive", True),
        ("neutral", False),
    }


def test_lexicon_join_matches_inline_scoring(spark, reviews, either_plan):
    lexicon = create_df(
        spark, "term string, weight int", [("good", 2**31 - 1), ("bad", -3), ("", 1)]
    )
    joined = sentiment.score_by_lexicon(reviews, lexicon, max_inline_terms=2)
    assert collect_multiset(joined) == collect_multiset(
        sentiment.score_by_lexicon(reviews, lexicon)
    )


def test_hand_labels_require_majority_vote_and_nonempty_text(spark):
    votes = [(0, True), (0, True), (0, False), (1, True), (1, False)]
    votes += [(2, None), (3, True), (9, True)]
    labelled = sentiment.with_hand_labels(
        create_reviews_df(spark, ["a", "b", "c", "", "e"]),
        create_df(spark, "review_id long, is_positive boolean", votes),
    )
    labels = dict(collect_tuples(labelled["review_id", "hand_label"]))
    assert labels == {0: True, 1: None, 2: None, 3: None, 4: None}


def test_keyword_ranking_scales_parallelism_without_changing_results(
    spark, monkeypatch, either_plan
):
    texts = [
        " ".join(f"w{step}_{n // step}" for step in range(1, 9)) for n in range(50)
    ]
    reviews = create_reviews_df(spark, texts)
    results = []
    expected = collect_multiset(vocabulary.keywords(reviews))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(vocabulary, "MAX_COMMON_WORDS", 100)
    assert (
        get_max_stage_tasks(
            spark,
            lambda: results.append(collect_multiset(vocabulary.keywords(reviews))),
        )
        >= 40
    )
    assert results == [expected]
