"""Tests for weakly supervised toxicity detection. The abusive text is synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import collect_tuples
from tillvoice.llm.label_model import fit_label_model
from tillvoice.llm.logistic import Features, fit_logistic, sigmoid
from tillvoice.llm.toxicity import (
    drop_toxic,
    summarise_labeling_functions,
    toxicity_score,
    train_toxicity_model,
)
from tillvoice.llm.toxicity_voters import (
    BUILT_IN_LEXICONS,
    apply_labeling_functions,
    split_lowercase_words,
    labeling_function_names,
)

LEXICON_WORDS = "idiot moron stupid worthless loser pathetic".split()
OUT_OF_LEXICON_WORDS = [f"zrak{suffix}" for suffix in "a ul ish or em".split()]


def corpus(
    seed: int, size: int, toxic_words: list[str]
) -> tuple[list[str], np.ndarray]:
    rng = random.Random(seed)
    is_toxic = np.arange(size) % 8 == 0
    insults = (" ".join(rng.sample(toxic_words, 3)) * int(toxic) for toxic in is_toxic)
    return [
        f"{prose(rng, 40)} {insult} {prose(rng, 20)}" for insult in insults
    ], is_toxic


def score_texts(spark, texts: list[str], model) -> np.ndarray:
    return np.array(
        collect_tuples(documents(spark, texts).select(toxicity_score("text", model)))
    )[:, 0]


def test_label_model_recovers_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(30_000) < 0.2
    rates = np.array(
        [[0.01, 0.02, 0.05, 0.03, 0.02, 0.2], [0.8, 0.7, 0.6, 0.7, 0.5, 0.3]]
    )
    votes = rng.random((len(true_labels), 6)) < rates[true_labels.astype(int)]
    votes = np.column_stack([votes, votes[:, 5]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    np.testing.assert_allclose(model.rates[:, :6], rates, atol=0.04)
    assert model.parents[6] == 5 or model.parents[5] == 6
    assert np.mean((model.posterior(votes) > 0.5) == true_labels) > 0.97
    assert model.posterior(np.array([[False] * 5 + [True] * 2])) < 0.1


def test_logistic_regression_fits_soft_targets():
    dense_features = np.random.default_rng(0).normal(size=(500, 2))
    model = fit_logistic(
        Features.only_dense(dense_features), sigmoid(dense_features @ [2, -1] + 0.5)
    )
    np.testing.assert_allclose([*model.dense, model.bias], [2, -1, 0.5], atol=0.02)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("An idiom about trashcans.", []),
        ("«CRÉTIN»", ["terms_one", "insults_one"]),
        ("Just shut up, I will hurt you", ["threat", "dismissal"]),
        ("what an id1ot", ["masked_swearing"]),
    ],
)
def test_labeling_function_votes(text, expected):
    texts = pa.array([text])
    (votes,) = apply_labeling_functions(
        texts, split_lowercase_words(texts), BUILT_IN_LEXICONS
    )
    assert (
        np.array(labeling_function_names(BUILT_IN_LEXICONS))[votes].tolist() == expected
    )


def test_learns_lexicon_words_without_labels(spark, labels_of):
    model = train_toxicity_model(
        documents(spark, corpus(0, 400, LEXICON_WORDS)[0]), labels_of([])
    )
    texts, is_toxic = corpus(1, 200, LEXICON_WORDS)
    assert ((score_texts(spark, texts, model) >= 0.5) == is_toxic).all()


def test_learns_out_of_lexicon_words_from_labels_despite_duplicates(spark, labels_of):
    texts, is_toxic = corpus(0, 600, OUT_OF_LEXICON_WORDS)
    duplicate_text = f"{texts[0]} harmless passengers aboard"
    labels = [
        *enumerate(is_toxic[:300].astype(int).tolist()),
        *((doc_id, 1) for doc_id in range(600, 640)),
    ]
    docs_df = documents(spark, texts + [duplicate_text] * 40)
    model = train_toxicity_model(docs_df, labels_of(labels), max_training_rows=500)

    texts, is_toxic = corpus(1, 200, OUT_OF_LEXICON_WORDS)
    texts += [
        f"{texts[1]} harmless passengers aboard",
        prose(random.Random(2), 20_000) + texts[0],
    ]
    assert (score_texts(spark, texts, model) >= 0.5).tolist() == [
        *is_toxic,
        False,
        True,
    ]
    accuracy = {
        summary.voter: summary.accuracy
        for summary in summarise_labeling_functions(model)
    }
    assert accuracy["sure_words_one"] > 0.95 and accuracy["stems_two"] > 0.95


def test_edge_case_rows(odd_docs, labels_of):
    labels_df = labels_of([(5, 0), (5, 0), (4, None), (None, 1), (99, 1)])
    model = train_toxicity_model(odd_docs, labels_df)
    scores = [
        score
        for (score,) in collect_tuples(odd_docs.select(toxicity_score("text", model)))
    ]
    assert all(0 <= score < 0.5 for score in scores) and scores[0] == scores[1]
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )


def test_empty_input(spark, no_docs, labels_of):
    model = train_toxicity_model(no_docs, labels_of([]))
    assert drop_toxic(no_docs, model).isEmpty() and score_texts(
        spark, ["text"], model
    ) == [0.5]
