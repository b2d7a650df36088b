"""Evaluation of sentiment scorers and feature widths against held-out hand labels."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.text import tokenize_with_negation
from tillvoice.models.holdout import NUM_FOLDS, assign_fold
from tillvoice.models.sentiment import SentimentModel, class_counts, with_data_split
from tillvoice.operators.sentiment import Scorer, with_hand_labels
from tillvoice.operators.tfidf import hash_items
from tillvoice.scratch import materialize
from tillvoice.sizing import ensure_min_parallelism

# Models keyed by (feature width, held-out fold).
_ModelsByWidthAndFold = dict[tuple[int, int], SentimentModel]


def compare_scorers(
    reviews: DataFrame, votes: DataFrame, scorers: Mapping[str, Scorer]
) -> DataFrame:
    """Return one row per scorer with its error counts and accuracy on the held-out reviews."""
    held_out = with_data_split(reviews, votes).filter(F.col("data_split") == "holdout")
    held_out = materialize(held_out, "held-out")
    prediction = F.col("positive_review")
    label = F.col("hand_label")
    metrics = [
        scorer(held_out).agg(
            F.lit(name).alias("rule"),
            F.count("*").alias("num_reviews"),
            F.count_if(prediction & ~label).alias("false_positives"),
            F.count_if(~prediction & label).alias("false_negatives"),
            F.try_divide(F.count_if(prediction == label), F.count("*")).alias(
                "accuracy"
            ),
        )
        for name, scorer in scorers.items()
    ]
    return reduce(DataFrame.union, metrics)


def compare_widths(
    reviews: DataFrame, votes: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return cross-validation accuracy per feature width and fold, flagging the best width.

    One pass over the labelled reviews trains all models and a second evaluates them. Accuracy is
    null if a fold is empty or its training set is missing a class.
    """
    examples = materialize(_build_examples(reviews, votes, widths), "examples")
    counts = class_counts(examples, "width", "fold").toArrow()
    models = {
        (width, fold): SentimentModel.from_counts(
            counts.filter((pc.field("width") == width) & (pc.field("fold") != fold)),
            width,
        )
        for width, fold in product(widths, range(NUM_FOLDS))
    }
    metadata = F.array([_model_metadata(*key, model) for key, model in models.items()])
    results = (
        reviews.sparkSession.tvf.inline(metadata)
        .join(_score_held_out_folds(examples, models), ["width", "fold"], "left")
        .select(
            "width",
            "fold",
            "num_train",
            F.coalesce("num_test", F.lit(0)).alias("num_test"),
            F.when(F.col("has_both_classes"), F.col("accuracy")).alias("accuracy"),
        )
    )
    return _mark_best_width(materialize(results, "accuracies"))


def _build_examples(
    reviews: DataFrame, votes: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return ``fold``, ``hand_label`` and ``buckets`` for each labelled review and ``width``."""
    labelled = with_hand_labels(reviews, votes).dropna(subset="hand_label")
    df = labelled.withColumns(
        {"fold": assign_fold("review_id"), "words": tokenize_with_negation()}
    )
    for width in widths:
        df = hash_items(df, F.col("words"), width, str(width), binary=True)
    df = df.unpivot(["fold", "hand_label"], list(map(str, widths)), "width", "buckets")
    return df.withColumn("width", F.col("width").cast("int"))


def _score_held_out_folds(
    examples: DataFrame, models: _ModelsByWidthAndFold
) -> DataFrame:
    """Compute accuracy per width and fold, using the model trained without that fold."""
    df = ensure_min_parallelism(examples)
    log_odds = []
    for (width, fold), model in models.items():
        df = model.with_log_odds(df, "buckets", f"odds_{width}_{fold}")
        is_test_row = (F.col("width") == width) & (F.col("fold") == fold)
        log_odds.append(F.when(is_test_row, F.col(f"odds_{width}_{fold}")))
    is_correct = (F.coalesce(*log_odds) > 0) == F.col("hand_label")
    return df.groupBy("width", "fold").agg(
        F.count("*").alias("num_test"),
        (F.count_if(is_correct) / F.count("*")).alias("accuracy"),
    )


def _model_metadata(width: int, fold: int, model: SentimentModel) -> Column:
    return F.struct(
        F.lit(width).alias("width"),
        F.lit(fold).alias("fold"),
        F.lit(sum(model.class_sizes)).cast("long").alias("num_train"),
        F.lit(all(model.class_sizes)).alias("has_both_classes"),
    )


def _mark_best_width(results: DataFrame) -> DataFrame:
    """Flag the width with the highest mean accuracy.

    Means are rounded to 12 decimal places so that summation order cannot break a tie.
    """
    means = (
        results.groupBy("width")
        .agg(F.round(F.avg("accuracy"), 12).alias("mean"))
        .dropna()
    )
    best_width = (
        means.orderBy(F.desc("mean"), "width").limit(1).select("width").scalar()
    )
    return results.withColumn("is_best", F.col("width").eqNullSafe(best_width))
