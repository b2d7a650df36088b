"""Rule-based sentiment scorers and the hand labels used to evaluate them.

A *scorer* takes reviews and returns the same rows with a non-null ``positive_review`` column.
The jobs accept any scorer, including one backed by a trained model.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.text import TEXT_COLUMN, has_text, tokens
from tillvoice.operators.joins import lookup_join
from tillvoice.operators.tfidf import NARROW_WIDTH, TfIdfModel

Scorer = Callable[[DataFrame], DataFrame]

# Maximum number of lexicon terms to inline in the query as a literal.
INLINE_LEXICON_TERMS = 1_000


def score_by_features(reviews: DataFrame, width: int = NARROW_WIDTH) -> DataFrame:
    """Fit TF-IDF and, as a placeholder rule, label reviews with non-null ``features`` positive."""
    features_df = TfIdfModel.fit(reviews, width).transform(reviews)
    return with_sentiment(features_df, is_positive=F.col("features").isNotNull())


def score_by_presence(reviews: DataFrame) -> DataFrame:
    """Label reviews with text positive, matching :func:`score_by_features` without TF-IDF."""
    return with_sentiment(reviews, is_positive=has_text())


def score_by_lexicon(
    reviews: DataFrame, lexicon: DataFrame, max_inline_terms: int = INLINE_LEXICON_TERMS
) -> DataFrame:
    """Add ``score``, the total ``weight`` of the tokens that match a lexicon ``term``.

    A small lexicon is inlined to avoid a shuffle. A larger one is joined.
    """
    entries = lexicon.select("term", "weight").take(max_inline_terms + 1)
    if len(entries) <= max_inline_terms:
        scored_df = reviews.withColumn("score", _inline_score(dict(entries)))
    else:
        scored_df = _with_joined_score(reviews, lexicon)
    return with_sentiment(
        scored_df, is_positive=F.col("score") > 0, is_negative=F.col("score") < 0
    )


def with_sentiment(
    reviews: DataFrame, is_positive: Column, is_negative: Column | None = None
) -> DataFrame:
    """Add the ``sentiment`` label (neutral by default) and the ``positive_review`` flag."""
    label = F.when(is_positive, "positive")
    if is_negative is not None:
        label = label.when(is_negative, "negative")
    labelled_df = reviews.withColumn("sentiment", label.otherwise("neutral"))
    return labelled_df.withColumn("positive_review", F.col("sentiment") == "positive")


def majority_votes(votes: DataFrame) -> DataFrame:
    """Return the ``majority`` vote per ``review_id``; null on a tie or if all were skipped."""
    margin = F.count_if("is_positive") - F.count_if(~F.col("is_positive"))
    return votes.groupBy("review_id").agg(
        F.when(margin != 0, margin > 0).alias("majority")
    )


def with_hand_labels(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``hand_label``, the majority vote; null on a tie, without votes or without text."""
    majority_df = majority_votes(votes).toDF("review_id", "_majority")
    # Check for text before the join so the text column can be pruned from the shuffle if unused.
    joined_df = reviews.withColumn("_has_text", has_text()).join(
        majority_df, "review_id", "left"
    )
    label = F.when(F.col("_has_text"), F.col("_majority"))
    return joined_df.select(*reviews.columns, label.alias("hand_label"))


def _inline_score(weights: dict[str, int]) -> Column:
    zero = F.lit(0).cast("long")
    if not weights:
        return zero
    weight_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    # Map lookups are linear scans, so pre-filter the tokens with a hash-based membership test.
    matches = F.filter(tokens(), lambda token: token.isin(list(weights)))
    return F.coalesce(
        F.aggregate(matches, zero, lambda acc, token: acc + weight_map[token]), zero
    )


def _with_joined_score(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score each distinct text once, using its hash as the join key so reviews need no id."""
    keyed_df = reviews.withColumn("_digest", F.unhex(F.sha2(TEXT_COLUMN, 256)))
    distinct_texts = keyed_df.select("_digest", TEXT_COLUMN).distinct()
    tokens_df = distinct_texts.select("_digest", F.explode(tokens()).alias("term"))
    weighted_df = lookup_join(tokens_df, lexicon, ["term"])
    scores = weighted_df.groupBy("_digest").agg(F.sum("weight").alias("score"))
    scored_df = lookup_join(keyed_df, scores, ["_digest"], "left")
    return scored_df.select(
        *reviews.columns, F.coalesce("score", F.lit(0)).alias("score")
    )
