"""Topic modelling of reviews with latent Dirichlet allocation (LDA)."""

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.text import tokenize_words, has_text
from tillvoice.functions.vectors import sparse_indices
from tillvoice.models.lda import TopicModel
from tillvoice.scratch import materialize

# Relative document frequency bounds for vocabulary words. The lower bound caps the vocabulary at
# 500 times the mean number of words per document, regardless of corpus size.
_MIN_SHARE, _MAX_SHARE = 0.002, 0.1
_MIN_DOC_FREQ = 2


def customer_topics(
    reviews: DataFrame, num_topics: int = 10, num_words: int = 10, seed: int = 7
) -> DataFrame:
    """Return one row per review author and topic, with the topic's ``top_words`` and ``share``.

    Only reviews with text are used. An author's shares sum to one and are averaged over their
    ``num_reviews`` reviews. A review with no in-vocabulary words gets the prior topic distribution.
    Reviews without an author are used only for training.
    """
    docs = reviews.filter(has_text()).select("cid", _distinct_words().alias("words"))
    docs = materialize(docs, "words")
    if vocabulary := _build_vocabulary(docs):
        doc_topics, top_words = _fit_topic_model(
            docs, vocabulary, num_topics, num_words, seed
        )
    else:
        doc_topics = docs.select(
            "cid", F.lit([1 / num_topics] * num_topics).alias("mix")
        )
        top_words = [""] * num_topics

    shares = F.array([F.avg(F.col("mix")[topic]) for topic in range(num_topics)])
    authors = doc_topics.dropna(subset="cid").groupBy("cid")
    authors = authors.agg(shares.alias("shares"), F.count("*").alias("num_reviews"))
    return authors.select("*", F.posexplode("shares").alias("topic", "share")).select(
        "cid",
        "topic",
        F.lit(top_words)[F.col("topic")].alias("top_words"),
        "share",
        "num_reviews",
    )


def _fit_topic_model(
    docs: DataFrame, vocabulary: list[str], num_topics: int, num_words: int, seed: int
) -> tuple[DataFrame, list[str]]:
    """Fit LDA and return per-document topic distributions (``mix``) and per-topic top words."""
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "words", "features")
    indexed = vectorizer.transform(docs).select(
        "cid", sparse_indices("features").alias("words")
    )
    indexed = materialize(indexed, "word-numbers")
    model = TopicModel.fit(indexed, len(vocabulary), num_topics, seed)
    top_indices = np.argsort(-model.topics, kind="stable")[:, :num_words]
    top_words = [
        " ".join(vocabulary[index] for index in indices) for indices in top_indices
    ]
    return model.mixes(indexed), top_words


def _distinct_words() -> Column:
    """Deduplicate each review's words, so that a few very long reviews cannot dominate topics."""
    return F.array_distinct(tokenize_words())


def _build_vocabulary(docs: DataFrame) -> list[str]:
    """Return the words within the document frequency bounds.

    A very small or uniform corpus may have none, in which case only ``_MIN_SHARE`` is applied.
    """
    num_docs = docs.count()
    doc_freq = docs.select(F.explode("words").alias("word")).groupBy("word").count()
    frequent = sorted(
        doc_freq.filter(F.col("count") >= _MIN_SHARE * num_docs).collect()
    )
    vocabulary = [
        word
        for word, count in frequent
        if _MIN_DOC_FREQ <= count <= _MAX_SHARE * num_docs
    ]
    return vocabulary or [word for word, _ in frequent]
