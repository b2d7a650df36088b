"""Review text queries: tokenization, feature hashing, keywords and rule-based sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.functions.text import terms, tokens
from tillvoice.operators import tfidf, vocabulary
from tillvoice.operators.sentiment import with_hand_labels
from tillvoice.operators.tfidf import (
    COMPARED_WIDTHS,
    NARROW_WIDTH,
    WIDE_WIDTH,
    TfIdfModel,
)
from tillvoice.queries import shared_sql as sql
from tillvoice.queries.inputs import Inputs
from tillvoice.scratch import scratch_folder

_WITH_COUNTS = f"WITH {sql.tokens()}, {sql.term_hashes_cte()}, {sql.bucket_counts_cte(NARROW_WIDTH)}"
_WITH_IDF = f"{_WITH_COUNTS}, {sql.bucket_idf_cte(NARROW_WIDTH)}"


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into lower-case tokens."""
    return vocabulary.explode_items(Inputs(spark, data_dir).texts, tokens(), "token")


REVIEW_TOKENS_SQL = f"WITH {sql.tokens()} FROM tokens"


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens in their original order, with English stop words removed."""
    return vocabulary.explode_items(Inputs(spark, data_dir).texts, terms(), "term")


REVIEW_TERMS_SQL = f"""
WITH {sql.tokens()}
SELECT review_id, (row_number() OVER (PARTITION BY review_id ORDER BY pos) - 1)::INT AS pos, term
FROM terms"""


def hashed_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's term frequencies over 20 hash buckets."""
    term_counts = tfidf.with_term_counts(Inputs(spark, data_dir).texts)
    bucket_counts = tfidf.explode_vector(
        term_counts, ["review_id"], "term_counts", "term_count"
    )
    return bucket_counts.withColumn("term_count", F.col("term_count").cast("long"))


HASHED_TERM_FREQUENCY_SQL = f"{_WITH_COUNTS} FROM counts"


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit inverse document frequency weights for the 20 hash buckets on all reviews."""
    return TfIdfModel.fit(Inputs(spark, data_dir).texts).weights(spark)


IDF_WEIGHTS_SQL = f"{_WITH_IDF} FROM idf"


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 20-bucket TF-IDF model on all reviews and return each review's feature weights."""
    reviews = Inputs(spark, data_dir).texts
    features = TfIdfModel.fit(reviews).transform(reviews)
    return tfidf.explode_vector(features, ["review_id"], "features", "weight")


TFIDF_FEATURES_SQL = f"""{_WITH_IDF}
SELECT review_id, bucket, term_count * idf AS weight FROM counts JOIN idf USING (bucket)"""


def tfidf_saved_model_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a high-dimensional TF-IDF model, then load it to transform uploaded reviews."""
    inputs = Inputs(spark, data_dir)
    model_dir = scratch_folder(spark, "tfidf-model")
    TfIdfModel.fit(inputs.texts, WIDE_WIDTH).save(spark, model_dir)
    features = TfIdfModel.load(spark, model_dir).transform(inputs.uploaded_reviews)
    return tfidf.explode_vector(features, ["upload_id", "cid"], "features", "weight")


TFIDF_SAVED_MODEL_APPLY_SQL = f"""
WITH {sql.UPLOADED_REVIEWS_CTE}, {sql.tokens()}, {sql.tokens("uploaded", prefix="new_")},
{sql.term_hashes_cte("(FROM terms UNION ALL FROM new_terms)")},
{sql.bucket_counts_cte(WIDE_WIDTH)}, {sql.bucket_counts_cte(WIDE_WIDTH, prefix="new_")},
{sql.bucket_idf_cte(WIDE_WIDTH)}
SELECT upload_id, cid, bucket, term_count * idf AS weight
FROM uploaded JOIN new_counts USING (review_id) JOIN idf USING (bucket)"""


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count term hash collisions at the daily job's bucket count and at larger bucket counts."""
    return vocabulary.hash_collisions(Inputs(spark, data_dir).texts, COMPARED_WIDTHS)


HASH_COLLISION_AUDIT_SQL = f"""
WITH {sql.tokens()}, {sql.term_hashes_cte()},
widths AS (SELECT unnest({list(COMPARED_WIDTHS)}) AS width),
loads AS (SELECT width, (h % width + width) % width, count(*) AS n FROM hashes, widths GROUP BY ALL)
SELECT width, coalesce(sum(n), 0)::BIGINT AS num_terms, count(n) AS used_buckets,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS colliding_terms,
       coalesce(max(n), 0) AS max_bucket_terms
FROM widths LEFT JOIN loads USING (width) GROUP BY width"""


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's top five keywords by TF-IDF, without feature hashing."""
    return vocabulary.keywords(Inputs(spark, data_dir).texts)


REVIEW_KEYWORDS_SQL = f"""
WITH {sql.tokens()},
weighted AS (
    SELECT review_id, term AS word,
           count(*) * ln(((SELECT count(*) FROM movie_review WHERE review_str <> '') + 1)
                         / (count(*) OVER (PARTITION BY term) + 1)) AS weight
    FROM terms WHERE term <> '' GROUP BY review_id, term)
SELECT review_id, row_number() OVER (PARTITION BY review_id ORDER BY weight DESC, word)::INT AS pos,
       word, weight
FROM weighted QUALIFY pos <= 5"""


def customer_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each customer's review TF-IDF vectors into one 20-bucket profile."""
    reviews = Inputs(spark, data_dir).texts
    profiles = tfidf.author_profiles(reviews, TfIdfModel.fit(reviews))
    bucket_weights = profiles.select(
        "*", F.posexplode("profile").alias("bucket", "mean_weight")
    )
    return bucket_weights.select("cid", "bucket", "num_texts", "mean_weight")


CUSTOMER_TEXT_PROFILE_SQL = f"""{_WITH_IDF}
SELECT cid, bucket, count(*) AS num_texts, avg(coalesce(term_count, 0) * idf) AS mean_weight
FROM (FROM movie_review, idf WHERE cid IS NOT NULL AND review_str <> '')
LEFT JOIN counts USING (review_id, bucket) GROUP BY cid, bucket"""


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's sentiment score, label and positive flag using the curated lexicon."""
    return Inputs(spark, data_dir).lexicon_reviews.drop("review_str")


LEXICON_SENTIMENT_SQL = f"""
WITH {sql.LEXICON_SCORED_CTE}
SELECT review_id, cid, score,
       CASE sign(score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END
           AS sentiment,
       positive_review
FROM scored"""


def sentiment_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's sentiment log-odds from hand-labelled reviews to extend the lexicon."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.word_log_odds(with_hand_labels(inputs.texts, inputs.votes))


SENTIMENT_TERM_WEIGHTS_SQL = f"""
WITH {sql.tokens()}, {sql.LABELLED_REVIEWS_CTE},
counted AS (
    SELECT term AS word, count(*) FILTER (hand_label) AS positive_count,
           count(*) FILTER (NOT hand_label) AS negative_count
    FROM terms JOIN labelled USING (review_id) WHERE term <> '' GROUP BY term)
SELECT *, ln((positive_count + 1) * sum(negative_count + 1) OVER ()
             / ((negative_count + 1) * sum(positive_count + 1) OVER ())) AS log_odds
FROM counted"""
