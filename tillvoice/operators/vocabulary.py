"""Statistics on the unhashed review vocabulary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.columns import with_empty_groups
from tillvoice.functions.statistics import sum_or_zero
from tillvoice.functions.text import has_text, terms, words
from tillvoice.functions.vectors import sparse_indices
from tillvoice.operators.joins import lookup_join
from tillvoice.operators.ranking import top_per_group
from tillvoice.operators.tfidf import hash_items
from tillvoice.scratch import materialize
from tillvoice.sizing import estimate_num_partitions

# A word is common if it accounts for at least 1/N of all (review, word) pairs, so at most N words
# are common.
MAX_COMMON_WORDS = 500_000


def explode_items(reviews: DataFrame, items: Column, name: str) -> DataFrame:
    """Explode ``items`` into rows of ``review_id``, zero-based ``pos`` and ``name``."""
    return reviews.select("review_id", F.posexplode(items).alias("pos", name))


def word_counts(reviews: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` per ``review_id``.

    Run-length encoding the sorted words within each row avoids shuffling every word.
    """
    sorted_df = reviews.select("review_id", F.sort_array(words()).alias("words"))
    run_ends = F.transform(
        "words",
        lambda word, index: F.when(~word.eqNullSafe(F.get("words", index + 1)), index),
    )
    runs_df = sorted_df.withColumn("ends", F.array_compact(run_ends))
    count_structs = F.transform(
        "ends",
        lambda end, run_index: F.struct(
            F.get("words", end).alias("word"),
            (end - F.coalesce(F.get("ends", run_index - 1), F.lit(-1))).alias("count"),
        ),
    )
    return runs_df.select("review_id", F.inline(count_structs))


def keywords(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` words per review by TF-IDF weight, breaking ties lexicographically.

    IDF weights of common words are broadcast, so only rare words are shuffled by word.
    The number of partitions used for ranking scales with the number of words.
    """
    spark = reviews.sparkSession
    tf_df = materialize(word_counts(reviews), "word-counts")
    num_docs = reviews.filter(has_text()).count()
    num_entries = tf_df.count()
    idf_df = tf_df.groupBy("word").agg(F.count("*").alias("docs"))
    idf_df = materialize(
        idf_df.withColumn("idf", F.log((num_docs + 1) / (F.col("docs") + 1)))
    )
    is_common = F.col("docs") >= num_entries / MAX_COMMON_WORDS
    common_words = F.broadcast(idf_df.filter(is_common))
    rare_words = idf_df.filter(~is_common)

    tfidf_cols = "review_id", "word", (F.col("count") * F.col("idf")).alias("weight")
    order_by = [F.desc("weight"), "word"]
    num_partitions = estimate_num_partitions(
        spark, rare_words.agg(sum_or_zero("docs")).first()[0]
    )
    rare_df = tf_df.join(common_words, "word", "left_anti")
    rare_df = lookup_join(
        rare_df, rare_words, ["word"], partitions=num_partitions
    ).select(*tfidf_cols)
    rare_df = top_per_group(rare_df, ["review_id"], order_by, k).drop("pos")
    candidates = tf_df.join(common_words, "word").select(*tfidf_cols).union(rare_df)
    candidates = candidates.repartition(
        estimate_num_partitions(spark, num_entries), "review_id"
    )
    top_words = top_per_group(candidates, ["review_id"], order_by, k)
    return top_words.select("review_id", "pos", "word", "weight")


def hash_collisions(reviews: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Compute hash collision statistics over the distinct terms for each feature width."""
    vocabulary = reviews.select(F.explode(terms()).alias("term")).distinct()
    for width in widths:
        vocabulary = hash_items(vocabulary, F.array("term"), width, f"hashed_{width}")
    bucket_structs = [
        F.struct(
            F.lit(width).alias("width"),
            sparse_indices(f"hashed_{width}")[0].alias("bucket"),
        )
        for width in widths
    ]
    buckets = (
        vocabulary.select(F.inline(F.array(bucket_structs)))
        .groupBy("width", "bucket")
        .count()
    )

    bucket_size = F.col("count")
    return (
        with_empty_groups(buckets, "width", widths)
        .groupBy("width")
        .agg(
            sum_or_zero(bucket_size).alias("num_terms"),
            F.count(bucket_size).alias("used_buckets"),
            sum_or_zero(F.when(bucket_size > 1, bucket_size)).alias("colliding_terms"),
            F.coalesce(F.max(bucket_size), F.lit(0)).alias("max_bucket_terms"),
        )
    )


def word_log_odds(labelled_reviews: DataFrame) -> DataFrame:
    """Compute add-one smoothed word log odds for positive vs. negative hand-labelled reviews."""
    label = F.col("hand_label")
    counts = (
        labelled_reviews.filter(label.isNotNull())
        .select(label, F.explode(words()).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(label).alias("positive_count"),
            F.count_if(~label).alias("negative_count"),
        )
    )
    counts = materialize(counts, "word-counts")
    positive = F.col("positive_count") + 1.0
    negative = F.col("negative_count") + 1.0
    totals = counts.agg(
        F.struct(F.sum(positive).alias("positive"), F.sum(negative).alias("negative"))
    ).scalar()
    odds = (positive * totals["negative"]) / (negative * totals["positive"])
    return counts.withColumn("log_odds", F.log(odds))
