"""Tests for ML model invariants on any input and model quality on holdout data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_multiset,
    create_df,
    line,
    create_purchases_df,
    create_reviews_df,
    settings,
    run_duckdb_query,
    collect_tuples,
)
from tillvoice.models import recommendations, sentiment
from tillvoice.models.clustering import segment_customers, cluster_reviews
from tillvoice.models.recommendations import recommend
from tillvoice.models.regression import fit_spend_regression
from tillvoice.models.repeat_purchase import repeat_purchase_scores
from tillvoice.models.topics import customer_topics
from tillvoice.operators.metrics import behaviour_metrics
from tillvoice.queries import models, shared_sql
from tillvoice.queries.inputs import Inputs
from tillvoice.queries.text import TFIDF_FEATURES_SQL


def load_manual_labels(data_dir: str) -> dict[int, bool]:
    return dict(
        run_duckdb_query(
            data_dir, f"WITH {shared_sql.LABELLED_REVIEWS_CTE} FROM labelled"
        )
    )


class TestSentiment:
    def test_every_review_is_labelled_split_and_scored(self, spark, any_dir):
        labels = load_manual_labels(any_dir)
        texts = dict(
            run_duckdb_query(
                any_dir, "SELECT review_id, lower(review_str) FROM movie_review"
            )
        )
        rows = models.sentiment_classifier(spark, any_dir).collect()
        assert sorted(row.review_id for row in rows) == sorted(texts)
        probability_by_text = {}
        for row in rows:
            expected_split = "train" if row.review_id % 5 else "holdout"
            assert row.hand_label == labels.get(row.review_id)
            assert row.data_split == (
                expected_split if row.review_id in labels else "unlabelled"
            )
            assert (row.probability is None) == (not texts[row.review_id])
            assert row.positive_review is ((row.probability or 0) > 0.5)
            assert (
                probability_by_text.setdefault(texts[row.review_id], row.probability)
                == row.probability
            )

    def test_holdout_accuracy(self, spark, sample_dir):
        holdout = models.sentiment_classifier(spark, sample_dir).where(
            "data_split = 'holdout'"
        )
        assert (
            np.mean(
                [row.hand_label == row.positive_review for row in holdout.collect()]
            )
            > 0.85
        )

    def test_training_is_independent_of_holdout_labels_and_partitioning(
        self, spark, sample_dir
    ):
        inputs = Inputs(spark, sample_dir)
        flipped_vote = F.col("is_positive") != (F.col("review_id") % 5 == 0)
        baseline_model = sentiment.train(inputs.reviews, inputs.votes)
        perturbed_model = sentiment.train(
            inputs.reviews.repartition(3),
            inputs.votes.withColumn("is_positive", flipped_vote),
        )
        assert collect_multiset(
            baseline_model.score(inputs.reviews)
        ) == collect_multiset(perturbed_model.score(inputs.reviews))

    def test_reloaded_model_matches_original_and_handles_negation(
        self, spark, tmp_path
    ):
        examples = [
            ("A good film.", True),
            ("Not bad!", True),
            ("bad", False),
            ("not good", False),
        ]
        labelled = create_df(
            spark, "review_str string, hand_label boolean", examples * 10
        )
        model = sentiment.SentimentModel.fit(labelled)
        model.save(spark, str(tmp_path))
        reviews = create_reviews_df(spark, ["GOOD", "It isn't good", "never bad", None])
        scored = sentiment.SentimentModel.load(spark, str(tmp_path)).score(reviews)
        assert collect_tuples(scored) == collect_tuples(model.score(reviews))
        assert [row.positive_review for row in scored.collect()] == [
            True,
            False,
            True,
            False,
        ]

    def test_learned_metrics_use_classifier_predictions(self, spark, any_dir):
        predictions = models.sentiment_classifier(spark, any_dir)
        expected = behaviour_metrics(Inputs(spark, any_dir).purchases, predictions)
        assert collect_multiset(
            models.learned_behaviour_metrics(spark, any_dir)
        ) == collect_multiset(expected)

    def test_width_tuning_reports_fold_sizes(self, spark, any_dir):
        fold_sizes = Counter(review_id % 5 for review_id in load_manual_labels(any_dir))
        rows = models.sentiment_width_tuning(spark, any_dir).collect()
        assert len({(row.width, row.fold) for row in rows}) == len(rows) == 15
        assert sum(row.is_best for row in rows) == (5 if fold_sizes else 0)
        for row in rows:
            assert (row.num_test, row.num_train) == (
                fold_sizes[row.fold],
                fold_sizes.total() - row.num_test,
            )
            assert (row.accuracy is None) == (row.num_test == 0)

    def test_width_tuning_matches_independently_trained_models(self, spark, sample_dir):
        inputs = Inputs(spark, sample_dir)
        holdout = sentiment.with_data_split(inputs.reviews, inputs.votes)
        holdout = holdout.where("data_split = 'holdout'")
        for row in (
            models.sentiment_width_tuning(spark, sample_dir).where("fold = 0").collect()
        ):
            scored = sentiment.train(inputs.reviews, inputs.votes, row.width).score(
                holdout
            )
            is_correct = [
                review.hand_label == review.positive_review
                for review in scored.collect()
            ]
            assert row.accuracy == pytest.approx(np.mean(is_correct))
            assert not row.is_best or (row.width > 20 and row.accuracy > 0.85)

    def test_rule_comparison_uses_holdout_labels(self, spark, any_dir):
        labels = {
            review_id: label
            for review_id, label in load_manual_labels(any_dir).items()
            if review_id % 5 == 0
        }
        inputs = Inputs(spark, any_dir)
        scored_by_rule = {
            "placeholder": inputs.flagged_reviews,
            "lexicon": inputs.lexicon_reviews,
            "model": models.sentiment_classifier(spark, any_dir),
        }
        expected = []
        for rule, reviews in scored_by_rule.items():
            predictions = dict(collect_tuples(reviews["review_id", "positive_review"]))
            error_counts = Counter(
                predictions[review_id]
                for review_id, label in labels.items()
                if predictions[review_id] != label
            )
            accuracy = 1 - error_counts.total() / len(labels) if labels else None
            expected.append(
                (rule, len(labels), error_counts[True], error_counts[False], accuracy)
            )
        assert_same_rows(
            collect_tuples(models.sentiment_rule_comparison(spark, any_dir)), expected
        )


def compute_squared_distances(
    points: np.ndarray, cluster_ids: np.ndarray
) -> np.ndarray:
    """Validate cluster assignments and return each point's squared distance to its centroid."""
    centroids = {
        cluster_id: points[cluster_ids == cluster_id].mean(axis=0)
        for cluster_id in set(cluster_ids)
    }
    assigned_distances = (
        (points - np.array([centroids[cluster_id] for cluster_id in cluster_ids])) ** 2
    ).sum(axis=1)
    nearest_distances = np.min(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.97
    assert len(
        {(*point, cluster_id) for point, cluster_id in zip(points, cluster_ids)}
    ) == len(set(map(tuple, points)))
    return assigned_distances


class TestClustering:
    def test_review_clusters(self, spark, any_dir, sample_dir):
        weights = defaultdict(lambda: np.zeros(20))
        for review_id, bucket, weight in run_duckdb_query(any_dir, TFIDF_FEATURES_SQL):
            weights[review_id][bucket] = weight
        clusters_pdf = models.review_clusters(spark, any_dir).toPandas()
        assert sorted(clusters_pdf.review_id) == sorted(
            key for key in weights if weights[key].any()
        )
        if clusters_pdf.empty:
            return
        points = np.array(
            [
                weights[key] / np.linalg.norm(weights[key])
                for key in clusters_pdf.review_id
            ]
        )
        distances = compute_squared_distances(
            points, clusters_pdf.cluster_id.to_numpy()
        )
        np.testing.assert_allclose(clusters_pdf.sq_distance, distances, atol=1e-9)
        if any_dir == sample_dir:
            assert set(clusters_pdf.cluster_id) == set(range(8))
            assert distances.mean() <= 0.8 * points.var(axis=0).sum()

    def test_customer_segments(self, spark, any_dir, sample_dir):
        expected = run_duckdb_query(
            any_dir,
            f"""
            WITH {shared_sql.BUYER_TOTALS_CTE}, {shared_sql.PLACEHOLDER_SCORED_CTE}, {shared_sql.REVIEWER_TOTALS_CTE}
            SELECT customer_id, coalesce(spend, 0), lines, coalesce(reviews, 0)
            FROM buyers LEFT JOIN authors USING (customer_id) WHERE customer_id IS NOT NULL""",
        )
        rows = collect_tuples(models.customer_segments(spark, any_dir))
        assert sorted(row[:4] for row in rows) == sorted(expected)
        if not rows:
            return
        log_features = np.log1p(
            np.array([row[1:4] for row in rows], dtype=float).clip(0)
        )
        segments = np.array([row[4] for row in rows])
        distances = compute_squared_distances(
            (log_features - log_features.mean(axis=0)) / log_features.std(axis=0),
            segments,
        )
        if any_dir == sample_dir:
            assert set(segments) == set(range(5))
            assert distances.mean() <= 0.45 * 3

    def test_distinct_reviews_get_separate_clusters_when_fewer_than_k(self, spark):
        clustered = cluster_reviews(
            create_reviews_df(spark, ["good", "bad", "bad", "the"])
        ).collect()
        assert len(clustered) == 3 and len({row.cluster_id for row in clustered}) == 2
        assert all(row.sq_distance == 0 for row in clustered)

    def test_identical_customers_form_one_segment(self, spark):
        purchases = create_purchases_df(
            spark, [line(customer_id) for customer_id in range(3)]
        )
        segments = segment_customers(purchases, create_reviews_df(spark, []))
        assert collect_multiset(segments.select("segment")) == {(0,): 3}


class TestTopics:
    def test_topic_shares_sum_to_one_per_reviewer(self, spark, any_dir):
        topics_pdf = models.review_topics(spark, any_dir).toPandas()
        assert not topics_pdf.duplicated(["cid", "topic"]).any()
        assert (topics_pdf.groupby("topic").top_words.nunique() == 1).all()
        np.testing.assert_allclose(topics_pdf.groupby("cid").share.sum(), 1.0)
        review_counts_sql = """SELECT cid, count(*) FROM movie_review
                     WHERE review_str <> '' AND cid IS NOT NULL GROUP BY cid"""
        assert dict(zip(topics_pdf.cid, topics_pdf.num_reviews)) == dict(
            run_duckdb_query(any_dir, review_counts_sql)
        )

    @pytest.mark.parametrize("texts", [["good film", "the"], [" ", "the"]])
    def test_reviewer_without_informative_terms_gets_prior_distribution(
        self, spark, texts
    ):
        topics_pdf = customer_topics(
            create_reviews_df(spark, texts, [1, 2]), num_topics=2
        ).toPandas()
        assert topics_pdf.groupby("cid").share.sum().to_dict() == pytest.approx(
            {1: 1.0, 2: 1.0}
        )

    def test_recovers_synthetic_topics(self, spark):
        rng = np.random.default_rng(0)
        customer_ids = [i % 2 for i in range(600)]
        vocabularies = [
            [f"{prefix}{i}" for i in range(80)] for prefix in ("sea", "sky")
        ]
        texts = [
            " ".join(rng.choice(vocabularies[customer_id], 10))
            for customer_id in customer_ids
        ]
        topics_df = customer_topics(
            create_reviews_df(spark, texts, customer_ids), num_topics=2
        )
        dominant_topics = topics_df.where("share > 0.9").collect()
        assert sorted(row.cid for row in dominant_topics) == [0, 1]
        for row in dominant_topics:
            assert set(row.top_words.split()) <= set(vocabularies[row.cid])

    def test_topics_are_independent_of_partitioning(self, spark):
        rng = np.random.default_rng(1)
        samples = [
            rng.integers(60, size=8) + customer_id % 3 * 60 for customer_id in range(90)
        ]
        texts = [" ".join(f"word{word_id}" for word_id in sample) for sample in samples]
        reviews = create_reviews_df(spark, texts, list(range(90)))
        single_partition_pdf, multi_partition_pdf = (
            customer_topics(reviews.repartition(num_partitions), 3)
            .orderBy("cid", "topic")
            .toPandas()
            for num_partitions in (1, 4)
        )
        np.testing.assert_allclose(
            single_partition_pdf.share, multi_partition_pdf.share, atol=0.01
        )


class TestRegression:
    @pytest.mark.parametrize(
        ("customers", "expected"),
        [
            (
                [(1, 0, 7), (2, 0, 9), (2, 1, 6), (5, 3, 6), (9, 9, None)],
                (4, 5.0, 2.0, -3.0, 1.0),
            ),
            ([(1, 0, 4), (2, 0, 4), (2, 1, 4)], (3, 4.0, 0.0, 0.0, None)),
            (
                [(1, 0, 1), (4, 1, 5), (10**9, 333_333_333, 2)],
                (3, None, None, None, None),
            ),
            ([(3, 1, 8)], (1, None, None, None, None)),
            ([(0, 0, -7), (1, 0, 10**20 - 7), (0, 1, -9)], (3, -7.0, 1e20, -2.0, 1.0)),
        ],
        ids=[
            "perfect fit",
            "constant spend",
            "collinear counts",
            "one customer",
            "huge spend",
        ],
    )
    def test_fit_matches_exact_solution(self, spark, customers, expected):
        totals = create_df(
            spark, "reviews long, positives long, spend decimal(38,3)", customers
        )
        assert collect_tuples(fit_spend_regression(totals)) == [expected]


class TestRepeatPurchase:
    def test_labels_and_holdout_auc(self, spark, any_dir, sample_dir):
        expected = run_duckdb_query(
            any_dir,
            """
            SELECT customer_id, max(invoice_date) >= '2022-10-01',
                   if(customer_id % 5 = 0, 'holdout', 'train')
            FROM user_purchase WHERE quantity > 0 AND customer_id IS NOT NULL
            GROUP BY customer_id HAVING min(invoice_date) < '2022-10-01'""",
        )
        rows = collect_tuples(models.repeat_purchase_model(spark, any_dir))
        assert sorted(row[:3] for row in rows) == sorted(expected)
        assert all(0 <= row[3] <= 1 for row in rows)
        if any_dir == sample_dir:
            positive_scores, negative_scores = (
                np.array([row[3] for row in rows if row[1:3] == (label, "holdout")])
                for label in (True, False)
            )
            assert np.mean(positive_scores[:, None] > negative_scores) >= 0.7

    def test_post_cutoff_rows_are_used_only_for_training_labels(
        self, spark, sample_dir
    ):
        inputs = Inputs(spark, sample_dir)
        cutoff = models.REPEAT_PURCHASE_CUTOFF
        is_post_cutoff = F.col("invoice_date") >= F.lit(cutoff)
        perturbed_purchases = inputs.purchases.where(
            ~is_post_cutoff | (F.col("customer_id") % 5 != 0)
        ).withColumn(
            "quantity", F.col("quantity") * F.when(is_post_cutoff, 3).otherwise(1)
        )
        baseline_scores, perturbed_scores = (
            dict(collect_tuples(scores["customer_id", "probability"]))
            for purchases in (inputs.purchases, perturbed_purchases)
            for scores in [repeat_purchase_scores(purchases, inputs.reviews, cutoff)]
        )
        assert baseline_scores == pytest.approx(perturbed_scores, abs=1e-9)


class TestRecommendations:
    def test_ranks_top_k_unpurchased_products_and_beats_popularity_baseline(
        self, spark, any_dir, sample_dir
    ):
        past_purchases = defaultdict(set)
        future_purchases = defaultdict(set)
        recs_by_customer = defaultdict(list)
        sales_sql = "SELECT customer_id, stock_code, invoice_date < '2022-11-01' FROM user_purchase"
        for customer_id, code, is_past in run_duckdb_query(
            any_dir, f"{sales_sql} WHERE quantity > 0"
        ):
            if None not in (customer_id, code, is_past):
                (past_purchases if is_past else future_purchases)[customer_id].add(code)
        buyer_counts = Counter(
            code for codes in past_purchases.values() for code in codes
        )
        popularity_ranking = sorted(
            buyer_counts, key=lambda code: (-buyer_counts[code], code)
        )
        for customer_id, pos, code, score in sorted(
            collect_tuples(models.product_recommendations(spark, any_dir))
        ):
            recs_by_customer[customer_id].append((-score, code))
            assert pos == len(recs_by_customer[customer_id])

        assert recs_by_customer.keys() <= past_purchases.keys()
        hits = baseline_hits = 0
        for customer_id, codes in past_purchases.items():
            eligible = [code for code in popularity_ranking if code not in codes]
            recommended = {code for _, code in recs_by_customer[customer_id]}
            assert recs_by_customer[customer_id] == sorted(
                recs_by_customer[customer_id]
            )
            assert (
                len(recommended & set(eligible))
                == len(recs_by_customer[customer_id])
                == min(10, len(eligible))
            )
            hits += bool(future_purchases[customer_id] & recommended)
            baseline_hits += bool(future_purchases[customer_id] & set(eligible[:10]))
        if any_dir == sample_dir:
            assert hits > 1.2 * baseline_hits

    def test_recommends_all_unpurchased_products_when_fewer_than_k(self, spark):
        lines = [line(1, invoice=None, code=f"{i:04}") for i in range(2500)]
        lines += [line(2, invoice=None, code=code) for code in ("y", "z")]
        recommendations_df = recommend(
            create_purchases_df(spark, lines), date(2023, 1, 1)
        )
        assert collect_multiset(
            recommendations_df.where("customer_id = 1")["pos", "stock_code"]
        ) == {
            (1, "y"): 1,
            (2, "z"): 1,
        }

    @pytest.mark.parametrize("broadcast_up_to", [0, 10**6])
    def test_scores_are_exact_when_histories_span_arrow_batches(
        self, spark, monkeypatch, broadcast_up_to
    ):
        rng = np.random.default_rng(2)
        baskets = [{f"{n:02}" for n in rng.integers(25, size=3)} for _ in range(40)]
        past_purchases = [
            set().union(*baskets[customer_id::15]) for customer_id in range(15)
        ]
        buyer_counts = Counter(code for codes in past_purchases for code in codes)
        popularity_ranking = sorted(
            buyer_counts, key=lambda code: (-buyer_counts[code], code)
        )
        expected = []
        for customer_id, codes in enumerate(past_purchases):
            scaled_scores = Counter()
            for code in codes:
                matching_baskets = [basket for basket in baskets if code in basket]
                cooccurrences = Counter(
                    candidate
                    for basket in matching_baskets
                    for candidate in basket - {code}
                )
                for candidate in sorted(
                    cooccurrences,
                    key=lambda candidate: (-cooccurrences[candidate], candidate),
                )[:2]:
                    scaled_scores[candidate] += int(
                        np.ceil(
                            cooccurrences[candidate]
                            / (len(matching_baskets) + 10)
                            * 1e6
                        )
                    )
            scores = {
                code: scaled_scores[code] / 1e6 or -1.0 - rank
                for rank, code in enumerate(popularity_ranking)
            }
            top_codes = sorted(
                scores.keys() - codes, key=lambda code: (-scores[code], code)
            )[:5]
            expected += [
                (customer_id, pos, code, scores[code])
                for pos, code in enumerate(top_codes, 1)
            ]

        lines = [
            line(n % 15, invoice=str(n), code=c) for n in range(40) for c in baskets[n]
        ]
        monkeypatch.setattr(recommendations, "BROADCAST_NOMINATIONS", broadcast_up_to)
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
            recommendations_df = recommend(
                create_purchases_df(spark, lines), date(2023, 1, 1), 5, 2
            )
        assert_same_rows(collect_tuples(recommendations_df), expected)
