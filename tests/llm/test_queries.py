"""Tests for the predefined queries against the sample corpus and an empty corpus."""

import html
import re
from collections import Counter
from hashlib import sha256

import pytest
from tests.llm.corpus import SMALL_BATCH_SETTINGS, run_corpus_sql, write_corpus
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_quality import BASE_COUNTS, plain_counts
from tests.llm.test_tokens import whole_text_encoder
from tests.support import collect_multiset, settings, collect_tuples
from tillvoice.llm import queries


@pytest.fixture(scope="module")
def texts(sample_dir):
    return run_corpus_sql(
        sample_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
    )


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicate_components"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_corpus_sql(sample_dir, getattr(queries, f"{name.upper()}_SQL"))
    with settings(spark, SMALL_BATCH_SETTINGS):
        assert collect_multiset(getattr(queries, name)(spark, sample_dir)) == Counter(
            expected
        )


def test_token_counts(spark, sample_dir, texts):
    encode = whole_text_encoder(queries.COUNTING_VOCABULARY)
    counts = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts]
    assert collect_multiset(queries.token_counts(spark, sample_dir)) == {
        (*row, row[2] > 2048): 1 for row in counts
    }


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, sample_dir, texts, query, label):
    true_labels = dict(
        run_corpus_sql(
            sample_dir, f"SELECT doc_id, {label} FROM labels WHERE {label} >= 0"
        )
    )
    rows = query(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert len(rows) == len(texts)
    assert (
        sum(row.predicted == true_labels[row.doc_id] for row in held_out)
        >= 0.96 * len(held_out)
        > 0
    )


def test_page_main_texts_match_article_blocks(spark, sample_dir):
    expected = Counter()
    for page_id, url, page_html in run_corpus_sql(
        sample_dir, "SELECT page_id, url, html FROM pages"
    ):
        article = (page_html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    assert collect_multiset(queries.page_main_texts(spark, sample_dir)) == expected


def test_packing_is_within_one_sequence_of_optimal(spark, sample_dir):
    packed_df = queries.packed_sequences(spark, sample_dir)
    total_tokens = sum(
        length for (length,) in collect_tuples(packed_df.select("length"))
    )
    assert count_gapless_sequences(packed_df, 2048) < total_tokens / 2048 + 2


def test_retains_high_quality_documents_that_pass_base_rules(spark, sample_dir, texts):
    result_df = queries.quality_rule_verdicts(spark, sample_dir)
    counts = [(doc_id, *plain_counts(text)) for doc_id, text in texts]
    expected = Counter((*row, row[1] < 50 or 2 * row[5] > row[1]) for row in counts)
    assert (
        collect_multiset(result_df.select("doc_id", *BASE_COUNTS, "base_failed"))
        == expected
    )
    true_labels = dict(
        run_corpus_sql(
            sample_dir, "SELECT doc_id, quality FROM labels WHERE quality >= 0"
        )
    )
    labelled_rows = [row for row in result_df.collect() if row.doc_id in true_labels]
    assert all(
        row.kept == (true_labels[row.doc_id] and not row.base_failed)
        for row in labelled_rows
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.token_counts,
        queries.personal_data_findings,
        queries.benchmark_contamination,
        queries.page_main_texts,
        queries.quality_scores,
        queries.quality_rule_verdicts,
        queries.quality_rule_ablations,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert not query(spark, write_corpus(tmp_path)).collect()
