"""Predefined queries that run the corpus operators on a data directory with production settings.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. If a query can be written
in plain SQL, the function ``name`` is followed by an equivalent DuckDB query, ``NAME_SQL``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.llm import personal_data, quality_rules, secret_candidates
from tillvoice.llm.decontamination import compute_benchmark_overlap
from tillvoice.llm.jaccard_join import find_jaccard_components
from tillvoice.llm.main_text import extract_main_text, train_weights
from tillvoice.llm.packing import SEQUENCE_TOKENS, build_packing_manifest
from tillvoice.llm.quality_model import quality_score, train_quality_model
from tillvoice.llm.secret_examples import generate_synthetic_findings
from tillvoice.llm.secret_scan import find_secret_spans, train_secret_model
from tillvoice.llm.selection import is_held_out, get_training_labels
from tillvoice.llm.spans import filter_spans_by_kind, format_spans
from tillvoice.llm.tables import read_benchmark, read_documents, read_labels, read_pages
from tillvoice.llm.tokens import token_count
from tillvoice.llm.toxicity import (
    TOXICITY_THRESHOLD,
    toxicity_score,
    train_toxicity_model,
)
from tillvoice.llm.vocabularies import load_vocabulary
from tillvoice.scratch import materialize

COUNTING_VOCABULARY = "word_bpe_49k.json"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
GOOD_QUALITY_FROM = 0.3


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging documents longer than a training sequence."""
    counts = read_documents(spark, data_dir).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        token_count("text", load_vocabulary(COUNTING_VOCABULARY)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, such as email addresses and card numbers."""
    spans = personal_data.find_pii_spans("text")
    return _build_span_report(
        read_documents(spark, data_dir), spans, personal_data.BASE_KINDS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    overlap = compute_benchmark_overlap(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return overlap.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


_FOLDED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_FOLDED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM docs)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM stretches JOIN windows USING (passage)),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with three-word shingle Jaccard similarity >= 0.9."""
    return find_jaccard_components(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_FOLDED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 20% of the labels."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(
        docs, get_training_labels(read_labels(spark, data_dir), "toxic")
    )
    return _build_score_report(docs, toxicity_score("text", model), TOXICITY_THRESHOLD)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads, comments and markup."""
    pages = read_pages(spark, data_dir)
    texts = pages.select(
        "page_id", "url", extract_main_text("html", train_weights(pages)).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest that assigns document pieces to 2,048-token training sequences."""
    vocabulary = load_vocabulary(TRAINING_VOCABULARY)
    return build_packing_manifest(
        read_documents(spark, data_dir), vocabulary, END_OF_DOCUMENT
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(
        docs, get_training_labels(read_labels(spark, data_dir), "quality")
    )
    return _build_score_report(docs, quality_score("text", model), GOOD_QUALITY_FROM)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the default policy and which rules it fails."""
    rule_results = materialize(
        quality_rules.evaluate_rules(read_documents(spark, data_dir)), "ledger"
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(F.col("failed_rules"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_rules.apply_policy(rule_results).select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
        "policy",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that fail each quality rule and those that removing it would recover."""
    return quality_rules.compute_rule_ablations(
        quality_rules.evaluate_rules(read_documents(spark, data_dir))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, keys and tokens in each document."""
    docs = read_documents(spark, data_dir)
    model = train_secret_model(generate_synthetic_findings(docs))
    return _build_span_report(
        docs, find_secret_spans("text", model), secret_candidates.BASE_KINDS
    )


def _build_span_report(
    docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Report counts and a digest of the base spans, and list all spans. Matched text is omitted."""
    count_columns = [
        F.size(filter_spans_by_kind("spans", kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(
        format_spans(filter_spans_by_kind("spans", *base_kinds)), 256
    ).alias("base_sha256")
    doc_spans = docs.select("doc_id", spans.alias("spans"))
    return doc_spans.select(
        "doc_id", *count_columns, digest, format_spans("spans").alias("spans")
    )


def _build_score_report(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
