"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents by shingle set, so exact duplicates add no further cost.
2. Prune sets that cannot have a match, which is most of them, with a lossless filter
   (``shingle_sets.generate_bucket_keys``). Only the remaining candidates' shingles are shuffled.
3. Sort the candidates into one global order and store them in tries (``trie_forest``), where a
   traversal (``prefix_tree``) verifies each match from exact overlaps.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.batches import map_batches, apply_text_udf, sanitize_text
from tillvoice.llm.ragged import to_list_array
from tillvoice.llm.selection import join_by_id
from tillvoice.llm.shingle_sets import (
    keys_needed,
    generate_bucket_keys,
    build_shingle_sets,
)
from tillvoice.llm.trie_forest import TrieForest
from tillvoice.operators.components import connected_components
from tillvoice.operators.joins import materialized_lookup_join
from tillvoice.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TRIE_SHINGLES = 1 << 17

_FINGERPRINT_COLUMNS = ["high", "low"]


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = False,
    trie_shingles: int = TRIE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words is one shingle. Two documents are linked if their similarity is at least
    ``threshold``, compared using integer arithmetic. Null texts and texts with no words never link.

    Each input row produces one output row and is matched on its own text, even if its id is
    duplicated or null. ``component_id`` is null only if all ids in the component are null.

    The cost of a near-duplicate cluster is linear in its size, since sets that are already
    connected are not compared. ``count_links`` adds ``n_links``, the number of other rows linked to
    each row. This requires every link, so the cost is quadratic in cluster size, though not skewed.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    if shingle_words < 1 or not 0 < exact_threshold <= 1:
        raise ValueError(
            "shingle_words must be positive and threshold must lie in (0, 1]"
        )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    summaries = materialize(
        _summarize_shingle_sets(texts, shingle_words, exact_threshold), "fingerprints"
    )
    non_empty = summaries.filter(F.col("n_shingles") > 0)
    distinct_sets = non_empty.groupBy(*_FINGERPRINT_COLUMNS, "keys_needed")
    distinct_sets = distinct_sets.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    candidates = _find_candidate_sets(
        distinct_sets, texts, shingle_words, exact_threshold
    )
    forest = TrieForest(
        _get_candidate_shingles(candidates, texts, shingle_words),
        exact_threshold,
        trie_shingles,
    )

    if count_links:
        links = forest.search(forest.all_visits())
        link_counts = links.groupBy("set_id").agg(
            F.sum("linked_docs").alias("linked_docs")
        )
        components = _label_components(links).join(link_counts, "set_id")
    else:
        components = _label_components(forest.search(forest.likely_visits()))
        missed_links = forest.search(forest.visits_between(components))
        if not missed_links.isEmpty():
            components = _label_components(
                missed_links.select("set_id", "root").union(components)
            )

    members = candidates.select("set_id", *_FINGERPRINT_COLUMNS, "first_id").join(
        components, "set_id"
    )
    joined = materialized_lookup_join(
        summaries,
        _resolve_linked_sets(non_empty, members, count_links),
        _FINGERPRINT_COLUMNS,
        "left",
    )
    columns = [F.coalesce("smallest_id", "doc_id").alias("component_id")]
    if count_links:
        columns.append(F.zeroifnull("n_links").alias("n_links"))
    return joined.select("doc_id", "n_shingles", *columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Texts without words are not considered duplicates, so all are kept. For rows that share a
    ``doc_id``, including null, one row per text is kept if any has its component's smallest id.
    """
    components = find_jaccard_components(docs, shingle_words, threshold)
    is_canonical = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias(
        "leads"
    )
    id_stats = components.groupBy("doc_id").agg(
        is_canonical, F.count("*").alias("rows")
    )
    duplicates = materialize(
        id_stats.filter(~F.col("leads") | (F.col("rows") > 1)), "duplicates"
    )
    unique_docs = join_by_id(docs, duplicates.select("doc_id"), "left_anti")
    repeated_ids = duplicates.filter("leads").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_by_id(docs, repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _summarize_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute the fingerprint, size and required key count of each row's shingle set."""

    def summarize_batch(batch: pa.Array) -> pa.Array:
        sets = build_shingle_sets(batch, width)
        sizes = {
            "n_shingles": sets.sizes,
            "keys_needed": keys_needed(sets.sizes, threshold),
        }
        return pa.record_batch(sets.fingerprints() | sizes).to_struct_array()

    summary_col = apply_text_udf(
        summarize_batch,
        "high long, low long, n_shingles long, keys_needed long",
        "text",
    )
    return texts.select("doc_id", summary_col.alias("found")).select(
        "doc_id", "found.*"
    )


def _find_candidate_sets(
    distinct_sets: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets that may have a link, assigning each a ``set_id``.

    Bucket keys are only aggregated, never joined, so even a hot key shared by a third of all rows
    does not cause skew.
    """

    def emit_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = build_shingle_sets(batch["text"], width)
            high_bits = sets.fingerprints()["high"]
            for keys, set_indices in generate_bucket_keys(sets, threshold):
                yield pa.record_batch({"key": keys, "high": high_bits[set_indices]})

    keys = map_batches(texts.select("text"), emit_bucket_keys, "key long, high long")
    fingerprint_ranges = keys.groupBy("key").agg(
        F.min("high").alias("high"), F.max("high").alias("last")
    )
    unique_key_counts = (
        fingerprint_ranges.filter(F.col("high") == F.col("last"))
        .groupBy("high")
        .count()
    )
    sets_with_counts = distinct_sets.join(unique_key_counts, "high", "left")
    candidates = sets_with_counts.filter(
        ~F.col("count").eqNullSafe(F.col("keys_needed"))
    )
    # The ids are nondeterministic, so materialize immediately to keep them stable downstream.
    set_id = F.monotonically_increasing_id().alias("set_id")
    return materialize(
        candidates.select(set_id, *_FINGERPRINT_COLUMNS, "first_id", "copies"),
        "suspects",
    )


def _get_candidate_shingles(
    candidates: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return ``set_id``, ``copies`` and ``shingles``, using one document per candidate set."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = build_shingle_sets(batch, width)
        shingles = to_list_array(sets.shingles.view("int64"), sets.bounds)
        return pa.record_batch(
            sets.fingerprints() | {"shingles": shingles}
        ).to_struct_array()

    first_ids = candidates.select(F.col("first_id").alias("doc_id"))
    shingle_set_col = apply_text_udf(
        shingle_batch, "high long, low long, shingles array<long>", "text"
    )
    sets = (
        join_by_id(texts, first_ids, "left_semi")
        .select(shingle_set_col.alias("found"))
        .select("found.*")
    )
    sets = materialize(sets, "sets").dropDuplicates(_FINGERPRINT_COLUMNS)
    return materialize(
        sets.join(candidates, _FINGERPRINT_COLUMNS).select(
            "set_id", "copies", "shingles"
        )
    )


def _resolve_linked_sets(
    summaries: DataFrame, members: DataFrame, count_links: bool
) -> DataFrame:
    """Return the sets that are duplicated in ``summaries`` or are ``members`` of a component.

    Each set gets the ``smallest_id`` in its component, plus ``n_links`` if ``count_links`` is true.
    """
    members = materialize(members, "members")
    min_ids = members.groupBy("label").agg(F.min("first_id").alias("doc_id"))
    members_with_min_id = materialized_lookup_join(members, min_ids, ["label"])
    ids = summaries.withColumn("copy", F.lit(1)).unionByName(
        members_with_min_id, allowMissingColumns=True
    )
    agg_exprs = [F.count("*").alias("ids"), F.min("doc_id").alias("smallest_id")]
    if count_links:
        agg_exprs.append(
            (F.count("copy") - 1 + F.zeroifnull(F.sum("linked_docs"))).alias("n_links")
        )
    return (
        ids.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(*agg_exprs)
        .filter(F.col("ids") > 1)
        .drop("ids")
    )


def _label_components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("set_id", "root")).toDF("set_id", "label")
