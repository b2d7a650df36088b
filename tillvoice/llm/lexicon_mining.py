"""Mine lexicons from labelled documents to cover languages and slang missing from static lists."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.batches import map_batches, apply_text_udf
from tillvoice.llm.ragged import changes, segment_max, segment_ids
from tillvoice.llm.selection import join_by_id
from tillvoice.llm.shingle_sets import build_shingle_sets
from tillvoice.llm.toxicity_voters import Lexicon, split_lowercase_words
from tillvoice.scratch import materialize

_STEM_LENGTHS = range(3, 9)
_WORDS_PER_STEM = 3
# Precision thresholds: the minimum fraction of a term's uses that are in positive documents.
_SURE, _LIKELY = 0.98, 0.6


def mine_lexicons(texts: DataFrame, labels: DataFrame, max_terms: int) -> list[Lexicon]:
    """Find words and stems that are significantly overrepresented in documents with label 1.

    All labelled documents are counted. ``max_terms`` limits the model size: if more terms
    qualify, those with the highest log-likelihood ratio (``evidence``) are kept.
    """
    examples = join_by_id(
        texts, _deduplicate_labelled_docs(texts, labels), "inner"
    ).select("text", "label")
    partial_counts = map_batches(
        examples, _count_words, "term string, positive long, uses long"
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("positive", "uses")]
    word_counts = materialize(
        partial_counts.groupBy("term").agg(*agg_exprs), "word-counts"
    )
    positive_uses, total_uses, num_words = word_counts.agg(
        *agg_exprs, F.count("*")
    ).first()
    if not positive_uses or positive_uses == total_uses:
        return []

    exploded = word_counts.withColumn("length", F.explode(F.lit(list(_STEM_LENGTHS))))
    stems = exploded.filter(F.length("term") >= F.col("length"))
    stems = stems.groupBy(F.left("term", "length").alias("term"))
    stems = stems.agg(*agg_exprs, F.count_if(F.col("positive") > 0).alias("words"))
    stems = stems.filter(F.col("words") >= _WORDS_PER_STEM).drop("words")
    terms = word_counts.withColumn("is_stem", F.lit(False)).union(
        stems.select("*", F.lit(True))
    )

    terms = terms.withColumn("precision", F.col("positive") / F.col("uses"))
    terms = terms.withColumn("evidence", _evidence(positive_uses / total_uses))
    meets_precision = F.col("precision") >= max(
        _LIKELY, (1 + positive_uses / total_uses) / 2
    )
    # By chance alone, the best of n terms has a log-likelihood ratio of about log n.
    significant_terms = terms.filter(
        meets_precision & (F.col("evidence") >= math.log(num_words) + 2)
    )
    top_terms = (
        significant_terms.orderBy(F.desc("evidence"), "term", "is_stem")
        .limit(max_terms)
        .collect()
    )

    top_words = [row for row in top_terms if not row.is_stem]
    lexicons = [
        Lexicon(
            "sure_words",
            words=tuple(row.term for row in top_words if row.precision >= _SURE),
        ),
        Lexicon(
            "likely_words",
            words=tuple(row.term for row in top_words if row.precision < _SURE),
        ),
        Lexicon(
            "stems",
            stems=_prune_redundant_stems(
                {row.term: row.evidence for row in top_terms if row.is_stem}
            ),
        ),
    ]
    return [lexicon for lexicon in lexicons if lexicon.words or lexicon.stems]


def _prune_redundant_stems(scores: dict[str, float]) -> tuple[str, ...]:
    """Drop stems that score no higher than a longer stem they prefix, since they only add noise."""
    redundant_stems = {
        stem[:length]
        for stem in scores
        for length in range(len(stem))
        if scores.get(stem[:length], 0) <= scores[stem]
    }
    return tuple(stem for stem in scores if stem not in redundant_stems)


def _deduplicate_labelled_docs(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep one document per label and maximum shingle hash, which near-duplicates usually share.

    Otherwise every rare word in a heavily duplicated positive document would look significant.
    """

    def max_shingle_hash(batch: pa.Array) -> pa.Array:
        return pa.array(segment_max(*build_shingle_sets(batch, 5)).view(np.int64))

    dedup_key = apply_text_udf(max_shingle_hash, "long", "text").alias("family")
    keyed_docs = join_by_id(texts, labels, "inner").select("doc_id", "label", dedup_key)
    return (
        keyed_docs.groupBy("family", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("family")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per batch, both overall and among positive documents."""
    for batch in batches:
        words = split_lowercase_words(batch["text"])
        vocab_size = len(words.vocabulary)
        doc_word_keys = np.sort(segment_ids(words.bounds) * vocab_size + words.codes)
        row_indices, word_ids = np.divmod(
            doc_word_keys[changes(doc_word_keys)], max(vocab_size, 1)
        )
        is_positive = batch["label"].to_numpy()[row_indices] == 1
        yield pa.record_batch(
            {
                "term": words.vocabulary.cast(pa.string()),
                "positive": np.bincount(word_ids[is_positive], minlength=vocab_size),
                "uses": np.bincount(word_ids, minlength=vocab_size),
            }
        )


def _evidence(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's precision against the base rate of all terms."""
    precision = F.col("precision")
    negative_uses = F.col("uses") - F.col("positive")
    positive_llr = F.col("positive") * F.log(precision / base_rate)
    return positive_llr + F.zeroifnull(
        negative_uses * F.log((1 - precision) / (1 - base_rate))
    )
