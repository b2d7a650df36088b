"""Shingle sets partitioned across bounded-size tries, and the probes for a similarity join.

Each set is stored in one trie together with similar sets. Its matches are found by probing tries;
a visit is one such probe, given as a (``set_id``, ``trie``) pair. The prefix filter determines
which tries to probe: in the global order, the first shingle shared by two matching sets lies in
the prefix of both.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.prefix_tree import OrderedSets, build_tree, search_tree
from tillvoice.llm.ragged import changes, unpack_list_array
from tillvoice.operators.joins import lookup_join, materialized_lookup_join
from tillvoice.scratch import materialize
from tillvoice.sizing import get_shuffle_partitions

# Fixed per-set cost, in shingles, so that the node count stays bounded for tries of tiny sets too.
_SET_OVERHEAD = 128


class TrieForest:
    """Partitioned trie index over distinct ``sets`` (``set_id``, ``copies``, ``shingles``).

    Each task holds about ``trie_shingles`` indexed shingles and as many probe shingles, however
    large a cluster of near-duplicates is.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction, trie_shingles: int):
        self._threshold = threshold
        self._trie_shingles = trie_shingles
        self._ordered = materialize(
            _sort_shingles_by_frequency(sets, threshold), "ordered-sets"
        )
        sharded, _ = self._deal(self._ordered, "home")
        self._stored = sharded.withColumn("trie", F.xxhash64("home", "share")).drop(
            "share"
        )

    def likely_visits(self) -> DataFrame:
        """Return at most two probes per set, enough to connect most near-duplicates.

        Each set probes its own trie and, for its first usable prefix shingle, the trie of the set
        with the most slack (``reach - size``). The latter connects the tries of a large cluster.
        """
        postings = self._postings(self._stored)
        leader = F.max(
            F.struct(F.col("reach") - F.col("size"), "size", "reach", "trie")
        )
        leaders = postings.groupBy("shingle").agg(leader.alias("leader"))
        candidates = materialized_lookup_join(postings, leaders, ["shingle"])
        priority = F.when(
            _passes_size_filter(F.col("leader.size"), F.col("leader.reach")),
            F.col("reach"),
        )
        best = candidates.groupBy("set_id", "trie").agg(
            F.max_by("leader.trie", priority).alias("chosen")
        )
        tries = F.array_distinct(F.array("trie", F.coalesce("chosen", "trie")))
        return best.select("set_id", F.explode(tries).alias("trie"))

    def visits_between(self, components: DataFrame) -> DataFrame:
        """Return probes that find all matches across ``components`` (``set_id``, ``label``).

        For each shingle, only sets outside the component with the most postings generate probes.
        A cluster that is already connected therefore generates none.
        """
        labelled = self._stored.join(components, "set_id", "left")
        labelled = labelled.withColumn("label", F.coalesce("label", "set_id"))
        postings = materialize(self._postings(labelled, "label"), "postings")
        label_stats = postings.groupBy("shingle", "label").agg(
            F.count("*").alias("n"), *_size_bound_aggregates()
        )
        shingle_stats = label_stats.groupBy("shingle").agg(
            F.max(F.struct("n", "label"))["label"].alias("largest"),
            F.count("*").alias("labels"),
            F.min("min_size").alias("min_size"),
            F.max("max_reach").alias("max_reach"),
        )
        candidates = _prune_postings(
            postings, shingle_stats.filter(F.col("labels") > 1)
        )
        trie_stats = candidates.groupBy("shingle", "trie").agg(
            *_size_bound_aggregates(),
            F.min("label").alias("lowest"),
            F.max("label").alias("highest"),
        )
        probes = _join_postings_to_tries(
            candidates.filter(F.col("label") != F.col("largest")), trie_stats
        )
        is_cross_component = (F.col("label") != F.col("lowest")) | (
            F.col("label") != F.col("highest")
        )
        return probes.filter(is_cross_component).select("set_id", "trie").distinct()

    def all_visits(self) -> DataFrame:
        """Return probes that find every matching pair, once in each direction."""
        postings = self._postings(self._stored)
        candidates = _prune_postings(
            postings, postings.groupBy("shingle").agg(*_size_bound_aggregates())
        )
        trie_stats = candidates.groupBy("shingle", "trie").agg(
            *_size_bound_aggregates()
        )
        return (
            _join_postings_to_tries(candidates, trie_stats)
            .select("set_id", "trie")
            .distinct()
        )

    def search(self, probes: DataFrame) -> DataFrame:
        """Run the ``probes`` (``set_id``, ``trie``) against the tries.

        Matching pairs are not returned. For each matched set, a task emits the ``root`` of its
        task-local connected component and, for a probe, the number of ``linked_docs`` in the trie.
        """
        probes = materialize(probes, "visits")
        probe_sets, shard_counts = self._deal(
            self._ordered.join(probes, "set_id"), "trie"
        )
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
        indexed_sets = self._stored.join(shard_counts, "trie").withColumn(
            "share", shard_ids
        )

        columns = (
            "trie",
            "share",
            "set_id",
            "copies",
            "size",
            "frequencies",
            "shingles",
        )
        rows = indexed_sets.select(*columns, F.lit(True).alias("is_stored"))
        rows = rows.union(probe_sets.select(*columns, F.lit(False)))
        rows = rows.repartition(
            get_shuffle_partitions(rows.sparkSession), "trie", "share"
        )
        threshold = self._threshold
        matches = rows.groupBy("trie", "share").applyInArrow(
            lambda table: _search_trie(table, threshold),
            "set_id long, root long, linked_docs long",
        )
        return materialize(matches, "links")

    def _deal(self, sets: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Assign each set a shard (``share``) of its key; also return shard counts (``shares``)."""
        required_shards = F.ceil(
            F.sum(F.col("shared") + _SET_OVERHEAD) / self._trie_shingles
        )
        shard_counts = sets.groupBy(key).agg(
            F.least(required_shards, F.count("*")).alias("shares")
        )
        shard_counts = materialize(shard_counts, "shares")
        skewed_keys = materialize(shard_counts.filter(F.col("shares") > 1), "crowded")
        shard_id = F.pmod(F.xxhash64(key, "set_id"), F.coalesce("shares", F.lit(1)))
        sharded = lookup_join(sets, skewed_keys, [key], "left").withColumn(
            "share", shard_id
        )
        return sharded.drop("shares"), shard_counts

    def _postings(self, indexed_sets: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row per prefix shingle of each set.

        ``reach`` is the maximum size of a matching set, assuming no earlier shingle is shared.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        prefix = F.posexplode(F.slice("shingles", 1, F.col("prefix"))).alias(
            "place", "shingle"
        )
        reach = F.expr(
            f"(shared - place) * {numerator + denominator} div {numerator} - size"
        ).alias("reach")
        postings = indexed_sets.select("*", prefix)
        return postings.select("shingle", "set_id", "trie", "size", reach, *extra_cols)


def _sort_shingles_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Sort each set's shingles by ascending frequency, using exact counts over all sets.

    Shingles unique to one set sort first and cannot match, so only the ``shared`` ones are kept.
    ``prefix`` counts how many of those lie in the set's prefix; sets with none are dropped. Sets
    whose two smallest shared hashes are equal get the same partition key, ``home``.
    """
    size = F.size("shingles").cast("long").alias("size")
    set_shingles = sets.select("set_id", "copies", size, "shingles")
    set_shingles = set_shingles.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    counts = set_shingles.groupBy("shingle").agg(F.count("*").alias("frequency"))
    shared_shingles = materialized_lookup_join(
        set_shingles, counts.filter(F.col("frequency") > 1), ["shingle"]
    )
    path = F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias("path")
    paths = (
        shared_shingles.repartition("set_id")
        .groupBy("set_id", "copies", "size")
        .agg(path)
    )

    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    ordered = paths.select(
        "set_id",
        "copies",
        "size",
        F.size("path").cast("long").alias("shared"),
        (F.size("path") - min_overlap + 1).cast("int").alias("prefix"),
        F.xxhash64(F.slice(F.sort_array("path.shingle"), 1, 2)).alias("home"),
        F.col("path.frequency").alias("frequencies"),
        F.col("path.shingle").alias("shingles"),
    )
    return ordered.filter(F.col("prefix") > 0)


def _size_bound_aggregates() -> list[Column]:
    return [F.min("size").alias("min_size"), F.max("reach").alias("max_reach")]


def _passes_size_filter(other_size: Column, other_reach: Column) -> Column:
    return (other_size <= F.col("reach")) & (F.col("size") <= other_reach)


def _prune_postings(postings: DataFrame, shingle_stats: DataFrame) -> DataFrame:
    """Keep postings that pass the length and positional filters against their shingle's bounds."""
    joined = materialized_lookup_join(postings, shingle_stats, ["shingle"])
    candidates = joined.filter(
        _passes_size_filter(F.col("min_size"), F.col("max_reach"))
    )
    return materialize(candidates.drop("min_size", "max_reach"), "postings")


def _join_postings_to_tries(postings: DataFrame, trie_stats: DataFrame) -> DataFrame:
    """Join postings to candidate tries rather than to the individual sets in them.

    The join needs salting because adaptive query execution cannot anticipate its fan-out.
    """
    joined = lookup_join(postings.drop("trie"), trie_stats, ["shingle"])
    return joined.filter(_passes_size_filter(F.col("min_size"), F.col("max_reach")))


def _search_trie(table: pa.Table, threshold: Fraction) -> pa.Table:
    shingles, bounds = unpack_list_array(table["shingles"])
    order = np.lexsort((shingles, unpack_list_array(table["frequencies"])[0]))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(changes(shingles[order])) - 1
    sizes = table["size"].to_numpy()
    copies = table["copies"].to_numpy()
    is_stored = table["is_stored"].to_numpy()
    indexed_rows = np.flatnonzero(is_stored)
    probe_rows = np.flatnonzero(~is_stored)

    def select_sets(rows: np.ndarray) -> OrderedSets:
        return OrderedSets(
            [ranks[bounds[row] : bounds[row + 1]] for row in rows], sizes[rows]
        )

    set_ids, row_to_set = np.unique(table["set_id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(set_ids))
    linked_docs = np.zeros(len(set_ids), np.int64)
    tree = build_tree(select_sets(indexed_rows))
    num_ranks = int(ranks.max()) + 1
    for member, probes in search_tree(
        tree, sizes[indexed_rows], select_sets(probe_rows), num_ranks, threshold
    ):
        indexed_set = row_to_set[indexed_rows[member]]
        probe_sets = row_to_set[probe_rows[probes]]
        linked_docs[probe_sets[probe_sets != indexed_set]] += copies[
            indexed_rows[member]
        ]
        if (roots[probe_sets] != roots[indexed_set]).any():
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[roots[probe_sets]] = merge_mask[roots[indexed_set]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()

    has_match = np.bincount(roots)[roots] > 1
    columns = {"set_id": set_ids, "root": set_ids[roots], "linked_docs": linked_docs}
    return pa.table({name: column[has_match] for name, column in columns.items()})
