"""Set similarity joins based on Jaccard similarity.

Small sets are joined on their common subset, as each has few qualifying subsets. Large sets use
prefix filtering: with items sorted rarest first, the two rarest items that similar sets share fall
in the prefix of both. See Wang, Li and Feng, "Can we beat the prefix filtering?" (2012).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    bit_count,
    bit_xor,
    call_function,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyard.operators.ranking import top_n, top_n_summary
from tallyard.operators.skew import force_shuffle_join, skew_join
from tallyard.sources.scratch import materialize, materialize_with_count

# Number of bucket members probed in the first batch, and the growth factor for later batches.
_PROBE_BATCH_SIZE = 16
# A set is large if it has more than this many subsets that it could share with a similar set.
_MAX_SUBSETS = 2048
# The 64-bit columns of a large set's bitmap signature, in which each item flips one bit.
_BITMAP_COLUMNS = [f"bits{i}" for i in range(4)]


def find_similar_sets(
    df: DataFrame, key: str, items_col: str, threshold: float, n: int
) -> DataFrame:
    """Find up to ``n`` ``similar`` rows per row with Jaccard ``similarity`` >= ``threshold``.

    The search is exact for sets of any size: a row gets ``n`` matches if it has that many.
    Identical sets are deduplicated before matching.
    """
    non_empty = materialize(
        df.select(key, col(items_col).alias("items")).filter("size(items) > 0")
    )
    # Keep one extra key because self-matches are removed later.
    sets = top_n_summary(
        non_empty, ["items"], [key], n + 1, [collect_list(key).alias("keys")]
    )
    sets = materialize(sets.withColumn("set", array_min("keys")))

    duplicates = sets.filter("size(keys) > 1").select("set", "items", lit(1.0), "keys")
    matches = (
        _find_matches(sets, threshold, n)
        .union(duplicates)
        .withColumn("similar", explode("keys"))
    )
    ranked_matches = sort_array(collect_list(struct("place", "similar", "similarity")))
    top_matches = top_n_summary(
        matches,
        ["items"],
        [desc("similarity"), "similar"],
        n + 1,
        [ranked_matches.alias("offers")],
    )
    non_self_matches = F.slice(
        F.filter("offers", lambda entry: entry["similar"] != col(key)), 1, n
    )
    return (
        skew_join(non_empty, top_matches, ["items"])
        .select(key, inline(non_self_matches))
        .drop("place")
    )


def _find_matches(sets: DataFrame, threshold: float, n: int) -> DataFrame:
    """Find at least ``n`` similar sets for each set, or all of them if there are fewer."""
    size = F.size("items")
    min_large_size = _min_large_set_size(threshold)
    matches = _verify_candidate_pairs(
        _match_by_subsets(sets.filter(size < min_large_size), threshold, n),
        sets,
        threshold,
    )
    if sets.filter(size >= min_large_size).isEmpty():
        return matches
    sets_to_probe = materialize(sets.filter(size / min_large_size >= threshold))
    return matches.union(_match_by_probing(sets_to_probe, threshold, n)).distinct()


def _min_large_set_size(threshold: float) -> int:
    def count_subsets(size: int) -> int:
        return sum(
            math.comb(size, k) for k in range(1, size + 1) if k / size >= threshold
        )

    large_sizes = (
        size for size in range(1, _MAX_SUBSETS) if count_subsets(size) > _MAX_SUBSETS
    )
    return next(large_sizes, _MAX_SUBSETS)


def _match_by_subsets(sets: DataFrame, threshold: float, n: int) -> DataFrame:
    """Pair each set with its ``n`` most similar sets by joining on shared subsets.

    For a given shared subset, the smallest sets containing it have the highest similarity. Each set
    therefore only needs the few smallest supersets of each subset, however many exist.
    """
    size = F.size("hashes")

    def make_subset(subset_hash: Column, subset_size: Column) -> Column:
        return struct(subset_hash.alias("subset"), subset_size.alias("kept"))

    def add_subsets_without_item(acc: Column, item_hash: Column) -> Column:
        reducible = F.filter(
            acc, lambda x: (x.kept > 1) & ((x.kept - 1) / size >= threshold)
        )
        reduced = transform(
            reducible, lambda x: make_subset(x.subset.bitwiseXOR(item_hash), x.kept - 1)
        )
        return concat(acc, reduced)

    set_hash = aggregate(
        "hashes", lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    subsets = inline(
        aggregate(
            "hashes", array(make_subset(set_hash, size)), add_subsets_without_item
        )
    )
    hashed = sets.select(
        "set", transform("items", lambda item: xxhash64(item)).alias("hashes")
    )
    subset_index = materialize(hashed.select("set", size.alias("size"), subsets))

    superset = struct(col("set").alias("other"), col("size").alias("other_size"))
    supersets = collect_list(superset).alias("holders")
    smallest_supersets = top_n_summary(
        subset_index, ["subset"], ["size", "set"], n + 1, [supersets]
    )
    smallest_supersets = materialize(smallest_supersets.filter("size(holders) > 1"))
    jaccard_lower_bound = col("kept") / (col("size") + col("other_size") - col("kept"))
    pairs = (
        skew_join(force_shuffle_join(subset_index), smallest_supersets, ["subset"])
        .select("set", "size", "kept", inline("holders"))
        .filter((col("set") != col("other")) & (jaccard_lower_bound >= threshold))
        .groupBy("set", "other")
        .agg(F.max(jaccard_lower_bound).alias("at_least"))
    )
    return top_n(pairs, ["set"], [desc("at_least"), "other"], n)


def _match_by_probing(sets: DataFrame, threshold: float, n: int) -> DataFrame:
    """Match sets of any size by probing a prefix index, with the contract of ``_find_matches``.

    Each set probes its buckets in growing batches and stops as soon as it has ``n`` matches, so
    each set in a large cluster of near-duplicates needs only one small batch.
    """
    prefix_index = _build_prefix_index(sets, threshold)
    metadata_cols = ["size", "turn", *_BITMAP_COLUMNS]
    candidates = prefix_index.select("bucket", "set", *metadata_cols)
    candidates = candidates.toDF(
        "bucket", "other", *(f"other_{name}" for name in metadata_cols)
    )
    size_filter = (
        least("size", "other_size") / greatest("size", "other_size") >= threshold
    )
    # Each differing bit implies at least one item in the symmetric difference of the two sets.
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col(f"other_{name}")))
        for name in _BITMAP_COLUMNS
    )
    total_size = col("size") + col("other_size")
    may_match = size_filter & (
        (total_size - hamming_distance) / (total_size + hamming_distance) >= threshold
    )
    probes = prefix_index
    matches = None
    batch_start = 0
    while True:
        batch_end = max(batch_start, 1) * _PROBE_BATCH_SIZE
        batch = candidates.filter(col("other_turn").between(batch_start, batch_end - 1))
        batch_matches = _verify_candidate_pairs(
            probes.join(batch, "bucket").filter(may_match), sets, threshold
        )
        matches = materialize(
            batch_matches
            if matches is None
            else matches.union(batch_matches).distinct()
        )
        completed = matches.groupBy("set").count().filter(col("count") >= n)
        pending = probes.filter(col("members") > batch_end).join(
            completed, "set", "left_anti"
        )
        probes, pending_count = materialize_with_count(pending)
        if not pending_count:
            return matches
        batch_start = batch_end


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index sets by each shared ``bucket`` (pair of prefix items); ``turn`` is the probe order."""
    set_items = sets.select("set", explode("items").alias("item"))
    set_items = skew_join(
        set_items, materialize(set_items.groupBy("item").count()), ["item"]
    )
    rarest_first = sort_array(collect_list(struct("count", "item")))["item"]
    bit_index = pmod(F.hash("item"), lit(64 * len(_BITMAP_COLUMNS)))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    bitmap_aggs = [
        bit_xor(when(floor(bit_index / 64) == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_COLUMNS)
    ]
    sorted_sets = set_items.groupBy("set").agg(
        rarest_first.alias("items"), *bitmap_aggs
    )

    size = F.size("items")
    # Maximum number of this set's items that can be missing from a similar set.
    max_missing = (
        F.size(F.filter(sequence(lit(1), size), lambda k: k / size >= threshold)) - 1
    )

    def hash_prefix_pairs(item: Column, index: Column) -> Column:
        # Pair an item with itself only if a single shared item could meet the threshold.
        start = when(max_missing == size - 1, index).otherwise(index + 1)
        paired_items = F.slice("items", start + 1, max_missing + 2 - start)
        return transform(paired_items, lambda paired_item: xxhash64(item, paired_item))

    bucket = explode(
        flatten(transform(F.slice("items", 1, max_missing + 1), hash_prefix_pairs))
    )
    prefix_index = materialize(
        sorted_sets.select(
            "set", *_BITMAP_COLUMNS, size.alias("size"), bucket.alias("bucket")
        )
    )
    shared_buckets = (
        prefix_index.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    prefix_index = skew_join(prefix_index, shared_buckets, ["bucket"])
    return materialize(
        prefix_index.withColumn("turn", pmod(xxhash64("bucket", "set"), "members"))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct pairs meeting the threshold: set, items, similarity and the match's keys."""
    other_sets = sets.select("set", "items", "keys").toDF(
        "other", "other_items", "keys"
    )
    overlap = F.size(array_intersect("items", "other_items"))
    similarity = overlap / (F.size("items") + F.size("other_items") - overlap)
    return (
        pairs.select("set", "other")
        .filter(col("set") != col("other"))
        .distinct()
        .join(other_sets, "other")
        .join(sets.select("set", "items"), "set")
        .select("set", "items", similarity.alias("similarity"), "keys")
        .filter(col("similarity") >= threshold)
    )
