"""Locate the occurrences of repeated seeds in a corpus where every word starts a seed.

Most seeds are unique, so only their four-byte hash prefixes are shuffled. Each document shard then
emits one count per candidate seed, receives the totals for those that do repeat, and rescans its
documents to locate them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyard.llm.batches import (
    to_binary_array,
    listed,
    pack_columns,
    packed_schema,
    batch_by_size,
    unpack_columns,
)
from tallyard.llm.corpus import DOC_KEY
from tallyard.operators.skew import shuffle_partitions
from tallyard.sources.scratch import materialize, materialize_with_cleanup

# Takes the word IDs of a batch of documents and each document's start and end offsets. Returns
# the hash of the k-mer at each word and a mask of which k-mers are seeds.
Sampler = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
Columns = dict[str, np.ndarray]

# Larger inputs are shuffled in parts, so only one part is on disk at a time.
TEXT_BYTES_AT_ONCE = 2**26

_TEXT_BYTES_PER_SHARD = 2**22
_WORDS_PER_BATCH = 2**15
_FILTER_BITS = 22
_LOW_32_MASK = 2**32 - 1
# At least ``alike`` of a seed's ``occurrences`` are preceded by the word ``before``.
_SEED_COUNT_FIELDS = {
    "seed": "i8",
    "before": "i4",
    "doc": "i8",
    "shard": "i4",
    "occurrences": "u4",
    "alike": "u4",
}
_SEEDS_SCHEMA = (
    "doc bigint, version int, word int, length int, run int, seed bigint, source_doc bigint, "
    "occurrences bigint, alike bigint"
)


def shard_id(spark: SparkSession, text_bytes: int) -> Column:
    """Compute a document's ``shard`` for a corpus of ``text_bytes`` bytes."""
    return pmod(xxhash64("doc"), lit(_num_shards(spark, text_bytes))).cast("int")


def count_repeated_seeds(
    words: DataFrame, text_bytes: int, sample: Sampler
) -> DataFrame:
    """Return corpus-wide counts of the repeated seeds in each ``shard``.

    ``words`` holds documents totalling ``text_bytes`` bytes of text, clustered by ``shard``. Each
    word ID is stored as two bytes in ``codes`` and a third in ``checks``.
    """
    spark = words.sparkSession
    words, num_partitions = words.select(
        "doc", "codes", "checks", "shard"
    ), shuffle_partitions(spark)

    def apply_by_bucket(parcels: DataFrame, func: Callable, schema: str) -> DataFrame:
        buckets = parcels.repartitionById(num_partitions, "bucket").groupBy("bucket")
        return buckets.applyInArrow(func, schema)

    def compute_totals() -> DataFrame:
        emit_prefixes = partial(
            _bucket_hash_prefixes, sample, _num_shards(spark, text_bytes)
        )
        prefixes = words.mapInArrow(
            emit_prefixes, "bucket int, shard int, marks binary"
        )
        prefixes = materialize(
            apply_by_bucket(
                prefixes, _find_repeated_prefixes, "shard int, marks binary"
            )
        )
        buckets = _num_shards(spark, text_bytes // 2)
        shards = words.groupBy("shard")
        partial_counts = shards.cogroup(prefixes.groupBy("shard")).applyInArrow(
            lambda shard_words, candidates: _count_shard_seeds(
                shard_words, candidates, sample, buckets
            ),
            packed_schema("bucket", _SEED_COUNT_FIELDS),
        )
        return apply_by_bucket(
            partial_counts,
            _merge_bucket_counts,
            packed_schema("shard", _SEED_COUNT_FIELDS),
        )

    return materialize_with_cleanup(compute_totals)


def find_seed_occurrences(
    words: DataFrame, sample: Sampler, totals: DataFrame
) -> DataFrame:
    """Return each occurrence of a repeated ``seed``, with the ``source_doc`` it first appeared in.

    If a majority of a seed's ``occurrences`` follow the same seed, ``alike`` is a lower bound on
    their count (exact if all of them do); otherwise it is 0. Those occurrences extend the preceding
    ``run``. All others start a new run at their own ``word``.

    Consecutive seeds that only ever occur together are collapsed into the first seed's row, with
    ``length`` giving their count. A long repeat therefore needs a few rows instead of one per word.
    """
    shards = words.groupBy("shard").cogroup(totals.groupBy("shard"))
    return shards.applyInArrow(
        lambda shard_words, counts: _locate_shard_seeds(shard_words, counts, sample),
        _SEEDS_SCHEMA,
    )


def materialize_in_parts(
    build_part: Callable[[int, int], DataFrame], num_parts: int
) -> DataFrame:
    """Materialize ``build_part(i, num_parts)`` for each part sequentially and union the results."""
    return reduce(
        lambda a, b: a.union(b),
        (materialize(build_part(i, num_parts)) for i in range(num_parts)),
    )


def _num_shards(spark: SparkSession, text_bytes: int) -> int:
    num_partitions = shuffle_partitions(spark)
    return num_partitions * max(
        math.ceil(text_bytes / num_partitions / _TEXT_BYTES_PER_SHARD), 1
    )


def seeds_at(
    positions: np.ndarray, words: np.ndarray, doc_starts: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Columns]:
    """Return the document index, hash and context fields of the seeds at ``positions``.

    ``word`` is the offset in the document, and ``before`` is the preceding word ID, or 0 if none.
    """
    doc_indices = np.repeat(
        np.arange(len(doc_starts)),
        np.diff(positions.searchsorted(doc_starts), append=len(positions)),
    )
    word_offsets = (positions - doc_starts[doc_indices]).astype(np.int32)
    return (
        doc_indices,
        hashes[positions],
        {
            "word": word_offsets,
            "before": words[positions - 1].view(np.int32) * (word_offsets > 0),
        },
    )


def _sample_batches(rows: Iterable[tuple], sample: Sampler) -> Iterator[tuple]:
    """Yield document IDs, word IDs, document start offsets and sampler output for each batch."""
    for batch in batch_by_size(rows, lambda row: len(row[2]) + 1, _WORDS_PER_BATCH):
        doc_ids, codes, checks, *_ = zip(*batch)
        offsets = np.cumsum([0, *map(len, checks)])
        words = np.frombuffer(b"".join(checks), np.uint8).astype(np.uint32) << 16
        words |= np.frombuffer(b"".join(codes), np.uint16)
        yield doc_ids, words, offsets[:-1], *sample(words, offsets[:-1], offsets[1:])


def _find_occurrences(
    shard: pa.Table, sample: Sampler, target_hashes: np.ndarray
) -> Columns:
    """Find occurrences of the given seeds or hash prefixes, in order, allowing false positives."""
    rows = zip(range(len(shard)), listed(shard["codes"]), listed(shard["checks"]))
    might_contain = _build_prefix_filter(target_hashes)
    parts = []
    for row_indices, words, doc_starts, hashes, is_seed in _sample_batches(
        rows, sample
    ):
        positions = np.flatnonzero(is_seed & might_contain(hashes))
        doc_indices, seeds, fields = seeds_at(positions, words, doc_starts, hashes)
        parts.append({"seed": seeds, "row": row_indices[0] + doc_indices, **fields})
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _take_rows(columns: Columns, indices: np.ndarray) -> Columns:
    return {name: column.take(indices) for name, column in columns.items()}


def _bucket_hash_prefixes(
    sample: Sampler, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the high 32 bits of each shard's seeds, bucketed by their low 32 bits.

    A prefix appears at most twice per bucket in each output batch.
    """
    rows = (row for batch in batches for row in zip(*map(listed, batch.columns)))
    for shard, shard_rows in groupby(rows, lambda row: row[3]):
        seeds = (
            hashes[is_seed]
            for _, _, _, hashes, is_seed in _sample_batches(shard_rows, sample)
        )
        keys = (
            (chunk & _LOW_32_MASK) * buckets & ~_LOW_32_MASK
            | chunk >> 32 & _LOW_32_MASK
            for chunk in seeds
        )
        for chunk in batch_by_size(keys, len, _TEXT_BYTES_PER_SHARD // 4):
            sorted_keys = np.sort(np.concatenate([[-1, -1], *chunk]))
            sorted_keys = sorted_keys[2:][sorted_keys[2:] != sorted_keys[:-2]]
            offsets = sorted_keys.searchsorted(np.arange(buckets + 1) << 32)
            nonempty_buckets = np.flatnonzero(np.diff(offsets)).astype(np.int32)
            payloads = to_binary_array(
                sorted_keys.astype(np.int32),
                np.append(offsets[nonempty_buckets], len(sorted_keys)),
            )
            columns = [
                nonempty_buckets,
                np.full_like(nonempty_buckets, shard),
                payloads,
            ]
            yield pa.record_batch(columns, ["bucket", "shard", "marks"])


def _find_repeated_prefixes(parcels: pa.Table) -> pa.Table:
    """Return each shard's hash prefixes that repeat in the bucket, plus a few false positives."""
    payloads = listed(parcels["marks"])
    prefixes = np.frombuffer(b"".join(payloads), np.int32)
    repeated_indices = np.flatnonzero(
        _build_prefix_filter(_find_duplicates(prefixes))(prefixes)
    )
    offsets = repeated_indices.searchsorted(
        np.cumsum([0, *map(len, payloads)]) // prefixes.itemsize
    )
    return pa.table(
        {
            "shard": parcels["shard"],
            "marks": to_binary_array(prefixes[repeated_indices], offsets),
        }
    )


def _count_shard_seeds(
    words: pa.Table, candidates: pa.Table, sample: Sampler, buckets: int
) -> pa.Table:
    counts = _find_occurrences(
        words, sample, np.frombuffer(b"".join(listed(candidates["marks"])), np.int32)
    )
    keep_mask = np.ones(len(counts["seed"]), bool)
    counts |= {name: words[name].to_numpy()[counts["row"]] for name in ("doc", "shard")}
    counts |= {"occurrences": keep_mask, "alike": counts["before"] != 0}
    counts = {
        name: counts[name].astype(dtype, copy=False)
        for name, dtype in _SEED_COUNT_FIELDS.items()
    }
    candidate_indices, representatives = _sum_seed_counts(counts)
    keep_mask[candidate_indices] = candidate_indices == representatives
    bucket = (counts["seed"] & _LOW_32_MASK) * buckets >> 32
    return pa.Table.from_batches(
        [pack_columns(counts, np.flatnonzero(keep_mask), "bucket", bucket)]
    )


def _merge_bucket_counts(parcels: pa.Table) -> pa.Table:
    counts = unpack_columns(parcels, _SEED_COUNT_FIELDS)
    candidate_indices, representatives = _sum_seed_counts(counts)
    representative_by_row = np.arange(len(counts["seed"]))
    representative_by_row[candidate_indices] = representatives
    repeated_indices = np.flatnonzero(
        (counts["occurrences"] > 1).take(representative_by_row)
    )
    totals = _take_rows(counts, representative_by_row[repeated_indices]) | {
        "shard": counts["shard"][repeated_indices]
    }
    totals["alike"] *= totals["alike"] > totals["occurrences"] // 2
    parcels = pack_columns(
        totals, np.arange(len(repeated_indices)), "shard", totals["shard"]
    )
    return pa.Table.from_batches([parcels])


def _sum_seed_counts(counts: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Sum each seed's counts in place into its representative, the row with the highest ``alike``.

    Return the indices of the candidate duplicate rows and of each one's representative.
    """
    seeds = counts["seed"]
    candidate_indices = np.flatnonzero(
        _build_prefix_filter(_find_duplicates((seeds >> 32).astype(np.int32)))(seeds)
    )
    candidate_indices = candidate_indices[_argsort_seeds(seeds[candidate_indices])]
    candidates = _take_rows(counts, candidate_indices)
    group_starts = np.flatnonzero(
        np.diff(candidates["seed"], prepend=~candidates["seed"][:1])
    )
    ranks = candidates["alike"].astype(np.uint64) << np.uint64(
        32
    ) | candidate_indices.view(np.uint64)
    best_rows = np.maximum.reduceat(ranks, group_starts).astype(np.uint32)
    representatives = np.repeat(
        best_rows, np.diff(group_starts, append=len(candidate_indices))
    )
    matching_counts = candidates["alike"] * (
        candidates["before"] == counts["before"][representatives]
    )
    counts["alike"][best_rows] = np.add.reduceat(matching_counts, group_starts)
    counts["occurrences"][best_rows] = np.add.reduceat(
        candidates["occurrences"], group_starts
    )
    counts["doc"][best_rows] = np.minimum.reduceat(candidates["doc"], group_starts)
    return candidate_indices, representatives


def _find_duplicates(prefixes: np.ndarray) -> np.ndarray:
    sorted_prefixes = np.sort(prefixes)
    return sorted_prefixes[1:][sorted_prefixes[1:] == sorted_prefixes[:-1]]


def _build_prefix_filter(
    target_hashes: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate membership filter on the high bits of seeds or hash prefixes.

    Every value in ``target_hashes`` passes, but false positives are possible.
    """
    bitmap = np.zeros(2**_FILTER_BITS, bool)

    def to_bitmap_indices(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 8 * hashes.itemsize - _FILTER_BITS) + len(bitmap) // 2

    bitmap[to_bitmap_indices(target_hashes)] = True
    return lambda hashes: bitmap.take(to_bitmap_indices(hashes))


def _argsort_seeds(seeds: np.ndarray) -> np.ndarray:
    """Argsort seeds, first sorting their high bits packed with indices to get them nearly sorted."""
    index_mask = (1 << len(seeds).bit_length()) - 1
    order = np.sort(seeds & ~index_mask | np.arange(len(seeds))) & index_mask
    return order[seeds[order].argsort(kind="stable")]


def _locate_shard_seeds(
    words: pa.Table, packed_totals: pa.Table, sample: Sampler
) -> pa.Table:
    totals = unpack_columns(packed_totals, _SEED_COUNT_FIELDS)
    candidates = _find_occurrences(words, sample, totals["seed"])
    totals_order = _argsort_seeds(totals["seed"])
    order = _argsort_seeds(candidates["seed"])
    totals_indices = np.empty_like(candidates["seed"])
    totals_indices[order] = totals_order[
        totals["seed"][totals_order[:-1]].searchsorted(candidates["seed"][order])
    ]
    matched_indices = np.flatnonzero(
        totals["seed"][totals_indices] == candidates["seed"]
    )
    totals = _take_rows(totals, totals_indices[matched_indices])

    doc_indices, word_offsets, prev_words = (
        candidates[name][matched_indices] for name in ("row", "word", "before")
    )
    extends_run = (totals["alike"] > 0) & (prev_words == totals["before"])
    extends_run &= (np.diff(word_offsets, prepend=0) == 1) & (
        np.diff(doc_indices, prepend=-1) == 0
    )
    occurrences = totals["occurrences"].astype(np.int64)
    is_collapsed = (
        extends_run
        & (totals["alike"] == occurrences)
        & (np.diff(occurrences, prepend=0) == 0)
    )
    group_starts = np.flatnonzero(~is_collapsed)
    fields = {
        "word": word_offsets[group_starts],
        "length": np.diff(group_starts, append=len(word_offsets)).astype(np.int32),
        "run": word_offsets[
            np.maximum.accumulate(group_starts * ~extends_run[group_starts])
        ],
        "seed": totals["seed"][group_starts],
        "source_doc": totals["doc"][group_starts],
        "occurrences": occurrences[group_starts],
        "alike": totals["alike"][group_starts].astype(np.int64),
    }
    return pa.table(
        {name: words[name].to_numpy()[doc_indices[group_starts]] for name in DOC_KEY}
        | fields
    )
