"""Find candidate repeats in a corpus using seeds: hashes sampled identically from identical text.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(2003).
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tallyard.llm.batches import batch_by_size, values
from tallyard.llm.corpus import DOC_KEY
from tallyard.operators.skew import shuffle_partitions
from tallyard.sources.scratch import materialize

# Takes newline-joined texts and their start and end offsets. Returns each seed's text index and
# hash, plus a dict of sampler-specific 32-bit fields.
Sampler = Callable[
    [bytes, np.ndarray, np.ndarray],
    tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]],
]

_BYTES_PER_BATCH = 2**16
_SEEDS_PER_SHUFFLE_BATCH = 2**19
_TEXT_BYTES_PER_BUCKET = 2**23
_POSITION_MASK = np.uint64(2**32 - 1)


def minimisers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true within the given sorted, disjoint ranges."""
    nonempty = starts < ends
    bounds = np.concatenate(
        [[0], np.column_stack([starts[nonempty], ends[nonempty]]).ravel(), [size]]
    )
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def find_shared_seeds(
    texts: DataFrame, sampler: Sampler, fields: list[str]
) -> DataFrame:
    """Return every occurrence (``seed``, document key, ``fields``) of each non-unique seed.

    Most seeds are unique, so they are packed into arrays for the shuffle instead of sent as rows.
    Within a batch, only the first occurrence of a seed goes to its hash bucket. The rest are known
    duplicates and are salted evenly across buckets, so a hot seed does not overload one task.
    """
    types = {"seed": "bigint", "doc": "bigint", "version": "int"} | dict.fromkeys(
        fields, "int"
    )
    total_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 1
    num_partitions = shuffle_partitions(texts.sparkSession)
    buckets = num_partitions * math.ceil(
        total_bytes / num_partitions / _TEXT_BYTES_PER_BUCKET
    )

    def pack_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(values, batch.columns)))
        for chunk in batch_by_size(
            sample_seed_batches(rows, sampler), len, _SEEDS_PER_SHUFFLE_BATCH
        ):
            yield _group_by_bucket(pa.concat_batches(chunk), buckets)

    def filter_shared(packed: pa.Table) -> pa.Table:
        seeds = pa.table({name: pc.list_flatten(packed[name]) for name in types})
        shared_in_bucket, _ = _find_duplicate_hashes(seeds["seed"].to_numpy())
        return seeds.filter(
            shared_in_bucket | pc.list_flatten(packed["shared"]).to_numpy()
        )

    arrays_ddl = ", ".join(f"{name} array<{dtype}>" for name, dtype in types.items())
    # Sort so that a retried task produces the same batches regardless of input row order.
    sorted_texts = texts.sortWithinPartitions(*DOC_KEY)
    packed = sorted_texts.mapInArrow(
        pack_seeds, f"bucket int, {arrays_ddl}, shared array<boolean>"
    )
    grouped = packed.repartitionById(num_partitions, "bucket").groupBy("bucket")
    return materialize(
        grouped.applyInArrow(filter_shared, ", ".join(map(" ".join, types.items())))
    )


def sample_seed_batches(
    rows: Iterable[tuple[int, int, bytes]], sampler: Sampler
) -> Iterator[pa.RecordBatch]:
    """Sample seeds from (doc, version, text) rows, one batch of documents at a time."""
    batches = batch_by_size(rows, lambda row: len(row[2]) + 1, _BYTES_PER_BATCH)
    return (_sample_batch(batch, sampler) for batch in batches)


def _sample_batch(
    rows: list[tuple[int, int, bytes]], sampler: Sampler
) -> pa.RecordBatch:
    docs, versions, texts = zip(*rows)
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_idx, hashes, fields = sampler(b"\n".join(texts), bounds[:-1], bounds[1:] - 1)
    return pa.record_batch(
        {
            "seed": hashes.view(np.int64),
            "doc": np.array(docs, np.int64)[text_idx],
            "version": np.array(versions, np.int32)[text_idx],
            **{name: field.astype(np.int32) for name, field in fields.items()},
        }
    )


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of non-unique hashes and the indices of all occurrences after the first."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    group_starts = np.flatnonzero(np.diff(sorted_hashes, prepend=~sorted_hashes[:1]))
    first_idx = np.minimum.reduceat(order, group_starts)
    shared = np.ones(len(hashes), bool)
    shared[first_idx] = False
    duplicate_idx = np.flatnonzero(shared)
    shared[first_idx] = np.diff(group_starts, append=len(hashes)) > 1
    return shared, duplicate_idx


def _group_by_bucket(seeds: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    hashes = seeds["seed"].to_numpy()
    shared, duplicate_idx = _find_duplicate_hashes(hashes)
    bucket = hashes % buckets
    bucket[duplicate_idx] = (bucket[duplicate_idx] + duplicate_idx) % buckets

    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    bucket, seeds = bucket[order], seeds.append_column("shared", pa.array(shared)).take(
        order
    )
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    offsets = pa.array(np.append(starts, len(bucket)), pa.int32())
    list_columns = [
        pa.ListArray.from_arrays(offsets, column) for column in seeds.columns
    ]
    bucket_ids = pa.array(bucket[starts], pa.int32())
    return pa.record_batch([bucket_ids, *list_columns], ["bucket", *seeds.column_names])
