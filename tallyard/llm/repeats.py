"""Exact substring deduplication across a corpus, using a sharded suffix array.

Each suffix is sharded by its seed, the minimiser of its first ``shortest`` bytes. Suffixes with a
common prefix of that length are therefore co-located, as is every relevant suffix array interval.
Suffixes with a unique seed cannot start a repeat and are never sorted. Seeds whose first
occurrences are close together share a shard, so a duplicated passage is shuffled as one excerpt
rather than as individual suffixes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    md5,
    sequence,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_intdigest

from tallyard.llm.batches import batch_by_size, values
from tallyard.llm.corpus import (
    DOC_KEY,
    as_doc_id,
    keyed_bytes,
    let,
    run_steps,
    text_bytes,
    with_struct_fields,
    join_findings,
    with_run_id,
)
from tallyard.llm.cutting import remove_spans
from tallyard.llm.seeds import range_mask, minimisers, find_shared_seeds
from tallyard.llm.suffix_array import RepeatTree, build_repeat_tree
from tallyard.operators.skew import skew_join
from tallyard.sources.scratch import materialize

_SORT_BATCH_SIZE = 2**16
_OCCURRENCES_PER_BATCH = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Excerpts(NamedTuple):
    """Columnar batch of distinct excerpts: digests, bytes, earliest documents and repeat flags."""

    digests: tuple[bytes, ...]
    texts: tuple[bytes, ...]
    firsts: tuple[int, ...]
    repeated: tuple[bool, ...]


def remove_repeats(
    documents: DataFrame, shortest: int = 50, shard_bytes: int = 2**20
) -> DataFrame:
    """Add ``kept``, the deduplicated UTF-8 bytes, and ``removed``, the merged (start, end) spans.

    A byte is removed if it is part of a ``shortest``-byte substring that also occurs in an earlier
    document. Matches are evaluated on the original input and never cross document boundaries.
    Repeats confined to one document are kept. The result is binary because a span may split a
    multi-byte character. Null text is treated as empty. ``shard_bytes`` is an approximate limit on
    the amount of text sorted at once and does not affect the result.
    """

    def find_removal_spans() -> DataFrame:
        locations, excerpts = _extract_excerpts(
            keyed_bytes(documents), shortest, shard_bytes
        )
        matches = _scan_shards(
            excerpts, shortest, _find_repeated_spans, "offset int, length int"
        )
        windows = _hot_seed_windows(excerpts, shortest).filter(
            col("earliest") < col("first")
        )
        span_list = collect_list(struct("offset", "length")).alias("inner")
        inner = (
            matches.groupBy("excerpt")
            .agg(span_list)
            .union(_merge_windows(windows, shortest))
        )
        excerpt_spans = excerpts.select("excerpt", "first").join(
            inner, "excerpt", "left"
        )
        locations = skew_join(locations, materialize(excerpt_spans), ["excerpt"])

        # Outside its earliest document, the entire excerpt is a duplicate.
        full_span = array(struct(lit(0).alias("offset"), "length"))
        spans = when(col("doc") > col("first"), full_span).otherwise(col("inner"))
        spans = locations.select(*DOC_KEY, "start", inline(spans))
        return spans.groupBy(*DOC_KEY).agg(
            collect_list(struct(*_span_columns())).alias("spans")
        )

    spans = run_steps(documents.sparkSession, find_removal_spans)
    annotated = join_findings(
        documents, spans, lambda findings: {"removed": findings["spans"]}
    )
    return with_struct_fields(annotated, remove_spans(text_bytes(), col("removed")))


def find_repeat_groups(
    documents: DataFrame, shortest: int = 50, shard_bytes: int = 2**20
) -> DataFrame:
    """Return each maximal repeat occurrence as (``repeat_id``, ``doc_id``, ``start``, ``end``).

    A group contains every occurrence of a substring in the corpus, including those in the same
    document, and is identified by the substring's hash. Repeats are maximal per shard. A repeat can
    span several shards, for example if part of it first occurs elsewhere or is far more frequent.
    It is then reported as parts that overlap by ``shortest`` - 1 bytes, each with all of its
    occurrences.
    """

    def find_occurrences() -> DataFrame:
        locations, excerpts = _extract_excerpts(
            keyed_bytes(documents), shortest, shard_bytes
        )
        fields_ddl = "offset int, length int, repeat_id bigint"
        matches = _scan_shards(excerpts, shortest, _iter_occurrences, fields_ddl)
        full_spans = excerpts.filter(col("repeated") & col("shard").isNotNull())
        full_spans = full_spans.select(
            "excerpt", lit(0), F.length("bytes"), xxhash64("bytes")
        )
        windows = (
            _hot_seed_windows(excerpts, shortest)
            .filter("shared")
            .select(matches.columns)
        )
        matches = materialize(matches.union(full_spans).union(windows).distinct())
        joined = matches.join(locations.drop("length"), "excerpt")
        return joined.select(
            "repeat_id", as_doc_id(col("doc")).alias("doc_id"), *_span_columns()
        )

    return run_steps(documents.sparkSession, find_occurrences)


def _span_columns() -> list[Column]:
    start = col("start") + col("offset")
    return [start.alias("start"), (start + col("length")).alias("end")]


def _sample(shortest: int, data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple:
    """Return each run of suffixes with the same seed, with its ``start`` and ``suffixes`` count."""
    num_words = max(1, shortest // 16)
    size = len(data) + shortest
    word_hashes = (
        np.ndarray(
            size + 8 * num_words, "<u8", data + bytes(2 * shortest + 8), strides=1
        )
        * _HASH_MULTIPLIER
    )
    word_hashes ^= word_hashes >> np.uint64(32)
    hashes = np.zeros(size, np.uint64)
    for offset in range(0, 8 * num_words, 8):
        hashes = (hashes + word_hashes[offset : offset + size]) * _HASH_MULTIPLIER
    seeds = hashes[minimisers(hashes, shortest - 8 * num_words + 1)]

    valid = range_mask(starts, ends - shortest + 1, len(seeds))
    is_run_start = np.append(
        True, (seeds[1:] != seeds[:-1]) | (valid[1:] != valid[:-1])
    )
    run_starts = np.flatnonzero(is_run_start)
    counts = np.diff(run_starts, append=len(seeds))[valid[run_starts]]
    run_starts = run_starts[valid[run_starts]]
    text_idx = np.searchsorted(starts, run_starts, side="right") - 1
    return (
        text_idx,
        seeds[run_starts],
        {"start": run_starts - starts[text_idx], "suffixes": counts},
    )


def _assign_shards(seeds: DataFrame, shortest: int, shard_bytes: int) -> DataFrame:
    """Assign each seed a ``shard`` based on the byte range containing its first occurrence.

    More frequent seeds use narrower ranges. The shard is null for hot seeds, whose suffixes would
    not fit in a single shard.
    """
    seed_stats = seeds.groupBy("seed").agg(
        F.sum(ceil(col("suffixes") / shortest)).alias("load"),
        F.min(struct("doc", "start")).alias("home"),
    )
    load_factor = F.pow(16, greatest(ceil(log2("load") / 4), lit(1)))
    range_idx = floor(col("home.start") * load_factor / shard_bytes)
    shard = when(
        load_factor * 16 <= shard_bytes, xxhash64("home.doc", load_factor, range_idx)
    )
    return materialize(seed_stats.select("seed", shard.alias("shard")))


def _extract_excerpts(
    texts: DataFrame, shortest: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the locations of candidate repeats, and the distinct excerpts with their shards."""
    if shortest < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    seeds = find_shared_seeds(texts, partial(_sample, shortest), ["start", "suffixes"])
    sharded = skew_join(seeds, _assign_shards(seeds, shortest, shard_bytes), ["seed"])
    start = col("start")
    end = col("start") + col("suffixes")
    runs = with_run_id(sharded, ["shard"], start, end).groupBy(*DOC_KEY, "shard", "run")
    length = F.max(end) - F.min(start) + shortest - 1
    runs = materialize(
        runs.agg(F.min(start).alias("start"), length.alias("length")).drop("run")
    )

    slices = texts.join(runs.hint("shuffle_hash"), DOC_KEY)
    slices = slices.withColumn(
        "bytes", substring("text", start + 1, col("length"))
    ).drop("text")
    locations = materialize(slices.withColumn("excerpt", unhex(md5("bytes"))))
    location_hash = xxhash64(*DOC_KEY, start)
    excerpts = locations.groupBy("excerpt", "shard", "bytes").agg(
        F.min("doc").alias("first"),
        (F.min(location_hash) < F.max(location_hash)).alias("repeated"),
    )
    locations = locations.select(*DOC_KEY, "start", "length", "excerpt").distinct()
    return materialize(locations), materialize(excerpts)


def _scan_shards(
    excerpts: DataFrame,
    shortest: int,
    emit_batches: Callable[[Excerpts, RepeatTree], Iterator[pa.RecordBatch]],
    fields_ddl: str,
) -> DataFrame:
    """Build a repeat tree per shard, or per batch of small shards, and apply ``emit_batches``."""

    def text_size(shard: list[tuple]) -> int:
        return sum(len(text) for _, text, *_ in shard)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(values, batch.columns)))
        shards = (
            [row[1:] for row in shard] for _, shard in groupby(rows, itemgetter(0))
        )
        for shard_batch in batch_by_size(shards, text_size, _SORT_BATCH_SIZE):
            excerpt_batch = Excerpts(*zip(*chain.from_iterable(shard_batch)))
            yield from emit_batches(
                excerpt_batch, build_repeat_tree(excerpt_batch.texts, shortest)
            )

    sharded = excerpts.select("shard", "excerpt", "bytes", "first", "repeated").dropna()
    sorted_excerpts = sharded.repartition("shard").sortWithinPartitions("shard")
    return sorted_excerpts.mapInArrow(scan_partition, f"excerpt binary, {fields_ddl}")


def _find_repeated_spans(
    excerpts: Excerpts, tree: RepeatTree
) -> Iterator[pa.RecordBatch]:
    """Yield each excerpt's merged spans of repeats that also occur in an earlier document."""
    lengths = tree.longest_in_lower_rank(np.array(excerpts.firsts))
    matches = np.flatnonzero(lengths)
    if len(matches):
        starts = tree.text[matches] << 32 | tree.offset[matches]
        order = np.argsort(starts)
        starts, ends = starts[order], np.maximum.accumulate(
            (starts + lengths[matches])[order]
        )
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, has_gap)]
        ends = ends[np.append(has_gap, True)]
        yield _build_span_batch(excerpts, starts >> 32, starts % 2**32, ends - starts)


def _iter_occurrences(excerpts: Excerpts, tree: RepeatTree) -> Iterator[pa.RecordBatch]:
    counts = tree.high - tree.low

    def hash_repeat(repeat: int) -> int:
        text_idx = tree.text[tree.low[repeat]]
        offset = tree.offset[tree.low[repeat]]
        return xxh64_intdigest(
            excerpts.texts[text_idx][offset : offset + tree.length[repeat]], 42
        )

    for repeats in batch_by_size(
        range(len(counts)), counts.item, _OCCURRENCES_PER_BATCH
    ):
        idx = np.concatenate(
            [np.arange(tree.low[repeat], tree.high[repeat]) for repeat in repeats]
        )
        repeat_ids = np.array(list(map(hash_repeat, repeats)), np.uint64).view(np.int64)
        lengths = tree.length[repeats].repeat(counts[repeats])
        batch = _build_span_batch(excerpts, tree.text[idx], tree.offset[idx], lengths)
        yield batch.append_column(
            "repeat_id", pa.array(repeat_ids.repeat(counts[repeats]))
        )


def _build_span_batch(
    excerpts: Excerpts, texts: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "excerpt": pa.array(excerpts.digests, pa.binary()).take(texts),
            "offset": offsets.astype(np.int32),
            "length": lengths.astype(np.int32),
        }
    )


def _hot_seed_windows(excerpts: DataFrame, shortest: int) -> DataFrame:
    """Return the suffixes of seeds too frequent to shard, truncated to ``shortest`` bytes.

    At that length a suffix array interval is a group of identical strings, which Spark can
    aggregate without collecting it in one task. Each window gets its group's ``earliest`` document
    and a ``shared`` flag indicating whether it occurs more than once.
    """
    offsets = explode(sequence(lit(0), F.length("bytes") - shortest)).alias("offset")
    window = substring("bytes", col("offset") + 1, shortest)
    windows = excerpts.filter(col("shard").isNull()).select("*", offsets)
    hash_columns = {"repeat_id": xxhash64(window), "check": F.hash(window)}
    windows = materialize(windows.withColumns(hash_columns).drop("bytes", "shard"))
    groups = windows.groupBy(*hash_columns).agg(
        F.min("first").alias("earliest"),
        (bool_or("repeated") | (count("*") > 1)).alias("shared"),
    )
    joined = skew_join(windows, materialize(groups), list(hash_columns))
    return joined.withColumn("length", lit(shortest))


def _merge_windows(windows: DataFrame, shortest: int) -> DataFrame:
    """Merge each excerpt's overlapping or adjacent windows into (offset, length) spans."""

    def merge_offsets(offsets: Column) -> Column:
        def find_boundaries(direction: int) -> Column:
            def is_boundary(offset: Column, idx: Column) -> Column:
                distance = F.abs(get(offsets, idx + direction) - offset)
                return coalesce(distance > shortest, lit(True))

            return F.filter(offsets, is_boundary)

        def build_span(first: Column, last: Column) -> Column:
            return struct(
                first.alias("offset"), (last - first + shortest).alias("length")
            )

        return zip_with(find_boundaries(-1), find_boundaries(1), build_span)

    return windows.groupBy("excerpt").agg(
        let(sort_array(collect_list("offset")), merge_offsets)
    )
