"""Remove passages that are near-duplicates of text in an earlier document, using collinear chaining.

Shared word k-mers are merged into matches, the matches of each document pair are chained, and the
chains are aligned. Each k-mer is checked against more earlier sources per round until a passage
covers it, so the number of alignments is linear in a passage's occurrences rather than quadratic.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from xxhash import xxh3_64_intdigest

from tallyard.llm.batches import to_binary_array, listed, batch_by_size
from tallyard.llm.candidates import candidate_sources, shifted_seed
from tallyard.llm.chaining import (
    Passage,
    align,
    chain_matches,
    find_maximal_matches,
    tokenise_pair,
    word_bounds,
)
from tallyard.llm.corpus import (
    DOC_KEY,
    keyed_bytes,
    run_steps,
    text_bytes,
    join_findings,
    with_run_id,
)
from tallyard.llm.cutting import remove_spans
from tallyard.llm.occurrences import (
    Sampler,
    find_seed_occurrences,
    count_repeated_seeds,
    seeds_at,
    shard_id,
)
from tallyard.llm.seeds import range_mask
from tallyard.operators.skew import force_shuffle_join, shuffle_partitions, skew_join
from tallyard.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_with_cleanup,
)

_SOURCE_KEY = ["source_doc", "source_version"]
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_BATCH = 2**16
# Candidate sources per seed in the first round, and the growth factor for each later round.
_FIRST_WAVE, _WAVE_GROWTH = 4, 16


def remove_repeated_passages(
    documents: DataFrame,
    passage_words: int = 50,
    similarity: float = 0.8,
    seed_words: int = 5,
    gap_cost: float = 0.1,
) -> DataFrame:
    """Remove passages that occur in an earlier document from ``text`` and list them in ``passages``.

    Each entry has its UTF-8 byte range in the input (start, end), its range in the source
    (source_id, source_start, source_end), and the ``words`` and ``edits`` counts of the alignment.
    The fraction of matching words is at least ``similarity``, and their count is at least
    ``similarity * passage_words``. Words are split on ASCII whitespace and compared ignoring
    ASCII case.

    Every sequence of ``seed_words`` words is a seed, and one shared seed is enough for alignment.
    A seed is checked against earlier documents that contain it only until a passage covers it, so
    not every source of a passage is listed. Passages with no intact seed are missed. With the
    defaults, that requires under 82% matching words with evenly spaced edits.

    Null texts stay null, and repeats within a single document are not removed.
    """
    min_matching_words = math.ceil(similarity * passage_words)
    if not 0 < seed_words <= min_matching_words <= passage_words:
        raise ValueError("a passage must have at least as many equal words as a seed")
    compare = partial(
        _find_passages, seed_words, min_matching_words, similarity, gap_cost
    )

    def find_repeated_passages() -> DataFrame:
        texts = keyed_bytes(documents)
        duplicates, total_bytes = _find_exact_duplicates(texts)
        sampler = partial(_kmer_seeds, seed_words, 2 * passage_words)
        seeds, codes = _extract_repeated_seeds(texts, duplicates, total_bytes, sampler)
        # An exact duplicate is a single passage. Compute it once by aligning the source with itself.
        self_pairs = (
            duplicates.select(*_SOURCE_KEY, *_SOURCE_KEY)
            .toDF(*DOC_KEY, *_SOURCE_KEY)
            .distinct()
        )
        likely_pairs = _find_likely_sources(
            seeds, codes, similarity * passage_words - seed_words
        )
        compared_pairs = materialize(likely_pairs.union(self_pairs))
        alignments = _align_pairs(compared_pairs, texts, compare)
        duplicate_passages = skew_join(
            duplicates,
            alignments.filter("source_doc = doc").drop(*DOC_KEY),
            _SOURCE_KEY,
        )
        shard = shard_id(documents.sparkSession, total_bytes)
        filter_candidates = partial(
            _filter_candidates, codes, shard, passage_words, similarity
        )
        align_pairs = partial(_align_pairs, texts=texts, compare=compare)
        alignments = alignments.filter("source_doc < doc")
        passages = _search_remaining_sources(
            seeds, compared_pairs, alignments, filter_candidates, align_pairs
        ).unionByName(duplicate_passages)
        return _collect_passages(passages)

    def build_output_columns(findings: Column) -> dict[str, Column]:
        spans = arrays_zip(
            *(findings["passages"][name].alias(name) for name in ("start", "end"))
        )
        has_passages = findings["passages"].isNotNull()
        cleaned_bytes = remove_spans(
            when(has_passages, text_bytes()).otherwise(lit(b"")), spans
        )["kept"]
        return {
            "text": when(has_passages, cleaned_bytes.cast("string")).otherwise(
                col("text")
            ),
            "passages": coalesce(findings["passages"], array()),
        }

    return join_findings(
        documents,
        run_steps(documents.sparkSession, find_repeated_passages),
        build_output_columns,
    )


def _collect_passages(alignments: DataFrame) -> DataFrame:
    """Collect each document's ``passages`` from all sources into a sorted, deduplicated array."""

    def add_source_id(passage: Column) -> Column:
        fields = [passage[name].alias(name) for name in Passage._fields]
        return struct(*fields[:2], col("source_doc").alias("source_id"), *fields[2:])

    sorted_passages = sort_array(
        flatten(collect_list(transform("passages", add_source_id)))
    )
    deduplicated = F.filter(
        "passages", lambda passage, i: ~passage.eqNullSafe(get("passages", i - 1))
    )
    return (
        alignments.groupBy(*DOC_KEY)
        .agg(sorted_passages.alias("passages"))
        .withColumn("passages", deduplicated)
    )


def _find_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return exact duplicates paired with their earliest occurrence, and the corpus size in bytes."""
    digest = unhex(sha2("text", 256)).alias("digest")
    digests, metrics = materialize_with_metrics(
        texts.select(*DOC_KEY, digest, length("text").alias("size")), size=F.sum("size")
    )
    originals = digests.groupBy("digest").agg(F.min("doc"), F.min("version"))
    originals = materialize(originals.toDF("digest", *_SOURCE_KEY))
    duplicates = skew_join(digests, originals, ["digest"]).filter("source_doc < doc")
    return (
        materialize(duplicates.select(*DOC_KEY, *_SOURCE_KEY).distinct()),
        metrics["size"] or 0,
    )


def _extract_repeated_seeds(
    texts: DataFrame, duplicates: DataFrame, total_bytes: int, sampler: Sampler
) -> tuple[DataFrame, DataFrame]:
    """Return the repeated seeds and each document's word ``codes``, excluding exact duplicates."""
    spark = texts.sparkSession
    # Hash words once. Later passes read the encoded words, which are smaller than the text.
    encode = arrow_udf(_word_codes, "codes binary, checks binary")
    words = texts.select(*DOC_KEY, encode("text").alias("words")).select(
        *DOC_KEY, "words.*"
    )
    # Rows with null codes mark duplicates, so one shuffle both drops them and partitions by shard.
    first_aggs = (first(name).alias(name) for name in ("codes", "checks"))
    words = materialize(
        words.unionByName(duplicates.select(*DOC_KEY), allowMissingColumns=True)
        .withColumn("shard", shard_id(spark, total_bytes))
        .repartitionById(shuffle_partitions(spark), "shard")
        .groupBy("shard", *DOC_KEY)
        .agg(*first_aggs, bool_or(isnull("codes")).alias("is_copy"))
        .filter("not is_copy")
    )
    seeds = materialize_with_cleanup(
        lambda: find_seed_occurrences(
            words, sampler, count_repeated_seeds(words, total_bytes, sampler)
        )
    )
    return seeds, words.select(*DOC_KEY, "codes")


def _find_likely_sources(
    seeds: DataFrame, documents: DataFrame, threshold: float
) -> DataFrame:
    """Pair each document with the sources where more than ``threshold`` of its seeds first occur.

    These pairs account for most repeats.
    """
    seed_counts = seeds.filter("source_doc < doc").groupBy(*DOC_KEY, "source_doc")
    seed_counts = seed_counts.agg(F.sum("length").alias("count"))
    sources = documents.select(*DOC_KEY).toDF(*_SOURCE_KEY)
    return (
        seed_counts.filter(col("count") > threshold)
        .join(sources, "source_doc")
        .select(*DOC_KEY, *_SOURCE_KEY)
    )


def _search_remaining_sources(
    seeds: DataFrame,
    compared_pairs: DataFrame,
    alignments: DataFrame,
    filter_candidates: Callable[[DataFrame, DataFrame, int], DataFrame],
    align_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Align documents with sources until every seed is covered or has no candidates left."""
    pending_seeds = seeds.filter("source_doc < doc")
    coverage = alignments
    limit = _FIRST_WAVE
    while True:
        uncovered_seeds, count = materialize_with_count(
            _find_uncovered_seeds(pending_seeds, coverage)
        )
        if not count:
            return alignments
        if limit > _FIRST_WAVE:
            pending_hashes = materialize(pending_seeds.select("seed").distinct())
            seeds = materialize(seeds.join(pending_hashes, "seed", "left_semi"))
        candidates = filter_candidates(seeds, uncovered_seeds, limit)
        pairs = candidates.select(*DOC_KEY, *_SOURCE_KEY).distinct()
        new_pairs, count = materialize_with_count(
            pairs.join(compared_pairs, [*DOC_KEY, *_SOURCE_KEY], "left_anti")
        )
        if count:
            alignments = alignments.union(align_pairs(new_pairs))
            compared_pairs = compared_pairs.union(new_pairs)
        unfinished = candidates.filter("more")
        if unfinished.isEmpty():
            return alignments
        queried_seeds = uncovered_seeds.withColumn("seed", shifted_seed())
        runs = queried_seeds.join(unfinished, [*DOC_KEY, "seed"], "left_semi").select(
            *DOC_KEY, "run"
        )
        runs = materialize(runs.distinct())
        pending_seeds = materialize(pending_seeds.join(runs, runs.columns, "left_semi"))
        coverage = alignments.join(runs, DOC_KEY, "left_semi")
        limit *= _WAVE_GROWTH


def _word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each word, ignoring ASCII case."""

    def mix_bits(hashes: np.ndarray) -> np.ndarray:
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_BASE
        return hashes ^ hashes >> np.uint64(29)

    (starts, ends), text = word_bounds(text), text.lower() + bytes(8)
    # A word of up to 16 bytes is identified by its length and its first and last eight bytes.
    byte_windows = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    lengths = ends - starts
    excess_bits = 8 * np.maximum(8 - lengths, 0).view(np.uint64)
    hashes = mix_bits(byte_windows[starts] << excess_bits) + lengths.view(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    hashes[long_indices] = (
        mix_bits(hashes[long_indices]) ^ byte_windows[ends[long_indices] - 8]
    )
    long_indices = long_indices[lengths[long_indices] > 16]
    bounds = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxh3_64_intdigest(text[start:end]) for start, end in bounds), np.uint64
    )
    return starts, mix_bits(hashes)


def _encode_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple:
    """Return a 3-byte hash per word of concatenated texts, and each text's start and end word index.

    The low two bytes are the word's code. Codes 0 and 1 are reserved.
    """
    word_starts, hashes = _word_hashes(data)
    encoded = hashes.astype(np.uint32) & 0xFF0000 | np.maximum(
        hashes.astype(np.uint16), 2
    )
    return encoded, word_starts.searchsorted(starts), word_starts.searchsorted(ends)


def _word_codes(texts: pa.Array) -> pa.Array:
    """Encode each text's words as two-byte ``codes``, with the third hash byte in ``checks``."""
    chunks = [np.zeros(0, np.uint32)]
    word_counts = [[0]]
    for batch in batch_by_size(
        listed(texts), lambda text: len(text) + 1, _BYTES_PER_BATCH
    ):
        offsets = np.cumsum([0, *(len(text) + 1 for text in batch)])
        encoded, start_indices, end_indices = _encode_words(
            b"\n".join(batch), offsets[:-1], offsets[1:]
        )
        chunks.append(encoded)
        word_counts.append(end_indices - start_indices)
    encoded, offsets = np.concatenate(chunks), np.concatenate(word_counts).cumsum()
    fields = encoded.astype(np.uint16), (encoded >> 16).astype(np.uint8)
    return pa.StructArray.from_arrays(
        [to_binary_array(f, offsets) for f in fields], ["codes", "checks"]
    )


def _sample_seeds(
    k: int, reach: int, data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Extract all seeds from concatenated texts in one call, without persisting the encoded words."""
    words, start_indices, end_indices = _encode_words(data, starts, ends)
    hashes, seed_mask = _kmer_seeds(k, reach, words, start_indices, end_indices)
    return seeds_at(np.flatnonzero(seed_mask), words, start_indices, hashes)


def _kmer_seeds(
    k: int, reach: int, words: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
) -> tuple:
    """Return the k-mer hashes and a mask of those used as seeds.

    Every k-mer within a text is a seed, except in long runs of one repeated word, where only those
    within ``reach`` of either end are kept.
    """
    words_u64 = words.astype(np.uint64)
    hashes = words_u64[k - 1 :] * _HASH_BASE
    for offset in range(k - 1):
        hashes += words_u64[offset : offset + len(hashes)]
        hashes *= _HASH_BASE
    hashes ^= hashes >> np.uint64(32)
    seed_mask = range_mask(firsts, lasts - (k - 1), len(hashes))

    equals_next = seed_mask[1:] & seed_mask[:-1] & (hashes[1:] == hashes[:-1])
    equals_next[firsts[(0 < firsts) & (firsts < len(hashes))] - 1] = False
    run_bounds = np.flatnonzero(np.diff(equals_next, prepend=False, append=False))
    if (run_bounds[1::2] - run_bounds[::2] > 2 * reach).any():
        seed_mask &= ~range_mask(
            run_bounds[::2] + reach + 1, run_bounds[1::2] - reach, len(hashes)
        )
    return hashes.view(np.int64), seed_mask


def _find_uncovered_seeds(pending_seeds: DataFrame, alignments: DataFrame) -> DataFrame:
    """Return the seeds not covered by any passage, with one row per ``kind`` of source to search.

    ``kind`` is true for sources in which the seed continues a run, and false for all others. If the
    seed also continues a run in its own document, the preceding seed already searches the former,
    unless that seed is covered by a passage.

    Of the seeds merged into an earlier seed's row, only one directly after a passage therefore needs
    a lookup. It is ``shift`` words after that row's position, both here and in all the row's sources.
    """
    word = col("word")
    intervals = alignments.select(*DOC_KEY, inline("covered"))
    intervals = with_run_id(intervals, [], col("start"), col("end")).groupBy(
        *DOC_KEY, "run"
    )
    intervals = intervals.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    covered = sort_array(collect_list(struct("start", "end")))
    start, end = lit(-1), lit(2**31 - 1)
    starts = array_prepend(covered["end"], start)
    ends = array_append(covered["start"], end)
    gap_ranges = arrays_zip(starts.alias("start"), ends.alias("end"))
    gaps = intervals.groupBy(*DOC_KEY).agg(gap_ranges.alias("gaps"))
    full_range = array(struct(start.alias("start"), end.alias("end")))
    is_first_uncovered = (col("run") == word) | (col("start") >= word)
    return (
        pending_seeds.join(gaps.hint("shuffle_hash"), DOC_KEY, "left")
        .select(*pending_seeds.columns, inline(coalesce("gaps", full_range)))
        .filter((col("start") < word + col("length")) & (word < col("end")))
        .withColumn("shift", greatest(col("start") - word, lit(0)))
        .withColumn("kind", explode(array(lit(False), when(is_first_uncovered, True))))
        .withColumn("peers", _estimate_peer_count(col("kind")))
        .filter("kind is not null and peers > 0")
        .select(*DOC_KEY, "seed", "word", "shift", "run", "kind", "peers")
    )


def _estimate_peer_count(continues_run: Column) -> Column:
    """Estimate how many of a seed's occurrences continue a run (or do not, if the flag is false)."""
    return when(continues_run, col("alike")).otherwise(
        col("occurrences") - col("alike")
    )


def _filter_candidates(
    codes: DataFrame,
    shard: Column,
    passage_words: int,
    similarity: float,
    seeds: DataFrame,
    asking: DataFrame,
    limit: int,
) -> DataFrame:
    continues_run = col("run") != col("word")
    sources = seeds.withColumns(
        {"kind": continues_run, "peers": _estimate_peer_count(continues_run)}
    )
    find_candidates = partial(
        candidate_sources, asking, sources, codes, shard, few=limit > _FIRST_WAVE
    )
    return materialize_with_cleanup(
        lambda: find_candidates(passage_words, similarity, limit)
    )


def _align_pairs(pairs: DataFrame, texts: DataFrame, compare: Callable) -> DataFrame:
    """Align document pairs and return those with ``passages``, plus their ``covered`` seed ranges."""
    array_fields = {"passages": Passage._fields, "covered": ("start", "end")}
    result_type = pa.struct(
        {
            name: pa.list_(pa.struct(dict.fromkeys(array_fields[name], pa.int32())))
            for name in array_fields
        }
    )

    @arrow_udf(
        ", ".join(
            f"{name} array<struct<{':int,'.join(array_fields[name])}:int>>"
            for name in array_fields
        )
    )
    def align_texts(doc_texts: pa.Array, source_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(compare, listed(doc_texts), listed(source_texts)),
            result_type,
            size=len(doc_texts),
        )

    def build_alignments() -> DataFrame:
        doc_keys = pairs.select(*DOC_KEY).union(pairs.select(*_SOURCE_KEY)).distinct()
        required_texts = materialize(
            texts.join(doc_keys, DOC_KEY, "left_semi").dropDuplicates(DOC_KEY)
        )
        text_pairs = pairs
        for prefix, join_key in (("source_", _SOURCE_KEY), ("", DOC_KEY)):
            # Nothing downstream groups by the join key, so Spark can split skewed source partitions.
            text_pairs = force_shuffle_join(text_pairs).join(
                required_texts.toDF(*join_key, f"{prefix}text"), join_key
            )
        # Periodic texts compress well but align slowly, so shuffle size is a poor basis for sizing tasks.
        text_pairs = text_pairs.repartition(
            shuffle_partitions(texts.sparkSession), F.hash(*DOC_KEY, *_SOURCE_KEY)
        )
        alignments = text_pairs.select(
            *DOC_KEY, *_SOURCE_KEY, align_texts("text", "source_text").alias("found")
        )
        return alignments.select(*DOC_KEY, *_SOURCE_KEY, "found.*")

    return materialize_with_cleanup(build_alignments).filter(size("covered") > 0)


def _find_passages(
    seed_words: int,
    least: int,
    similarity: float,
    gap_cost: float,
    text: bytes,
    source: bytes,
) -> tuple[list[Passage], list[tuple[int, int]]]:
    text = text.lower()
    source = source.lower()
    passages = []
    if text == source:
        starts, ends = word_bounds(text)
        if len(starts) < least:
            return [], []
        full_span = int(starts[0]), int(ends[-1])
        return [Passage(*full_span, *full_span, len(starts), 0)], _covered_word_ranges(
            [0], [len(starts)], seed_words
        )
    text, source = tokenise_pair(text, source)
    # Periodic text matches its source at every shift, so skip chains that are already covered.
    # Track the sorted word ranges of passages not contained in another, after an empty sentinel.
    first_words, ends = [0], [0]
    matches = find_maximal_matches(text, source, seed_words, similarity, least)
    for chain in chain_matches(matches, gap_cost, least):
        for match in chain:
            if (
                ends[bisect_right(first_words, match.word) - 1]
                < match.word + match.words
            ):
                break
        else:
            continue
        for passage in align(text, source, chain, similarity, least):
            start, end = match.word, match.word + match.words
            if passage.start != match.start or passage.end != match.end:
                start = bisect_left(text.starts, passage.start)
                end = bisect_left(text.starts, passage.end, start)
            if ends[bisect_right(first_words, start) - 1] < end:
                contained = slice(
                    bisect_left(first_words, start), bisect_right(ends, end)
                )
                first_words[contained], ends[contained] = [start], [end]
                passages.append(passage)
        if ends[0] == len(text.words):
            break
    return passages, _covered_word_ranges(first_words, ends, seed_words)


def _covered_word_ranges(
    firsts: list[int], ends: list[int], seed_words: int
) -> list[tuple[int, int]]:
    """Return the merged word ranges whose seeds lie entirely within one of the sorted passages."""
    ranges = []
    for start, end in zip(firsts, ends):
        if ranges and start <= ranges[-1][1]:
            start = ranges.pop()[0]
        if end:
            ranges.append((start, end - (seed_words - 1)))
    return ranges
