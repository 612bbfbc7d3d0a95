"""Select candidate sources: earlier documents that contain a seed and may share a passage around it.

An edit destroys at most two word bigrams, so a matching passage retains a known fraction of them.
Counting shared bigrams around a seed prunes most sources of a common phrase without alignment. See
Jokinen and Ukkonen, "Two algorithms for approximate string matching in static texts" (1991).
Bounds on matching words and edit distance then prune phrases that fall just short of a passage.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyard.llm.batches import (
    to_binary_array,
    listed,
    pack_records,
    batch_by_size,
    unpack_records,
)
from tallyard.llm.corpus import DOC_KEY
from tallyard.llm.occurrences import TEXT_BYTES_AT_ONCE, materialize_in_parts
from tallyard.operators.ranking import top_n
from tallyard.operators.skew import shuffle_partitions
from tallyard.sources.scratch import materialize, materialize_with_metrics

# Approximate block size for a frequent seed. A tile pairs one query block with one source block.
BLOCK_PLACES = 2**15

_OCCURRENCES_PER_BUCKET = 2**15
_SOURCES_PER_BATCH = 512
# Tiles with at most this many sources are processed 64 sources at a time.
_SMALL_SOURCE_THRESHOLD = 384
_COUNTS_PER_BATCH = 2**15
_OCCURRENCES_PER_BATCH = 512
_PAIRS_PER_BATCH = 4096
_PAIRS_PER_ROUND = 2**17
_CODES_PER_SIDE = 2**15
_FREE_REPEATS = 3
# Unrelated texts exhaust a budget of k edits within k plus this many words.
_INITIAL_LOOKAHEAD = 5
_LEADING_RUNS = 5
_OCCURRENCE_FIELDS = {"seed": "i8", "tile": "i8", "asks": "?", "offers": "?"}
_OCCURRENCE_DTYPE = np.dtype([("word", "i4"), *_OCCURRENCE_FIELDS.items()])
_CONTEXT_REQUEST_SCHEMA = (
    "doc bigint, version int, codes binary, places binary, size int, words int"
)
_PAIRS_SCHEMA = (
    "doc bigint, version int, seed bigint, source_doc bigint, source_version int"
)


def candidate_sources(
    askers: DataFrame,
    sources: DataFrame,
    codes: DataFrame,
    shard: Column,
    passage_words: int,
    similarity: float,
    limit: int,
    few: bool = False,
) -> DataFrame:
    """Return the earliest ``limit`` candidate sources for each document and seed.

    ``askers`` (the queries) and ``sources`` are seed occurrences: a document key, a ``seed`` and
    its ``word`` offset. They are matched on ``seed`` and ``kind``, and ``peers`` estimates the
    number of sources for that key. ``codes`` holds two bytes for each word of a document. The
    compared context spans ``2 * passage_words`` words on each side of a seed.

    A query targets the seed ``shift`` words later, both in its own document and in its sources.
    The result identifies that seed by ``shifted_seed``. Its ``more`` column marks the row that
    reaches the limit, meaning that further candidates may exist.

    Occurrences and codes are cogrouped by document ``shard``. Set ``few`` when there are few
    queries, to first filter ``codes`` down to the documents involved.
    """
    radius = 2 * passage_words
    num_partitions = shuffle_partitions(codes.sparkSession)
    layout = [
        ("doc", "i8"),
        ("version", "i4"),
        ("context", "u2", 2 * radius),
        *_OCCURRENCE_FIELDS.items(),
    ]
    layout = np.dtype(layout, align=True)

    occurrences = _assign_tiles(askers, sources, few)
    codes = codes.filter(length("codes") >= 2 * math.ceil(similarity * passage_words))
    if few:
        occurrences = materialize(occurrences)
        codes = codes.join(
            materialize(occurrences.select("doc").distinct()), "doc", "left_semi"
        )
    occurrences, codes = (
        df.withColumn("shard", shard).groupBy("shard") for df in (occurrences, codes)
    )
    context_requests, metrics = materialize_with_metrics(
        occurrences.cogroup(codes).applyInArrow(
            _group_by_document, _CONTEXT_REQUEST_SCHEMA
        ),
        places=coalesce(F.sum("size"), lit(1)),
        words=coalesce(F.sum("words"), lit(0)),
    )

    def match_bucket(packed: pa.Table) -> pa.Table:
        return _find_earliest_sources(
            unpack_records(packed, layout), passage_words, similarity, limit
        )

    def build_pairs(part: int, parts: int) -> DataFrame:
        buckets = num_partitions * math.ceil(
            metrics["places"] / parts / num_partitions / _OCCURRENCES_PER_BUCKET
        )
        attach_context = partial(_attach_context, layout, buckets, part, parts)
        packed = context_requests.mapInArrow(
            attach_context, "bucket int, records binary"
        )
        grouped = packed.repartitionById(num_partitions, "bucket").groupBy("bucket")
        return grouped.applyInArrow(match_bucket, _PAIRS_SCHEMA)

    # Limit the contexts on disk at any one time to the size of the texts, at six bytes per word.
    max_bytes = max(6 * metrics["words"], TEXT_BYTES_AT_ONCE)
    candidates = materialize_in_parts(
        build_pairs, math.ceil(metrics["places"] * layout.itemsize / max_bytes)
    )
    candidates = top_n(
        candidates, [*DOC_KEY, "seed"], ["source_doc", "source_version"], limit
    )
    return candidates.withColumn("more", col("place") == limit).drop("place")


def shifted_seed() -> Column:
    """Return an identifier for the seed that always occurs ``shift`` words after ``seed``."""
    return col("seed").bitwiseXOR(col("shift"))


def _assign_tiles(askers: DataFrame, sources: DataFrame, few: bool) -> DataFrame:
    """Replicate each occurrence to every ``tile`` where it is a query (``asks``) or a source."""
    num_blocks = ceil(col("peers") / BLOCK_PLACES)
    doc_hash = xxhash64("doc")
    block_key = ["seed", "kind", "block"]
    askers = askers.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    query_blocks = askers.groupBy(*block_key, "shift").agg(
        F.max("doc").alias("latest"), ceil(count("*") / BLOCK_PLACES).alias("turns")
    )
    query_salts = explode(sequence(lit(0), col("turns") - 1))
    query_blocks = materialize(query_blocks.withColumn("turn", query_salts))
    # Small enough to broadcast: less than one row per full block of queries.
    skewed_keys = broadcast(
        query_blocks.filter("turn = 1").select(*block_key, "shift", "turns")
    )
    askers = askers.join(skewed_keys, [*block_key, "shift"], "left")
    askers = askers.withColumn("turn", pmod(doc_hash, coalesce("turns", lit(1))))
    sources = sources.withColumn("block", pmod(doc_hash, greatest(num_blocks, lit(1))))
    sources = sources.join(
        query_blocks if few else query_blocks.hint("shuffle_hash"), block_key
    )
    word = col("word") + col("shift")
    tile = xxhash64(*block_key, "shift", "turn")
    occurrence_cols = [
        *DOC_KEY,
        word.alias("word"),
        shifted_seed().alias("seed"),
        tile.alias("tile"),
    ]
    earlier_sources = sources.filter("doc < latest").select(
        *occurrence_cols, lit(False)
    )
    return askers.select(*occurrence_cols, lit(True).alias("asks")).union(
        earlier_sources
    )


def _group_by_document(places: pa.Table, codes: pa.Table) -> pa.Table:
    """Return one row per document in ``places``, with its occurrences packed as bytes.

    An occurrence that is both a query and a source in a tile is merged into one record.
    """
    doc_index = codes.select(DOC_KEY).append_column(
        "row", pa.array(np.arange(len(codes)))
    )
    places = places.join(doc_index, DOC_KEY, join_type="inner", use_threads=False)
    row, word, tile = (places[name].to_numpy() for name in ("row", "word", "tile"))
    order = np.lexsort([tile, row << 32 | word])
    is_group_start = _group_start_indices(
        row[order], word[order], tile[order]
    ) == np.arange(len(order))
    distinct = order[is_group_start]
    records = np.zeros(is_group_start.sum(), _OCCURRENCE_DTYPE)
    for name in ("word", "seed", "tile"):
        records[name] = places[name].to_numpy()[distinct]
    record_idx = is_group_start.cumsum() - 1
    is_query = places["asks"].to_numpy()[order]
    records["asks"][record_idx[is_query]] = records["offers"][record_idx[~is_query]] = (
        True
    )

    sizes = np.bincount(row[distinct]).astype(np.int32)
    docs = codes.select([*DOC_KEY, "codes"]).take(np.flatnonzero(sizes))
    sizes = sizes[sizes > 0]
    word_counts = pc.binary_length(docs["codes"]).to_numpy().astype(np.int32) // 2
    new_columns = [
        to_binary_array(records, np.append(0, sizes.cumsum())),
        sizes,
        word_counts,
    ]
    return pa.table(
        [*docs.columns, *new_columns], [*docs.column_names, "places", "size", "words"]
    )


def _attach_context(
    layout: np.dtype,
    buckets: int,
    part: int,
    parts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences of one ``part`` by bucket, with zero-padded context word codes."""
    (width,) = layout["context"].shape
    for batch in filter(len, batches):
        texts = listed(batch["codes"])
        codes = np.frombuffer(bytes(width).join([b"", *texts, b""]), np.uint16)
        doc_offsets = np.cumsum([0, *(len(text) + width for text in texts)]) // 2
        occurrences = np.frombuffer(
            b"".join(listed(batch["places"])), _OCCURRENCE_DTYPE
        )
        doc_rows = np.repeat(np.arange(len(batch)), batch["size"].to_numpy())
        selected = np.flatnonzero(occurrences["tile"] // buckets % parts == part)
        selected = selected[
            np.argsort(occurrences["tile"][selected] % buckets, kind="stable")
        ]
        for chunk in _iter_slices(selected, _PAIRS_PER_BATCH):
            records = np.zeros(len(chunk), layout)
            for name in DOC_KEY:
                records[name] = batch[name].to_numpy()[doc_rows[chunk]]
            for name in _OCCURRENCE_FIELDS:
                records[name] = occurrences[name][chunk]
            window_starts = doc_offsets[doc_rows[chunk]] + occurrences["word"][chunk]
            records["context"] = sliding_window_view(codes, width)[window_starts]
            yield pack_records(records, "bucket", records["tile"] % buckets)


def _iter_slices(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _group_start_indices(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the start index of its run of rows that are equal in all ``columns``."""
    is_group_start = np.any(
        [np.diff(column, prepend=column[:1]) != 0 for column in columns], axis=0
    )
    return np.maximum.accumulate(np.arange(len(is_group_start)) * is_group_start)


def _find_earliest_sources(
    places: np.ndarray, passage_words: int, similarity: float, limit: int
) -> pa.Table:
    """Return the earliest ``limit`` candidate sources for each document in each tile."""
    places = places.take(
        np.lexsort([places[name] for name in ("version", "doc", "tile")])
    )
    doc_group = _group_start_indices(places["tile"], places["doc"], places["version"])
    match_counts = np.zeros(len(places), int)
    matches = [np.zeros((2, 0), int)]
    min_hits = int((2 * similarity - 1) * passage_words) - 1
    overlaps = _find_bigram_overlaps(
        places, min_hits, lambda askers: match_counts[doc_group[askers]] < limit
    )
    filter_by_runs = partial(
        _filter_by_word_runs, places["context"], passage_words, similarity
    )
    for pairs in _batch_pairs(map(filter_by_runs, _batch_pairs(overlaps))):
        pairs = pairs[
            :, np.argsort(doc_group[pairs[0]] * len(places) + pairs[1], kind="stable")
        ]
        pairs_per_group = limit
        # For near-duplicates the first few pairs reach the limit, so the rest are never checked.
        while pairs.size:
            is_selected = (
                np.arange(pairs.shape[1]) - _group_start_indices(doc_group[pairs[0]])
                < pairs_per_group
            )
            is_selected |= pairs.shape[1] <= _PAIRS_PER_BATCH
            selected = pairs[:, is_selected]
            selected = selected[
                :2, _may_align(places["context"], *selected, passage_words, similarity)
            ]
            groups = doc_group[selected[0]]
            rank = (
                match_counts[groups]
                + np.arange(len(groups))
                - _group_start_indices(groups)
            )
            matches.append(selected[:, rank < limit])
            np.add.at(match_counts, groups, 1)
            pairs = pairs[:, ~is_selected & (match_counts[doc_group[pairs[0]]] < limit)]
            pairs_per_group = 16 * pairs_per_group
    query_idx, source_idx = np.concatenate(matches, axis=1)
    columns = {name: places[name][query_idx] for name in (*DOC_KEY, "seed")}
    return pa.table(
        columns | {f"source_{name}": places[name][source_idx] for name in DOC_KEY}
    )


def _batch_pairs(pairs: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    non_empty = (chunk for chunk in pairs if chunk.size)
    batches = batch_by_size(non_empty, lambda chunk: chunk.shape[1], _PAIRS_PER_ROUND)
    return (np.concatenate(batch, axis=1) for batch in batches)


def _find_bigram_overlaps(
    places: np.ndarray, min_hits: int, is_waiting: Callable
) -> Iterator[np.ndarray]:
    """Yield (query, source, count) arrays for pairs that share at least ``min_hits`` bigrams.

    Queries are paired only with earlier sources in the same tile. ``places`` must be sorted by
    tile and document, and each tile's sources follow that order across the yielded arrays.
    """
    tile_start = _group_start_indices(places["tile"])
    doc_start = _group_start_indices(places["tile"], places["doc"])
    is_small = (
        np.bincount(tile_start, places["offers"])[tile_start] <= _SMALL_SOURCE_THRESHOLD
    )
    for is_selected, width, match_codes in (
        (is_small, 64, _match_codes_small),
        (~is_small, _SOURCES_PER_BATCH, partial(_match_codes_large, is_waiting)),
    ):
        queries, sources = (
            np.flatnonzero(places[name] & is_selected) for name in ("asks", "offers")
        )
        low, high = sources.searchsorted(tile_start[queries]), sources.searchsorted(
            doc_start[queries]
        )
        queries, low, high = (column[low < high] for column in (queries, low, high))
        if not len(queries):
            continue
        for chunk, block_starts, bitmaps in match_codes(
            places["context"], queries, sources, low, high
        ):
            bounds = np.array([low[chunk], high[chunk]])[..., None] - np.arange(
                0, width, 64
            )
            suffix_masks = ~np.uint64(0) << np.maximum(
                bounds - block_starts[:, None], 0
            ).view(np.uint64)
            range_mask = suffix_masks[0] & ~suffix_masks[1]
            positions, counts = _find_frequent_bits(
                bitmaps, min_hits, range_mask.ravel()
            )
            if not len(positions):
                continue
            query_idx = positions // width
            source_idx = (
                positions + (block_starts - width * np.arange(len(chunk)))[query_idx]
            )
            yield np.array([queries[chunk][query_idx], sources[source_idx], counts])


def _match_codes_small(
    contexts: np.ndarray,
    askers: np.ndarray,
    sources: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> Iterator[tuple]:
    """Look up the queries' bigram codes in blocks of 64 sources.

    Yields batches of query indices, the start of each query's source block, and bitmaps of the
    sources in that block that contain each of the query's codes.
    """

    def iter_lookups() -> Iterator[tuple]:
        used = np.flatnonzero(np.bincount(np.concatenate([askers, sources])))
        codes = _encode_contexts(contexts, used)
        query_rows = used.searchsorted(askers)
        source_codes = _mask_consecutive_duplicates(codes[used.searchsorted(sources)])
        index = _SourceBitmapIndex(64, codes.shape[1])
        for block_start, pending in _iter_source_blocks(low, high, 64):
            index.fill(source_codes[block_start : block_start + 64])
            for chunk in _iter_slices(pending, _COUNTS_PER_BATCH // 64):
                yield chunk, np.full(len(chunk), block_start), index.of(
                    codes[query_rows[chunk]]
                )

    for batch in batch_by_size(
        iter_lookups(), lambda lookup: 64 * len(lookup[0]), _COUNTS_PER_BATCH
    ):
        chunks, block_starts, bitmaps = zip(*batch)
        yield np.concatenate(chunks), np.concatenate(block_starts), np.concatenate(
            bitmaps, axis=1
        )


def _match_codes_large(
    is_waiting: Callable,
    contexts: np.ndarray,
    askers: np.ndarray,
    sources: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> Iterator[tuple]:
    """Like ``_match_codes_small``, but use larger blocks and skip finished queries and padding."""
    codes = _encode_contexts(contexts, askers)
    index = _SourceBitmapIndex(_SOURCES_PER_BATCH, contexts.shape[1])
    codes.sort()
    padding = np.minimum((codes == 0).sum(axis=1), codes.shape[1] - 1)
    # Batch queries with similar amounts of padding, keeping those with the same sources together.
    sort_key = padding[_group_start_indices(high)]
    for block_start, pending in _iter_source_blocks(low, high, _SOURCES_PER_BATCH):
        pending = pending[is_waiting(askers[pending])]
        if len(pending):
            index.fill(
                _mask_consecutive_duplicates(
                    _encode_contexts(
                        contexts,
                        sources[block_start : block_start + _SOURCES_PER_BATCH],
                    )
                )
            )
        pending = pending[sort_key[pending].argsort(kind="stable")]
        for chunk in _iter_slices(pending, _COUNTS_PER_BATCH // _SOURCES_PER_BATCH):
            yield chunk, np.full(len(chunk), block_start), index.of(
                codes[chunk, padding[chunk].min() :]
            )


def _iter_source_blocks(
    low: np.ndarray, high: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start of each block of ``width`` sources and the queries whose range overlaps it."""
    block_starts = np.arange(0, high.max(initial=0), width)
    starts = high.searchsorted(block_starts, "right")
    ends = low.searchsorted(block_starts + width)
    return (
        (block_start, np.arange(a, b))
        for block_start, a, b in zip(block_starts, starts, ends)
        if a < b
    )


class _SourceBitmapIndex:
    """Bitmap index from each code to the sources that contain it, for ``width`` sources."""

    def __init__(self, width: int, codes_per_source: int):
        self._rows = np.zeros((2 * _CODES_PER_SIDE, width // 64), np.uint64)
        source_idx = np.arange(width).repeat(codes_per_source)
        self._cell = source_idx >> 6
        self._bit = np.uint64(1) << (source_idx & 63).view(np.uint64)

    def fill(self, codes: np.ndarray) -> None:
        """Rebuild the index for new sources. Each source's nonzero codes must be unique."""
        cells = codes.astype(np.intp).ravel()
        if self._rows.shape[1] > 1:
            cells = cells * self._rows.shape[1] + self._cell[: len(cells)]
        self._rows.view(np.uint8).fill(0)
        np.add.at(self._rows.ravel(), cells, self._bit[: len(cells)])
        self._rows[0] = 0

    def of(self, codes: np.ndarray) -> np.ndarray:
        return self._rows.take(codes.T, axis=0)


def _encode_contexts(contexts: np.ndarray, places: np.ndarray) -> np.ndarray:
    encoded_chunks = (
        _bigram_codes(contexts[chunk])
        for chunk in _iter_slices(places, _OCCURRENCES_PER_BATCH)
    )
    return np.concatenate([contexts[:0], *encoded_chunks])


def _mask_consecutive_duplicates(codes: np.ndarray) -> np.ndarray:
    """Zero out, in place, each code that equals the previous one in its row."""
    codes[:, 1:] *= codes[:, 1:] != codes[:, :-1]
    return codes


def _bigram_codes(contexts: np.ndarray) -> np.ndarray:
    """Hash each word bigram to a code, using a separate code range for each side of the seed."""
    words = contexts.ravel()
    hashes = words * np.uint32(0x9E3779B1)
    codes = np.empty_like(words)
    np.add(
        hashes[:-1].astype(np.uint16),
        (hashes[1:] >> 16).astype(np.uint16),
        out=codes[:-1],
    )
    codes >>= 1
    codes += codes == 0
    codes[:-1] *= np.minimum(words[:-1], words[1:]) > 0
    codes = codes.reshape(contexts.shape)
    codes[:, -1] = 0
    # Recode all but the first few repeats of a bigram, so a single instance cannot match them all.
    sides = codes.reshape(2 * len(codes), -1)
    sides.sort()
    later = sides[:, _FREE_REPEATS:]
    earlier = sides[:, :-_FREE_REPEATS]
    rows = np.flatnonzero(((later == earlier) & (later > 0)).any(axis=1))
    repetitive_sides = sides[rows]
    positions = np.arange(sides.shape[1]).astype(np.uint16)
    is_run_start = np.diff(repetitive_sides, prepend=np.uint16(0)) != 0
    repeat_idx = positions - np.maximum.accumulate(positions * is_run_start, axis=1)
    recoded = (
        repetitive_sides + repeat_idx * (repeat_idx >= _FREE_REPEATS)
    ) & _CODES_PER_SIDE - 1
    sides[rows] = np.sort(np.maximum(recoded, 1) * (repetitive_sides > 0))
    sides[1::2] += (sides[1::2] > 0) * np.uint16(_CODES_PER_SIDE)
    return codes


def _find_frequent_bits(
    rows: np.ndarray, min_count: int, mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and counts of the bits that are set in at least ``min_count`` rows.

    If ``mask`` is given, only the bits that it selects are considered.
    """
    bit_slices = list(_bit_sliced_sum(rows.reshape(len(rows), -1).view(np.uint64)))
    frequent = ~np.zeros_like(bit_slices[0])
    for shift, bit_slice in enumerate(bit_slices):
        frequent = (
            frequent & bit_slice
            if max(min_count, 0) >> shift & 1
            else frequent | bit_slice
        )
    frequent = (frequent if mask is None else frequent & mask) * (
        min_count <= len(rows)
    )
    nonzero_cells = np.flatnonzero(frequent)
    bit_slices = np.array(
        [bit_slice[nonzero_cells] for bit_slice in (frequent, *bit_slices)]
    )
    bits = np.unpackbits(bit_slices.view(np.uint8), 1, bitorder="little")
    counts = np.zeros(bits.shape[1], np.min_scalar_type(len(rows)))
    for bit_slice in bits[:0:-1]:
        counts += counts + bit_slice
    positions = np.flatnonzero(bits[0].view(bool))
    return nonzero_cells[positions >> 6] << 6 | positions & 63, counts[positions]


def _bit_sliced_sum(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the per-bit sums over ``rows`` as bit slices, lowest first. Overwrites ``rows``."""
    while len(rows):
        carries = np.empty_like(rows[: len(rows) // 2])
        num_carries = 0
        while third := len(rows) // 3:
            a = rows[-third:]
            b = rows[-2 * third : -third]
            acc = rows[:third]
            carry = np.bitwise_and(a, b, out=carries[num_carries : num_carries + third])
            a ^= b
            carry |= np.bitwise_and(a, acc, out=b)
            acc ^= a
            rows = rows[: -2 * third]
            num_carries = num_carries + third
        if len(rows) == 2:
            carries[-1] = rows[0] & rows[1]
            rows[0] ^= rows[1]
        yield rows[0]
        rows = carries


def _edit_budget(hits: np.ndarray, similarity: float, radius: int) -> np.ndarray:
    """Return an upper bound on the edits in a passage that retains only ``hits`` bigrams."""
    edits_per_hit = (1 - similarity) / max(2 * similarity - 1, 1e-9)
    edits = (np.arange(1, 2 * radius + 2) * edits_per_hit + 1e-6).astype(int)
    return np.minimum((edits + 3) // 4 * 4, radius).astype(
        np.min_scalar_type(2 * radius + 2)
    )[hits]


def _filter_by_word_runs(
    contexts: np.ndarray, passage_words: int, similarity: float, pairs: np.ndarray
) -> np.ndarray:
    """Drop pairs that exhaust their edit budget too early on runs of a word the other text lacks.

    Texts with repeated words share many bigrams, but each word in such a run costs one edit.
    """
    radius = contexts.shape[1] // 2
    sides, rows = _split_contexts(contexts, pairs[:2], 0)
    if len(sides) > 2 * pairs.shape[1]:
        return pairs
    words = sides[:, :radius].ravel()
    is_run_start = np.diff(words, prepend=words[:1]) != 0
    is_run_start[::radius] = True
    run_starts = np.flatnonzero(is_run_start)
    words = words[run_starts]
    side_offsets = run_starts.searchsorted(np.arange(len(sides) + 1) * radius)
    bits = (words > 0).astype(np.uint64) << (words & 63)
    word_masks = np.bitwise_or.reduceat(bits, side_offsets[:-1])
    run_idx = np.arange(_LEADING_RUNS)[:, None]
    # ``_match_upper_bounds`` looks ahead by one extra word for every two edits in the budget.
    max_edits = _edit_budget(pairs[2], similarity, radius)
    max_edits += max_edits // 2
    run_lengths = np.diff(run_starts, append=len(is_run_start)).astype(max_edits.dtype)
    bits, run_lengths = (
        column.take(side_offsets[:-1] + run_idx, mode="clip")
        for column in (bits, run_lengths)
    )
    run_lengths *= run_idx < np.diff(side_offsets)

    bounds = np.full((2, pairs.shape[1]), radius, max_edits.dtype)
    for member in (1, 0):
        side_rows = rows[:, member].copy()
        other_mask = word_masks.take(rows[:, 1 - member])
        matches = np.zeros_like(bounds)
        edits = np.zeros_like(bounds)
        for bit, run_length in zip(bits, run_lengths):
            run_length = run_length.take(side_rows)
            unmatched = run_length * (bit.take(side_rows) & other_mask == 0)
            matches += (run_length - unmatched) * (edits <= max_edits)
            edits += unmatched
        bounds = np.where(edits <= max_edits, bounds, np.minimum(bounds, matches))
        viable_idx = np.flatnonzero(
            bounds[0] + bounds[1] >= math.ceil(similarity * passage_words)
        )
        pairs, rows, bounds, max_edits = (
            array.take(viable_idx, -1) for array in (pairs, rows, bounds, max_edits)
        )
    return pairs


def _may_align(
    contexts: np.ndarray,
    askers: np.ndarray,
    sources: np.ndarray,
    hits: np.ndarray,
    passage_words: int,
    similarity: float,
) -> np.ndarray:
    """Return whether a passage can span the midpoint of two contexts that share ``hits`` bigrams."""
    radius = contexts.shape[1] // 2
    allowance = np.arange(2 * radius + 1) * (1 - similarity) + 1e-9
    # Minimum number of matching words needed to offset 0, 1, 2, ... edits.
    min_matches = np.searchsorted(allowance, np.arange(2 * radius + 1) * similarity)
    min_matches = np.maximum(min_matches, math.ceil(similarity * passage_words))
    min_matches = min_matches.astype(np.min_scalar_type(2 * radius + 1))[:, None]
    # Pad queries and sources with different values so that their padding never matches.
    (query_sides, askers), (source_sides, sources) = _split_contexts(
        contexts, askers, 0
    ), _split_contexts(contexts, sources, 1)
    prefix_lengths = [
        (
            query_sides[query_rows, : radius + 1]
            != source_sides[source_rows, : radius + 1]
        ).argmax(axis=1)
        for query_rows, source_rows in zip(
            *(
                _iter_slices(rows.ravel(), _OCCURRENCES_PER_BATCH)
                for rows in (askers, sources)
            )
        )
    ]
    prefix_lengths = np.concatenate(prefix_lengths).reshape(2, -1)
    is_candidate = prefix_lengths.sum(axis=0) >= min_matches[0]
    edit_budgets = _edit_budget(hits, similarity, radius)
    # Process pairs with similar edit budgets together.
    budget_groups = np.frexp(np.maximum(edit_budgets, 1) - 1.0)[1]
    for group in np.unique(budget_groups[~is_candidate]).tolist():
        pair_idx = np.flatnonzero((budget_groups == group) & ~is_candidate)
        pair_idx = pair_idx[edit_budgets[pair_idx].argsort(kind="stable")]
        side_args = (
            rows[:, pair_idx].T.ravel() for rows in (askers, sources, prefix_lengths)
        )
        bounds, reaches_end = _match_upper_bounds(
            query_sides, source_sides, *side_args, edit_budgets[pair_idx].repeat(2)
        )
        left = bounds[:, ::2].copy()
        right = bounds[:, 1::2].copy()
        is_feasible = reaches_end[::2] | reaches_end[1::2]
        for edits, left_matches in enumerate(left):
            is_feasible |= (
                left_matches + right >= min_matches[edits : edits + len(right)]
            ).any(axis=0)
        is_candidate[pair_idx] = is_feasible
    return is_candidate


def _split_contexts(
    contexts: np.ndarray, places: np.ndarray, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split contexts into padded halves that read outwards from the midpoint.

    Returns the halves and the two row indices of each occurrence.
    """
    used = np.zeros(len(contexts), bool)
    radius = contexts.shape[1] // 2
    used[places] = True
    selected = contexts[used]
    rows = used.cumsum()[places] - 1
    selected += (selected == 0) * np.uint16(pad_value)
    sides = np.full((2, len(selected), 2 * radius), pad_value, selected.dtype)
    sides[0, :, :radius], sides[1, :, :radius] = (
        selected[:, radius - 1 :: -1],
        selected[:, radius:],
    )
    return sides.reshape(-1, 2 * radius), np.stack([rows, rows + len(selected)])


def _match_upper_bounds(
    own: np.ndarray,
    other: np.ndarray,
    askers: np.ndarray,
    sources: np.ndarray,
    start: np.ndarray,
    edit_budgets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return upper bounds on the matching words of two aligned rows, for 0 to ``edit_budgets`` edits.

    Also returns whether the alignment can reach the end of the rows. The common prefix, of length
    ``start``, needs no dynamic programming. Only pairs that are still within budget after the
    initial lookahead are extended further.
    """
    radius = own.shape[1] // 2
    reaches_end = np.zeros(len(start), bool)
    bounds = np.zeros((int(edit_budgets.max()) + 1, len(start)), edit_budgets.dtype)
    pending = np.arange(len(start))
    lookahead_factor = 1
    while len(pending):
        unfinished = []
        for chunk in _iter_slices(pending, _PAIRS_PER_BATCH):
            chunk_budgets = edit_budgets[chunk]
            max_edits = int(chunk_budgets.max())
            lookahead = min(lookahead_factor * (max_edits + _INITIAL_LOOKAHEAD), radius)
            span = min(lookahead + max_edits // 2, radius)
            suffixes = (
                sliding_window_view(sides, span, axis=1)[
                    rows[chunk], start[chunk]
                ].T.copy()
                for sides, rows in ((own, askers), (other, sources))
            )
            min_edits, max_lcs = _compute_antidiagonals(
                *suffixes, chunk_budgets, lookahead, radius
            )
            max_lcs *= min_edits <= chunk_budgets
            reachable_masks = (
                (min_edits <= edits).view(np.uint8) for edits in range(max_edits + 1)
            )
            bounds[: max_edits + 1, chunk] = [
                (max_lcs * mask).max(axis=0) for mask in reachable_masks
            ]
            end = 2 * (radius - start[chunk])
            pair_idx = np.arange(len(chunk))
            reaches_end[chunk] = (end < len(min_edits)) & (
                min_edits[end % len(min_edits), pair_idx] <= chunk_budgets
            )
            unfinished.append(
                chunk[
                    (min_edits[-2:].min(axis=0) <= chunk_budgets) & (lookahead < radius)
                ]
            )
        pending = np.concatenate(unfinished)
        lookahead_factor = 3 * lookahead_factor
    return bounds + start.astype(bounds.dtype), reaches_end


def _compute_antidiagonals(
    own: np.ndarray,
    other: np.ndarray,
    edit_budgets: np.ndarray,
    lookahead: int,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum edit distance and longest common subsequence (LCS) length per antidiagonal.

    Both dynamic programming tables are filled for all pairs (columns) at once, up to word
    ``lookahead`` of ``radius`` or until every pair exceeds its entry in ``edit_budgets``.
    """
    max_edits = int(edit_budgets.max())
    num_pairs = own.shape[1]
    dtype = edit_budgets.dtype
    main_diagonal = max_edits + 1
    # Adjacent diagonals are filled on alternating steps, so store even and odd ones separately.
    offsets = np.abs(np.arange(-main_diagonal, main_diagonal + 1)).astype(dtype)
    edits = [offsets[parity::2, None].repeat(num_pairs, axis=1) for parity in (0, 1)]
    lcs = list(map(np.zeros_like, edits))
    in_band = [(cells <= edit_budgets).view(np.uint8) for cells in edits]
    min_edits, max_lcs = np.zeros(
        (2, 2 * lookahead + 1 if max_edits else 2, num_pairs), dtype
    )
    own_reversed = own[::-1].copy()
    for step in range(2, len(min_edits)):
        width = min(max_edits, step - 2, 2 * radius - step)
        width -= (width - step) % 2
        start = (step - width) // 2 - 1
        stop = (step + width) // 2
        is_match = (
            own_reversed[len(own) - stop : len(own) - start] == other[start:stop]
        ).view(np.uint8)
        low, parity = divmod(main_diagonal - width, 2)
        current = slice(low, low + width + 1)
        adjacent = slice(low + parity - 1, low + parity + width + 1)
        cells, gaps = edits[parity][current], edits[1 - parity][adjacent]
        cells += 1
        cells -= is_match
        np.minimum(cells, np.minimum(gaps[:-1], gaps[1:]) + 1, out=cells)
        np.minimum.reduce(cells, out=min_edits[step])
        cells, gaps = lcs[parity][current], lcs[1 - parity][adjacent]
        cells += is_match
        np.maximum(cells, np.maximum(gaps[:-1], gaps[1:]), out=cells)
        cells *= in_band[parity][current]
        np.maximum.reduce(cells, out=max_lcs[step])
        if step % 8 == 0 and (min_edits[step - 1 : step + 1] > edit_budgets).all():
            return min_edits[: step + 1], max_lcs[: step + 1]
    return min_edits, max_lcs
