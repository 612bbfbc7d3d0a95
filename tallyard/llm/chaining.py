"""Seed-chain-extend text alignment: chain exact matches, align the gaps and extend the ends.

Chaining follows Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison"
(2005); alignment follows Ukkonen, "Algorithms for approximate string matching" (1985).
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# X-drop threshold: stop extending once the score falls this far below the best score.
_EXTENSION_DROPOFF = 4
# Split a chain at any gap that needs more edits than this and in which most words differ.
_REWORDING = 8
# Most extensions stop within this many words, and periodic text hits the same cached windows.
_NEARBY_WINDOW = 16
# Minimum match count for the vectorised code paths. Periodic text has a match at every shift.
_CROWD = 32
_MATCHES_PER_BATCH = 4096
_UNREACHED = -2
_WHITE_SPACE = b" \t\n\v\f\r"


class Match(NamedTuple):
    """An exact word match, with its first word index and byte range in the text and the source.

    The two sides are known to have no word in common within ``clear_before`` words before the
    match, or within ``clear_after`` words after it.
    """

    word: int
    source_word: int
    words: int
    start: int
    end: int
    source_start: int
    source_end: int
    clear_before: int = 0
    clear_after: int = 0


class Matches(Sequence):
    """Sorted matches in columnar form, with one row of ``columns`` per field.

    ``Match`` tuples are built lazily because few are ever accessed. ``barren`` flags matches that
    are known not to extend into a passage on their own.
    """

    def __init__(self, columns: np.ndarray, unextendable: np.ndarray | None = None):
        self.columns, self._rows = columns, columns.T
        self.barren = (
            [False] * len(self) if unextendable is None else unextendable.tolist()
        )

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, number: int) -> Match:
        return tuple.__new__(Match, self._rows[number].tolist())


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    words: int
    edits: int


class Extension(NamedTuple):
    """Words consumed from the text and source margins, plus the aligned length and edit count."""

    taken: int
    source_taken: int
    words: int
    edits: int


_NO_EXTENSION = Extension(0, 0, 0, 0)


class TokenisedText:
    """A text with its token ids (``words``) and their byte offsets (``starts`` and ``ends``)."""

    def __init__(
        self, text: bytes, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ):
        self.text = text
        self.words, self.starts, self.ends = map(memoryview, (words, starts, ends))
        self._backwards = memoryview(words[::-1].copy())

    def margins(
        self, start: int, end: int, max_words: int
    ) -> tuple[memoryview, memoryview]:
        """Return the words before and after a word range, nearest first."""
        reverse_start = len(self.words) - start
        return (
            self._backwards[reverse_start : reverse_start + max_words],
            self.words[end : end + max_words],
        )


class MaxFenwickTree:
    """A 1-indexed Fenwick tree for prefix-maximum queries over (score, match index) entries."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        nodes, size = self._nodes, len(self._nodes)
        # Stopping early is safe: each parent covers its child's range, so it is at least as large.
        while index < size and nodes[index] < entry:
            nodes[index] = entry
            index += index & -index

    def best(self, index: int) -> tuple[float, int]:
        nodes = self._nodes
        prefix_max = nodes[index]
        while index := index & index - 1:
            if nodes[index] > prefix_max:
                prefix_max = nodes[index]
        return prefix_max


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    codes = np.frombuffer(b" %b " % text, np.uint8)
    in_word = (codes != 32) & (codes - 9 > 4)
    bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
    return bounds[::2], bounds[1::2]


def tokenise_pair(text: bytes, source: bytes) -> tuple[TokenisedText, TokenisedText]:
    """Tokenise two texts with a shared vocabulary that gives each distinct word a unique id."""
    text_bounds = word_bounds(text)
    source_bounds = word_bounds(source)
    offsets = np.concatenate(
        [[0], text_bounds[1] - text_bounds[0], source_bounds[1] - source_bounds[0]]
    ).cumsum()
    word_bytes = (text + source).translate(None, _WHITE_SPACE)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    word_ids = _factorize(
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    )
    size = len(text_bounds[0])
    return TokenisedText(text, word_ids[:size], *text_bounds), TokenisedText(
        source, word_ids[size:], *source_bounds
    )


def find_maximal_matches(
    text: TokenisedText, source: TokenisedText, k: int, similarity: float, least: int
) -> Sequence[Match]:
    """Find all maximal exact matches of at least ``k`` words that could be part of a passage."""
    # Concatenate both texts with distinct sentinels so that no match runs past either end.
    tokens = np.concatenate([[-1], text.words, [-2], source.words, [-3]]) + 3
    size = len(text.words)
    source_offset = len(text.words) + 2
    doc_freq = np.zeros(len(tokens), np.uint8)
    doc_freq[tokens[:source_offset]] = 1
    doc_freq[tokens[source_offset:]] += 1
    is_shared = (doc_freq == 2).take(tokens)
    limits = _passage_limits(is_shared[: size + 1], similarity, least)
    source_limits = _passage_limits(is_shared[size + 1 : -1], similarity, least)
    if not (limits[-1] and source_limits[-1]):
        return []

    positions, kmers = _encode_kmers(tokens, is_shared, k)
    split = positions.searchsorted(source_offset)
    source_positions = positions[split:]
    source_kmers = kmers[split:]
    counts, match_positions = np.bincount(source_kmers, minlength=len(kmers)), np.zeros(
        len(kmers), int
    )
    match_positions[source_kmers] = source_positions
    shared_indices = counts[kmers[:split]].nonzero()
    text_positions, kmers = positions[shared_indices], kmers[shared_indices]
    is_repeated, match_positions = counts[kmers] > 1, match_positions[kmers]

    def find_boundaries(offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the diagonals and positions of matching k-mers whose words at ``offset`` differ."""
        adjacent = tokens[text_positions + offset]
        is_unique_boundary = (
            adjacent != tokens[match_positions + offset]
        ) & ~is_repeated
        text_hits = text_positions[is_unique_boundary]
        source_hits = match_positions[is_unique_boundary]
        if is_repeated.any():
            source_adjacent = tokens[source_positions + offset]
            pairs = _find_diverging_pairs(
                kmers[is_repeated], adjacent[is_repeated], source_kmers, source_adjacent
            )
            text_hits = np.concatenate(
                [text_hits, text_positions[is_repeated][pairs[0]]]
            )
            source_hits = np.concatenate([source_hits, source_positions[pairs[1]]])
        return np.divmod(
            np.sort((source_hits - text_hits) * len(tokens) + text_hits), len(tokens)
        )

    (diagonal, first), (_, last) = find_boundaries(-1), find_boundaries(k)
    word = first - 1
    source_word = first + diagonal - source_offset
    words = last + k - first
    columns = [word, source_word, words]
    for side, pos in ((text, word), (source, source_word)):
        columns += [
            np.asarray(side.starts)[pos],
            np.asarray(side.ends)[pos + words - 1],
        ]
    within_limits = (word + words <= limits[word]) & (
        source_word + words <= source_limits[source_word]
    )
    order = word.argsort(kind="stable")
    columns = np.array(columns).take(order[within_limits[order]], axis=1)
    if columns.shape[1] < _CROWD:
        return Matches(np.concatenate([columns, 0 * columns[:2]]))
    mismatches = _mismatch_margins(text, source, doc_freq[3:] == 2, *columns[:3])
    _, max_edits, cutoff = _extension_limits(similarity, least)
    unextendable = (columns[2] < least) & (
        mismatches.min(axis=0) >= max(max_edits + 1, cutoff)
    )
    return Matches(np.concatenate([columns, mismatches]), unextendable)


def chain_matches(
    matches: Sequence[Match], gap_cost: float, max_gap: int
) -> Iterator[list[Match]]:
    """Yield disjoint chains of collinear matches, highest score first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text.
    The cost separates into one term per gap endpoint, so the best predecessor is a prefix maximum.
    Chains are split at gaps of more than ``max_gap`` words. Chains that consist of a single match
    flagged as ``barren`` are skipped.
    """
    if len(matches) < 2:
        yield from ([matches[0]] for _ in range(len(matches)))
        return
    if not isinstance(matches, Matches):
        matches = Matches(np.array(sorted(matches)).T)
    runs = matches.columns[:3]
    unextendable = matches.barren
    scores, predecessors = _link_overlapping_matches(
        runs, gap_cost, max_gap
    ) or _link_matches(runs, gap_cost, max_gap)
    unused = [True] * len(matches) + [False]
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        if unextendable[index] and not unused[predecessors[index]]:
            unused[index] = False
        elif unused[index]:
            chain = []
            while unused[index]:
                unused[index] = False
                chain.append(matches[index])
                index = predecessors[index]
            yield chain[::-1]


def align(
    text: TokenisedText,
    source: TokenisedText,
    chain: list[Match],
    similarity: float,
    least: int,
) -> Iterator[Passage]:
    """Yield a chain's passages that reach ``least`` matching words and the ``similarity`` ratio.

    The chain's byte ranges refer to the two given texts. Gaps are aligned word by word, a chain
    below the thresholds is split at its worst gap, and each segment is then extended at both ends.
    """
    if len(chain) == 1:
        if passage := _extend_alignment(
            *chain, *chain, chain[0].words, 0, text, source, similarity, least
        ):
            yield passage
        return
    gap_words = (
        (
            text.text[a.end : b.start].split(),
            source.text[a.source_end : b.source_start].split(),
        )
        for a, b in pairwise(chain)
    )
    gaps = [(edit_distance(*sides), max(map(len, sides))) for sides in gap_words]
    split_points = [
        n + 1
        for n, (edits, words) in enumerate(gaps)
        if edits > max(_REWORDING, words / 2)
    ]
    segments = list(pairwise([0, *split_points, len(chain)]))
    while segments:
        low, high = segments.pop()
        inner_gaps = gaps[low : high - 1]
        edits = sum(edits for edits, _ in inner_gaps)
        words = sum(words for _, words in inner_gaps) + sum(
            match.words for match in chain[low:high]
        )
        core = chain[low], chain[high - 1], words, edits
        is_similar = words - edits >= similarity * words
        if is_similar and (
            passage := _extend_alignment(*core, text, source, similarity, least)
        ):
            yield passage
        elif inner_gaps:
            split = low + inner_gaps.index(max(inner_gaps)) + 1
            segments += [(low, split), (split, high)]


def edit_distance(left: list, right: list) -> int:
    if set(left).isdisjoint(right):
        return max(len(left), len(right))
    fronts = enumerate(_wavefronts(left, right))
    return next(
        edits
        for edits, front in fronts
        if front.get(len(right) - len(left)) == len(left)
    )


def _link_matches(runs: np.ndarray, gap_cost: float, max_gap: int) -> tuple[list, list]:
    """Return the best chain score ending at each sorted match, and each match's predecessor."""
    ends, source_ends = (runs[:2] + runs[2]).tolist()
    positions = sorted(set(source_ends))
    by_end = iter(sorted(range(len(ends)), key=ends.__getitem__))
    tree = MaxFenwickTree(len(positions))
    scores = []
    predecessors = []
    pending = next(by_end, None)
    for word, source_word, words in zip(*runs.tolist()):
        while ends[pending] <= word:
            priority = scores[pending] + gap_cost * (
                ends[pending] + source_ends[pending]
            )
            tree.offer(
                bisect_right(positions, source_ends[pending]), (priority, pending)
            )
            pending = next(by_end)
        priority, best_prev = tree.best(bisect_right(positions, source_word))
        gain = priority - gap_cost * (word + source_word)
        if gain > 0:
            within_max_gap = (
                max(word - ends[best_prev], source_word - source_ends[best_prev])
                <= max_gap
            )
            scores.append(words + gain)
            predecessors.append(best_prev if within_max_gap else -1)
        else:
            scores.append(float(words))
            predecessors.append(-1)
    return scores, predecessors


def _link_overlapping_matches(
    runs: np.ndarray, gap_cost: float, max_gap: int
) -> tuple[list, list] | None:
    """Vectorised ``_link_matches`` for mostly overlapping matches; return None if not applicable.

    Overlapping matches cannot follow one another in a chain, so they are scored as one batch.
    """
    count = runs.shape[1]
    if not _CROWD <= count <= _MATCHES_PER_BATCH:
        return None
    word, source_word, words = runs.astype(np.int32)
    end = word + words
    source_end = source_word + words
    next_batch_start = np.minimum.accumulate(word.searchsorted(end)[::-1])[::-1]
    bounds = [0]
    while bounds[-1] < count:
        bounds.append(int(next_batch_start[bounds[-1]]))
    if len(bounds) * _CROWD > 2 * count:
        return None

    scores = words.astype(float)
    predecessors = np.full(count, -1)
    start_cost = gap_cost * (word + source_word)
    end_bonus = gap_cost * (end + source_end)
    for first, last in pairwise(bounds[1:]):
        batch = slice(first, last)
        candidates = np.flatnonzero(source_end[:first] <= source_word[batch].max())
        if not len(candidates):
            continue
        candidates = candidates[
            (scores[candidates] + end_bonus[candidates]).argsort(kind="stable")[::-1]
        ]
        # Prune a candidate if a better one ends before the batch, and no later in the source.
        prune_bounds = np.where(
            end[candidates] <= word[first],
            source_end[candidates],
            np.iinfo(np.int32).max,
        )
        candidates = candidates[
            source_end[candidates] <= np.minimum.accumulate(prune_bounds)
        ]
        can_precede = (end[candidates] <= word[batch, None]) & (
            source_end[candidates] <= source_word[batch, None]
        )
        best_prev = candidates[can_precede.argmax(axis=1)]
        gain = np.maximum(
            scores[best_prev] + end_bonus[best_prev] - start_cost[batch], 0
        ) * can_precede.any(axis=1)
        scores[batch] += gain
        predecessors[batch] = np.where(gain > 0, best_prev, -1)
    predecessors[
        np.maximum(word - end[predecessors], source_word - source_end[predecessors])
        > max_gap
    ] = -1
    return scores.tolist(), predecessors.tolist()


def _mismatch_margins(
    text: TokenisedText,
    source: TokenisedText,
    is_shared: np.ndarray,
    word: np.ndarray,
    source_word: np.ndarray,
    words: np.ndarray,
) -> np.ndarray:
    """Return how many words before and after each match are known to differ: 0, 8, 16 or 24."""
    bits = is_shared.astype(np.uint64) << (
        is_shared.cumsum(dtype=np.uint64) & np.uint64(63)
    )
    padding = np.zeros(24, np.uint64)
    offsets = np.arange(0, 24, 8)[:, None]
    margin_masks = []
    for side, pos in ((text, word), (source, source_word)):
        window_masks = np.concatenate([padding, bits.take(side.words), padding])
        for width in (1, 2, 4):
            window_masks = window_masks[:-width] | window_masks[width:]
        masks = window_masks.take([pos + 16 - offsets, pos + words + 24 + offsets])
        masks[:, 1] |= masks[:, 0]
        masks[:, 2] |= masks[:, 1]
        margin_masks.append(masks)
    return 8 * (margin_masks[0] & margin_masks[1] == 0).sum(axis=1)


def _factorize(items: pa.Array) -> np.ndarray:
    """Dictionary-encode the items as zero-based integer ids, one per distinct value."""
    return items.dictionary_encode().indices.to_numpy()


def _encode_kmers(
    words: np.ndarray, is_shared: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and dictionary-encoded ids of k-mers that contain only shared words."""
    all_shared = is_shared[k - 1 :].copy()
    for offset in range(k - 1):
        all_shared &= is_shared[offset : offset + len(all_shared)]
    positions = all_shared.nonzero()[0]
    base = int(words.max()) + 1
    kmers, bound = words[positions], base
    for offset in range(1, k):
        if bound * base >= 2**63:
            kmers, bound = _factorize(pa.array(kmers)).astype(int), len(kmers)
        kmers = kmers * base + words[offset:][positions]
        bound = bound * base
    return positions, _factorize(pa.array(kmers)).astype(int)


def _find_diverging_pairs(
    kmers: np.ndarray,
    adjacent: np.ndarray,
    source_kmers: np.ndarray,
    source_adjacent: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find index pairs of equal k-mers whose adjacent words differ, without building other pairs."""
    keys = source_kmers << 32 | source_adjacent
    order = keys.argsort(kind="stable")
    low = kmers << 32
    # A k-mer's matches form two ranges, before and after the entries with the same adjacent word.
    bounds = keys[order].searchsorted(
        [low, low + adjacent + 1, low + adjacent, low + 2**32]
    )
    starts = bounds[:2].ravel()
    sizes = (bounds[2:] - bounds[:2]).ravel()
    range_ids = np.arange(len(sizes)).repeat(sizes)
    offsets = starts - sizes.cumsum() + sizes
    return range_ids % len(kmers), order[offsets[range_ids] + np.arange(len(range_ids))]


def _passage_limits(is_shared: np.ndarray, similarity: float, least: int) -> np.ndarray:
    """Return an upper bound on the end of any passage through each shared word.

    The bound assumes that all shared words match. ``is_shared`` must have a leading False entry
    before the first word.
    """
    shared_counts = is_shared.cumsum()
    surplus = shared_counts - similarity * np.arange(len(shared_counts))
    suffix_max = np.maximum.accumulate(surplus[::-1])
    # The longest passage through a shared word starts with a run of shared words.
    starts = (is_shared[1:] > is_shared[:-1]).nonzero()[0]
    limits = np.zeros(len(is_shared), int)
    ends = len(is_shared) - 1 - suffix_max.searchsorted(surplus[starts] - 1e-6)
    limits[starts] = ends * (shared_counts[ends] - shared_counts[starts] >= least)
    return np.maximum.accumulate(limits)


def _wavefronts(query: Sequence, target: Sequence) -> Iterator[dict[int, int]]:
    """Yield the furthest position reached in ``query`` on each diagonal for 0, 1, 2, ... edits."""
    query_size, target_size = len(query), len(target)
    query = (*query, object())
    target = (*target, object())
    front, min_diagonal, max_diagonal = {0: -1}, 0, 0
    while True:
        get_previous, front = front.get, {}
        left = _UNREACHED
        middle = get_previous(min_diagonal, _UNREACHED)
        for diagonal in range(min_diagonal, max_diagonal + 1):
            right = get_previous(diagonal + 1, _UNREACHED)
            pos = middle + 1 if middle > right else right + 1
            if left > pos:
                pos = left
            if pos > query_size or pos + diagonal > target_size:
                # A step overshoots the sequences by at most one word.
                end, pos = pos - 1, left if left < pos else -1
                if pos <= middle < end:
                    pos = middle + 1
                if pos <= right < end:
                    pos = right + 1
            if pos >= 0:
                while query[pos] == target[pos + diagonal]:
                    pos += 1
                front[diagonal] = pos
            left, middle = middle, right
        if not front:
            return
        yield front
        min_diagonal = next(iter(front)) - 1
        max_diagonal = next(reversed(front)) + 1


@lru_cache
def _extension_limits(similarity: float, least: int) -> tuple[int, int, int]:
    """Return an extension's maximum length in words, maximum edits and mismatch cutoff."""
    max_edits = math.ceil(2 * least * (1 - similarity) / similarity)
    return math.ceil(2 * least / similarity), max_edits, _mismatch_cutoff(similarity)


def _mismatch_cutoff(similarity: float) -> int:
    return int(_EXTENSION_DROPOFF / similarity) + 3


def _extend_alignment(
    first: Match,
    last: Match,
    words: int,
    edits: int,
    text: TokenisedText,
    source: TokenisedText,
    similarity: float,
    least: int,
) -> Passage | None:
    """Extend an alignment into the passage with the highest surplus, or None if none qualifies.

    The surplus is the number of matching words beyond those required by ``similarity``.
    """
    max_words, max_edits, cutoff = _extension_limits(similarity, least)
    words_needed = least - words + edits
    if (
        words_needed <= 0
        and first.clear_before >= cutoff
        and last.clear_after >= cutoff
    ):
        return Passage(
            first.start, last.end, first.source_start, last.source_end, words, edits
        )

    def build_passage(left: Extension, right: Extension) -> Passage:
        return Passage(
            text.starts[first.word - left.taken],
            text.ends[end + right.taken - 1],
            source.starts[first.source_word - left.source_taken],
            source.ends[source_end + right.source_taken - 1],
            words + left.words + right.words,
            edits + left.edits + right.edits,
        )

    end = last.word + last.words
    source_end = last.source_word + last.words
    before, after = text.margins(first.word, end, max_words)
    source_before, source_after = source.margins(
        first.source_word, source_end, max_words
    )
    left = right = _NO_EXTENSION
    if first.clear_before < cutoff:
        left = _find_extension(before, source_before, similarity)
    if last.clear_after < cutoff:
        right = _find_extension(after, source_after, similarity)
    if left.words - left.edits + right.words - right.edits >= words_needed:
        return build_passage(left, right)
    # The core's surplus can offset more heavily edited extensions that reach the minimum length.
    sides, window = [
        (before, source_before),
        (after, source_after),
    ], words_needed + max_edits
    if (
        sum(_count_shared_words(bytes(a[:window]), bytes(b[:window])) for a, b in sides)
        < words_needed
    ):
        return None
    sides = [tuple(map(bytes, side)) for side in sides]
    max_matched = words - edits + sum(_count_shared_words(*side) for side in sides)
    edit_budget = max(
        int(max_matched * (1 - similarity) / similarity + 1e-6) - edits, 0
    )
    lefts, rights = (
        _improving_extensions(*side, min(edit_budget, max_edits)) for side in sides
    )
    best_pair = _best_extension_pair(lefts, rights, words, edits, similarity, least)
    return best_pair and build_passage(*best_pair)


@lru_cache(maxsize=4096)
def _best_extension_pair(
    lefts: tuple, rights: tuple, words: int, edits: int, similarity: float, least: int
) -> tuple[Extension, Extension] | None:
    """Return the left and right extensions that give the valid passage with the highest surplus."""
    best_pair, best_surplus = None, -math.inf
    slack = (
        words
        - edits
        - similarity * words
        + max(_surplus(extension, similarity) for extension in rights)
    )
    for left in lefts:
        if slack + _surplus(left, similarity) < -1e-6:
            continue
        prefix_words = words + left.words
        prefix_edits = edits + left.edits
        for right in rights:
            total = prefix_words + right.words
            matched = total - prefix_edits - right.edits
            if (
                matched >= least
                and (surplus := matched - similarity * total) > best_surplus
            ):
                best_pair, best_surplus = (left, right), surplus
    return best_pair if best_surplus >= 0 else None


def _surplus(alignment: Passage | Extension, similarity: float) -> float:
    return alignment.words - alignment.edits - similarity * alignment.words


@lru_cache(maxsize=4096)
def _count_shared_words(margin: bytes, source_margin: bytes) -> int:
    """Count the words that two margins have in common, ignoring order."""
    counts = _bag_of_words(margin)
    source_counts = _bag_of_words(source_margin)
    return sum(
        [
            min(counts[word], source_counts[word])
            for word in counts.keys() & source_counts.keys()
        ]
    )


@lru_cache(maxsize=1024)
def _bag_of_words(margin: bytes) -> Counter:
    return Counter(_decode_words(margin))


def _decode_words(margin: bytes) -> list[int]:
    """Decode the word ids of a margin that was serialised to bytes for use as a cache key."""
    return memoryview(margin).cast("i").tolist()


def _find_extension(
    margin: memoryview, source_margin: memoryview, similarity: float
) -> Extension:
    """Find the best extension, trying a short window first because that usually suffices."""
    window = margin[:_NEARBY_WINDOW].tobytes()
    source_window = source_margin[:_NEARBY_WINDOW].tobytes()
    extension, words_scanned = _best_extension(window, source_window, similarity)
    if words_scanned < _NEARBY_WINDOW:
        return extension
    return _best_extension(margin.tobytes(), source_margin.tobytes(), similarity)[0]


@lru_cache(maxsize=4096)
def _best_extension(
    margin: bytes, source_margin: bytes, similarity: float
) -> tuple[Extension, int]:
    """Return the extension with the highest surplus and the number of words scanned to confirm it."""
    words = _decode_words(margin)
    source_words = _decode_words(source_margin)
    cutoff = _mismatch_cutoff(similarity)
    if set(words[:cutoff]).isdisjoint(source_words[:cutoff]):
        return _NO_EXTENSION, cutoff
    best = None
    best_surplus = -math.inf
    words_scanned = 0
    for extension in _iter_extensions(words, source_words):
        surplus = _surplus(extension, similarity)
        words_scanned = max(words_scanned, extension.words)
        if surplus < best_surplus - _EXTENSION_DROPOFF:
            break
        if surplus > best_surplus:
            best, best_surplus = extension, surplus
    return best, words_scanned


@lru_cache(maxsize=1024)
def _improving_extensions(
    margin: bytes, source_margin: bytes, most_edits: int
) -> tuple[Extension, ...]:
    """Return the extensions within ``most_edits`` that match more words than any with fewer edits."""
    words = _decode_words(margin)
    source_words = _decode_words(source_margin)
    frontier = []
    if set(words[: most_edits + 1]).isdisjoint(source_words[: most_edits + 1]):
        return (_NO_EXTENSION,)
    for extension in islice(_iter_extensions(words, source_words), most_edits + 1):
        if (
            not frontier
            or extension.words - extension.edits
            > frontier[-1].words - frontier[-1].edits
        ):
            frontier.append(extension)
    return tuple(frontier)


def _iter_extensions(margin: list, source_margin: list) -> Iterator[Extension]:
    """Yield the longest prefix alignment of two margins for 0, 1, 2, ... edits."""
    for edits, front in enumerate(_wavefronts(margin, source_margin)):
        words, pos, diagonal = max(
            [(pos + d if d > 0 else pos, pos, d) for d, pos in front.items()]
        )
        yield Extension(pos, pos + diagonal, words, edits)
