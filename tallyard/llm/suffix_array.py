"""Find maximal repeats in a single task's texts using an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from typing import NamedTuple

import numpy as np

from tallyard.llm.seeds import range_mask

# Number of symbols that fit in the initial sort key. Each takes nine bits because zero is reserved
# as the end-of-text sentinel.
_INITIAL_PREFIX_LENGTH = 7


class RepeatTree(NamedTuple):
    """Tree of maximal repeats in post-order, where each parent is a prefix of its children.

    ``text`` and ``offset`` locate each suffix, in sorted order. Repeat ``r`` is ``length[r]`` bytes
    long and occurs at suffixes ``low[r]`` to ``high[r]`` (exclusive). ``parent[r]`` is -1 for a
    root.
    """

    text: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray
    parent: np.ndarray

    def longest_at(self) -> np.ndarray:
        """Return the index of the longest repeat that is a prefix of each suffix, or -1 if none."""
        # At a shared boundary, the outermost closing or innermost opening interval has precedence.
        changes = {0: -1} | dict(zip(self.high.tolist(), self.parent.tolist()))
        changes |= {
            low: repeat for repeat, low in reversed(list(enumerate(self.low.tolist())))
        }
        positions, repeats = np.array(sorted(changes.items())).T
        return np.repeat(repeats, np.diff(positions, append=len(self.text)))

    def longest_in_lower_rank(self, ranks: np.ndarray) -> np.ndarray:
        """Return the length of each suffix's longest repeat shared with a lower-ranked text."""
        rank, repeat = ranks[self.text], self.longest_at()
        # The trailing entries are sentinels for "no repeat".
        length = np.append(self.length, 0)
        min_rank = np.full(len(length), np.iinfo(np.int64).max)
        np.minimum.at(min_rank, repeat, rank)
        edges = list(enumerate(self.parent.tolist()))
        for child, parent in edges:
            min_rank[parent] = min(min_rank[parent], min_rank[child])
        fallback = np.zeros_like(length)
        for child, parent in reversed(edges):
            fallback[child] = (
                length[parent]
                if min_rank[parent] < min_rank[child]
                else fallback[parent]
            )
        return np.where(min_rank[repeat] < rank, length[repeat], fallback[repeat])


def build_repeat_tree(texts: list[bytes], min_length: int) -> RepeatTree:
    """Build the tree of maximal repeats of at least ``min_length`` bytes.

    A repeat is maximal if extending it in either direction would lose an occurrence.
    """
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int16) + 1
    symbols[bounds[1:] - 1] = 0
    order, ranks = _sort_suffixes(symbols, max(map(len, texts)))
    order = order[range_mask(bounds[:-1], bounds[1:] - min_length, len(symbols))[order]]
    text_idx = np.repeat(np.arange(len(texts)), np.diff(bounds))[order]
    lcp = _build_lcp_array(
        symbols, order, ranks, bounds[text_idx + 1] - 1 - order, min_length
    )

    # The start of a text is a unique left context, distinct even from the start of another text.
    preceding = symbols[order - 1]
    left_changes = np.append(
        False, (preceding[1:] != preceding[:-1]) | (preceding[1:] == 0)
    )
    return RepeatTree(
        text_idx, order - bounds[text_idx], *_scan_lcp_intervals(lcp, left_changes)
    )


def _sort_suffixes(
    symbols: np.ndarray, max_length: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and per-round ranks using prefix doubling, re-sorting only ties."""
    size = len(symbols)
    padded = np.pad(symbols, (0, _INITIAL_PREFIX_LENGTH))
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_PREFIX_LENGTH):
        keys = keys << 9 | padded[offset : offset + size]
    order = np.arange(size)
    tied = np.arange(size)
    ranks = []
    rank = np.zeros(size + 1, np.int32)
    span = _INITIAL_PREFIX_LENGTH
    while True:
        key_order = np.argsort(keys)
        order[tied], keys = order[tied][key_order], keys[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank = rank.copy()
        rank[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied + 1, 0))
        ranks.append(rank)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if span >= max_length or not len(tied):
            return order, ranks
        suffixes = order[tied]
        keys = rank[suffixes].astype(np.int64) << 32 | rank.take(
            suffixes + span, mode="clip"
        )
        span *= 2


def _build_lcp_array(
    symbols: np.ndarray,
    order: np.ndarray,
    ranks: list[np.ndarray],
    suffix_lengths: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor.

    Lengths below ``min_length`` are set to zero, as are the first and last entries.
    """
    lcp = np.zeros(len(order) + 1, np.int64)
    pairs = np.arange(1, len(order))
    if coarse_ranks := ranks[: (min_length // _INITIAL_PREFIX_LENGTH).bit_length()]:
        pairs = pairs[np.diff(coarse_ranks[-1][order]) == 0]
    left, right = order[pairs - 1], order[pairs]
    strides = [
        (rank, _INITIAL_PREFIX_LENGTH << level) for level, rank in enumerate(ranks)
    ][::-1]
    for rank, span in strides + [(symbols, 1)] * (_INITIAL_PREFIX_LENGTH - 1):
        step = span * (rank.take(left, mode="clip") == rank.take(right, mode="clip"))
        left, right = left + step, right + step
    match_lengths = np.minimum(right - order[pairs], suffix_lengths[pairs])
    lcp[pairs] = np.where(match_lengths >= min_length, match_lengths, 0)
    return lcp


def _scan_lcp_intervals(lcp: np.ndarray, left_changes: np.ndarray) -> np.ndarray:
    """Traverse the LCP interval tree bottom-up and return the left-diverse intervals.

    An interval's prefix is always right-maximal. It is also left-maximal if the byte preceding its
    suffixes changes within the interval, as flagged by ``left_changes``.
    """
    # Skip subtrees where the preceding byte never changes, as they contain no maximal repeat.
    subtree = np.cumsum(lcp == 0)
    is_left_diverse = np.zeros(subtree[-1] + 1, bool)
    is_left_diverse[
        subtree[np.flatnonzero(left_changes & (lcp[: len(left_changes)] > 0))]
    ] = True
    boundaries = (
        np.flatnonzero(is_left_diverse[subtree[:-1]] & (lcp[1:] != lcp[:-1])) + 1
    )

    cumulative_changes = np.cumsum(left_changes)
    repeats, pending_children, stack = [], [], []
    for high, depth in zip(boundaries.tolist(), lcp[boundaries].tolist()):
        low = high - 1
        while stack and stack[-1][0] > depth:
            length, low = stack.pop()
            if cumulative_changes[high - 1] > cumulative_changes[low]:
                while pending_children and pending_children[-1][1] >= low:
                    pending_children.pop()[3] = len(repeats)
                repeats.append([length, low, high, -1])
                pending_children.append(repeats[-1])
        if depth > (stack[-1][0] if stack else 0):
            stack.append((depth, low))
    return np.array(repeats, np.int64).reshape(-1, 4).T
