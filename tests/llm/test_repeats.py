import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.queries import exact_repeats
from tallyard.llm.repeats import remove_repeats, find_repeat_groups
from tallyard.llm.suffix_array import build_repeat_tree
from tests.llm.corpora import (
    documents,
    sort_by_id,
    make_edge_case_documents,
    generate_text,
    check_and_collect_results,
    read_documents,
)

TEXTS = st.lists(st.text("\0a", max_size=30).map(str.encode), min_size=1, max_size=4)


def brute_force_substring_dedup(rows, min_length: int) -> list[tuple]:
    first_doc_by_window, results = {}, []
    for doc_id, text in sort_by_id(rows):
        data = (text or "").encode()
        keep_mask = bytearray(b"\1" * len(data))
        for offset in range(len(data) - min_length + 1):
            if (
                first_doc_by_window.setdefault(
                    data[offset : offset + min_length], doc_id
                )
                != doc_id
            ):
                keep_mask[offset : offset + min_length] = bytes(min_length)
        removed_spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        results.append((doc_id, bytes(compress(data, keep_mask)), removed_spans))
    return results


def find_maximal_repeats(texts: list[bytes], min_length: int) -> dict[bytes, set]:
    occurrences = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((doc_id, start))
    non_maximal = {
        trimmed
        for substring, positions in occurrences.items()
        for trimmed in (substring[1:], substring[:-1])
        if len(occurrences.get(trimmed, ())) == len(positions)
    }
    return {
        s: positions
        for s, positions in occurrences.items()
        if len(positions) > 1 and s not in non_maximal
    }


def generate_overlapping_documents(seed: int, num_docs: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    fragments = [generate_text(n, rng.randint(1, 6)) for n in range(8)] + [
        "é" * 15,
        "ab" * 12,
        "\n",
    ]
    return [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 6))))
        for n in range(num_docs)
    ]


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(1, 16))
def test_repeat_tree_contains_exactly_the_maximal_repeats(texts, min_length):
    tree = build_repeat_tree(texts, min_length)
    positions = list(zip(tree.text.tolist(), tree.offset.tolist()))
    suffixes = [texts[doc_id][start:] for doc_id, start in positions]
    intervals = zip(tree.length, tree.low, tree.high)
    repeats = {
        suffixes[low][:length]: set(positions[low:high])
        for length, low, high in intervals
    }
    assert repeats == find_maximal_repeats(texts, min_length)

    prior_match_lengths = tree.longest_in_lower_rank(np.arange(len(texts)))
    for pos, length in zip(positions, prior_match_lengths):
        shared_lengths = [
            len(s)
            for s, hits in repeats.items()
            if pos in hits and min(hits)[0] < pos[0]
        ]
        assert length == max(shared_lengths, default=0)


def test_sample_matches_sliding_window_reference(spark, sample):
    expected = []
    for doc_id, deduped, removed_spans in brute_force_substring_dedup(
        read_documents(sample), 50
    ):
        num_removed = sum(end - start for start, end in removed_spans)
        digest = hashlib.sha256(deduped).hexdigest()
        expected.append(
            (
                doc_id,
                len(deduped) + num_removed,
                num_removed,
                len(removed_spans),
                digest,
            )
        )
    assert sorted(map(tuple, exact_repeats(spark, sample).collect())) == expected


@pytest.mark.parametrize("shard_bytes", [2**20, 256])
def test_handles_edge_cases_and_skewed_seeds(spark, shard_bytes):
    rows = [
        *generate_overlapping_documents(1, 120),
        *make_edge_case_documents(),
        (950, "a" * 50_000),
        (951, "a" * 9_000 + "b"),
    ]
    results = check_and_collect_results(
        remove_repeats(documents(spark, rows), 20, shard_bytes), "kept", "removed"
    )
    assert Counter(
        (doc_id, deduped, tuple(tuple(span.values()) for span in spans))
        for doc_id, deduped, spans in results
    ) == Counter(brute_force_substring_dedup(rows, 20))


@pytest.mark.parametrize("shard_bytes", [2**20, 256])
def test_groups_contain_all_occurrences_and_cover_all_repeats(spark, shard_bytes):
    rows = generate_overlapping_documents(2, 60)
    texts = [text.encode() for _, text in rows]
    groups = defaultdict(list)
    for repeat_id, *occurrence in find_repeat_groups(
        documents(spark, rows), 20, shard_bytes
    ).collect():
        groups[repeat_id].append(tuple(occurrence))
    for occurrences in groups.values():
        (substring,) = {texts[doc_id][start:end] for doc_id, start, end in occurrences}
        assert len(occurrences) > 1
        assert sorted(occurrence[:2] for occurrence in occurrences) == [
            (doc_id, offset)
            for doc_id, text in enumerate(texts)
            for offset in range(len(text))
            if text.startswith(substring, offset)
        ]
    assert {
        (doc_id, i)
        for group in groups.values()
        for doc_id, *span in group
        for i in range(*span)
    } == {
        (doc_id, start + i)
        for substring, occurrences in find_maximal_repeats(texts, 20).items()
        for doc_id, start in occurrences
        for i in range(len(substring))
    }


def test_shared_passage_forms_single_group(spark):
    passage = generate_text(1, 100)
    rows = [(1, f"a{passage}b"), (2, passage), (3, f"cc{passage}d{passage}")]
    results = find_repeat_groups(documents(spark, rows)).collect()
    assert len({row.repeat_id for row in results}) == 1
    occurrences = sorted(row[1:] for row in results)
    assert occurrences == [(1, 1, 600), (2, 0, 599), (3, 2, 601), (3, 602, 1201)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
