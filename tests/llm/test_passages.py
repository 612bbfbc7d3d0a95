import random
from collections import Counter
from itertools import combinations, pairwise, product
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import candidates, chaining
from tallyard.llm.candidates import _may_align, _find_frequent_bits, _bigram_codes
from tallyard.llm.chaining import (
    Match,
    chain_matches,
    edit_distance,
    find_maximal_matches,
    tokenise_pair,
)
from tallyard.llm.passages import _find_passages, remove_repeated_passages
from tallyard.llm.queries import repeated_passages
from tests.comparing import measure_shuffle_bytes, measure_shuffle_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    check_and_collect_results,
    read_documents,
)

WORDS = st.lists(st.sampled_from("abc"), max_size=12)
RUNS = st.sets(
    st.tuples(st.integers(0, 40), st.integers(0, 40), st.integers(1, 8)), max_size=7
)


def reference_edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(WORDS, WORDS)
def test_wavefront_edit_distance_matches_reference(left, right):
    assert edit_distance(left, right) == reference_edit_distance(left, right)


@settings(deadline=None)
@given(RUNS.filter(bool))
def test_first_chain_has_highest_score(runs):
    def score_chain(chain) -> float:
        gaps = [
            b[side] - a[side] - a.words for a, b in pairwise(chain) for side in (0, 1)
        ]
        return (
            -1
            if min(gaps, default=0) < 0
            else sum(m.words for m in chain) - sum(gaps) / 4
        )

    matches = sorted(Match(*run, 0, 0, 0, 0) for run in runs)
    chains = list(chain_matches(matches, gap_cost=0.25, max_gap=100))
    subsets = (
        subset
        for size in range(len(matches))
        for subset in combinations(matches, size + 1)
    )
    assert score_chain(chains[0]) == max(map(score_chain, subsets))
    assert sorted(match for chain in chains for match in chain) == matches


@settings(max_examples=200, deadline=None)
@given(WORDS, WORDS, st.integers(1, 3))
def test_finds_all_maximal_matches(left, right, k):
    expected = []
    padded_left = [*left, 0]
    padded_right = [*right, 1]
    for i, j in product(range(len(left)), range(len(right))):
        length = [a == b for a, b in zip(padded_left[i:], padded_right[j:])].index(
            False
        )
        if length >= k and padded_left[i - 1] != padded_right[j - 1]:
            expected.append((i, j, length))
    texts = tokenise_pair(*(" ".join(words).encode() for words in (left, right)))
    assert [match[:3] for match in find_maximal_matches(*texts, k, 0.8, k)] == expected


@pytest.mark.parametrize(
    ("size", "least"), [(1, -1), (2, 2), (7, 3), (200, 110), (400, 215)]
)
def test_frequent_bits_are_counted_across_all_rows(size, least):
    rows = np.random.default_rng(size).integers(0, 256, (size, 128), np.uint8)
    bit_counts = np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0).tolist()
    expected = [(bit, count) for bit, count in enumerate(bit_counts) if count >= least]
    assert list(zip(*_find_frequent_bits(rows, least))) == expected


def test_sample_dedup_finds_all_exact_repeats_without_false_positives(spark, sample):
    texts = {
        doc_id: text.encode().lower() for doc_id, text in sorted(read_documents(sample))
    }
    results_by_id = {
        row.doc_id: row for row in repeated_passages(spark, sample).collect()
    }
    first_doc_by_window = {}
    for doc_id, text in texts.items():
        words, row = text.split(), results_by_id[doc_id]
        windows = [hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)]
        if {first_doc_by_window.setdefault(window, doc_id) for window in windows} - {
            doc_id
        }:
            assert row.n_passages > 0
        assert (row.text.encode().lower() == text) == (row.n_passages == 0)
        for passage in row.passages:
            duplicate = text[passage.start : passage.end].split()
            source = texts[passage.source_id][
                passage.source_start : passage.source_end
            ].split()
            assert passage.source_id < doc_id and len(duplicate) >= 40
            assert (
                edit_distance(duplicate, source) <= passage.edits <= 0.2 * passage.words
            )


@pytest.mark.parametrize(("edits", "least_found"), [(3, 30), (8, 29)])
def test_finds_near_duplicate_passages(spark, edits, least_found):
    rng, rows = random.Random(edits), []
    for i in range(30):
        words = generate_text(i, 80).split()
        rows.append((i, f"{generate_text(100 + i, 30)} {' '.join(words)}"))
        for _ in range(edits):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], [words[pos], "more"]])
        padding = generate_text(200 + i, 25), generate_text(300 + i, 25)
        rows.append((100 + i, f"{padding[0]} {' '.join(words).upper()} {padding[1]}"))
    results = check_and_collect_results(
        remove_repeated_passages(documents(spark, rows)), "text", "passages"
    )
    modified_docs = [(doc_id, text) for doc_id, text, passages in results if passages]
    assert len(modified_docs) >= least_found
    for doc_id, text in modified_docs:
        assert text.startswith(generate_text(100 + doc_id, 25)) and text.endswith(
            generate_text(200 + doc_id, 25)
        )


def test_handles_edge_cases_and_passage_with_previously_seen_fragments(spark):
    words = generate_text(1, 50).split()
    rows = [
        *((i, " ".join(words[i : i + 12])) for i in range(39)),
        (50, " ".join(words)),
        (51, " ".join(words)),
        (52, f"{generate_text(2, 60)} {generate_text(3, 20)} {generate_text(4, 60)}"),
        (53, f"é {generate_text(2, 60)} {generate_text(5, 20)} {generate_text(4, 60)}"),
        (54, "la " * 3_000),
        (55, "la " * 3_000),
        (950, generate_text(94, 30_000)),
        *make_edge_case_documents(),
    ]
    expected_changes = {
        51: "",
        53: f"é  {generate_text(5, 20)}",
        55: "",
        950: "",
        None: "",
    }
    results = check_and_collect_results(
        remove_repeated_passages(documents(spark, rows)), "text", "passages"
    )
    assert Counter(
        (doc_id, text.strip() if passages else text)
        for doc_id, text, passages in results
    ) == Counter((doc_id, expected_changes.get(doc_id, text)) for doc_id, text in rows)
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_finds_short_passages_near_similarity_threshold(spark):
    # Synthetic edits: randomly placed, evenly spaced, or leaving only one seed intact.
    rng, rows = random.Random(0), []
    cases = [(60, range(5, 60, 6))] * 20 + [(50, range(5, 50, 5))] * 20
    for num_words, num_edits in [(50, 8), (50, 10), (55, 11), (60, 9), (60, 12)] * 20:
        cases.append((num_words, rng.sample(range(num_words), num_edits)))
    for i, (num_words, edit_positions) in enumerate(cases):
        words = generate_text(i, num_words).split()
        edited = " ".join(
            "other" if j in edit_positions else word for j, word in enumerate(words)
        )
        rows.append((i, f"{generate_text(1000 + i, 30)} {' '.join(words)}"))
        padding = generate_text(2000 + i, 25), generate_text(3000 + i, 25)
        rows.append((1000 + i, f"{padding[0]} {edited} {padding[1]}"))
    results = check_and_collect_results(
        remove_repeated_passages(documents(spark, rows)), "text", "passages"
    )
    modified_docs = {doc_id: text for doc_id, text, passages in results if passages}
    assert len(modified_docs) == len(cases)
    for doc_id, text in modified_docs.items():
        assert text.startswith(generate_text(1000 + doc_id, 25)) and text.endswith(
            generate_text(2000 + doc_id, 25)
        )


@pytest.mark.parametrize("padding", [0, 40])
def test_finds_near_duplicate_with_previously_seen_fragments(spark, padding):
    words = generate_text(1, 50).split()
    rows = [
        *(
            (i, f"{' '.join(words[i : i + 12])} {generate_text(100 + i, padding)}")
            for i in range(39)
        ),
        (50, " ".join(words)),
        (51, " ".join([*words[:25], "other", *words[26:]])),
    ]
    results = check_and_collect_results(
        remove_repeated_passages(documents(spark, rows)), "text", "passages"
    )
    removals = [
        (doc_id, text, p["source_id"])
        for doc_id, text, passages in results
        for p in passages
    ]
    assert removals == [(51, "", 50)]


def test_finds_source_after_many_candidates_just_below_threshold(spark, monkeypatch):
    monkeypatch.setattr("tallyard.llm.candidates.BLOCK_PLACES", 16)
    words = generate_text(1, 50).split()
    fragments = [" ".join(words[:36]), " ".join(words[14:])]
    rows = [
        *((i, f"{fragments[i % 2]} {generate_text(100 + i, 20)}") for i in range(30)),
        (50, " ".join(words)),
        (51, " ".join([*words[:25], "other", *words[26:]])),
    ]
    results = check_and_collect_results(
        remove_repeated_passages(documents(spark, rows)), "text", "passages"
    )
    removals = [
        (doc_id, text, p["source_id"])
        for doc_id, text, passages in results
        for p in passages
    ]
    assert removals == [(51, "", 50)]


def test_short_common_line_does_not_cause_quadratic_shuffle(spark, monkeypatch):
    monkeypatch.setattr("tallyard.llm.occurrences.TEXT_BYTES_AT_ONCE", 1)
    num_docs = 400
    common_line = generate_text(5000, 31)
    results = []
    rows = [
        (i, f"{generate_text(i, 20)} {common_line} {generate_text(1000 + i, 20)}")
        for i in range(num_docs)
    ]
    docs_df = documents(
        spark, [*rows, (num_docs, f"{generate_text(7, 20)} {common_line}")]
    )

    def run_dedup() -> None:
        results.extend(
            check_and_collect_results(remove_repeated_passages(docs_df), "passages")
        )

    assert 0 < measure_shuffle_rows(spark, run_dedup) < num_docs * (num_docs - 1) / 2
    assert [
        (doc_id, p["source_id"]) for doc_id, passages in results for p in passages
    ] == [(num_docs, 7)]


def test_long_repeat_does_not_shuffle_one_row_per_word(spark):
    num_copies, num_words, results = 10, 3_000, []
    rows = [
        (i, f"{generate_text(i, 20)} {generate_text(5000, num_words)}")
        for i in range(num_copies + 1)
    ]
    docs_df = documents(spark, rows)

    def run_dedup() -> None:
        results.extend(
            check_and_collect_results(remove_repeated_passages(docs_df), "text")
        )

    assert 0 < measure_shuffle_rows(spark, run_dedup) < num_copies * num_words / 10
    assert dict(results) == dict(rows[:1]) | {
        i: f"{generate_text(i, 20)} " for i, _ in rows[1:]
    }


def test_match_starting_inside_passage_extends_past_its_end(spark):
    # Synthetic edits: each source has just enough matching words to qualify as a passage.
    words = generate_text(1, 74).split()
    rows = [
        (
            1,
            " ".join(
                [
                    generate_text(2, 60),
                    generate_text(3, 60),
                    *words[:36],
                    "other",
                    *words[37:41],
                ]
            ),
        ),
        (2, " ".join([*words[30:69], "other", *words[70:]])),
        (3, " ".join([generate_text(2, 60), generate_text(4, 60), *words])),
    ]
    results = check_and_collect_results(
        remove_repeated_passages(documents(spark, rows)), "text", "passages"
    )
    removals = [
        (doc_id, text.strip(), p["source_id"])
        for doc_id, text, passages in results
        for p in passages
    ]
    assert removals == [(3, generate_text(4, 60), source_id) for source_id in (1, 1, 2)]


@pytest.mark.parametrize(("equal", "edits"), [(40, 0), (40, 10), (48, 12), (76, 19)])
@pytest.mark.parametrize("vocabulary", [3, 60_000])
def test_candidate_filter_has_no_false_negatives(equal, edits, vocabulary):
    rng, contexts = random.Random(equal), []
    for _ in range(200):
        words = rng.choices(range(4, 4 + vocabulary), k=equal)
        alignment = [
            *zip(words, words),
            *rng.choices([(2, 3), (2, None), (None, 3)], k=edits),
        ]
        rng.shuffle(alignment)
        anchor = rng.choice([i for i, (a, b) in enumerate(alignment) if a == b])
        for side in zip(*alignment):
            left, right = (
                list(filter(None, part)) for part in (side[:anchor], side[anchor:])
            )
            contexts.append(
                [0] * (100 - len(left)) + left + right + [0] * (100 - len(right))
            )
    contexts = np.array(contexts, np.uint16)
    query_indices = np.arange(0, 400, 2)
    codes = _bigram_codes(contexts)
    hits = np.array(
        [np.isin(codes[i][codes[i] > 0], codes[i + 1]).sum() for i in query_indices]
    )
    assert hits.min() >= equal - edits - 1
    assert _may_align(contexts, query_indices, query_indices + 1, hits, 50, 0.8).all()


def generate_word_runs(
    rng: random.Random, num_words: int, vocab_size: int
) -> list[int]:
    """Generate synthetic word IDs in runs that each repeat a single word."""
    words = []
    while len(words) < num_words:
        words += [rng.randrange(2, 2 + vocab_size)] * rng.choice([1, 7, 25, 36, 60])
    return words[:num_words]


def generate_noisy_repeats(rng: random.Random, num_words: int) -> list[int]:
    """Generate a synthetic repeating phrase with frequent random word substitutions."""
    return [
        rng.randrange(30) if rng.random() < 0.14 else i % 30 for i in range(num_words)
    ]


def encode_words(words: list[int]) -> bytes:
    return b" ".join(b"w%d" % word for word in words)


def get_tile_positions(
    contexts: list[list[int]], tiles: list[int] | int = 0
) -> np.ndarray:
    fields = [
        ("doc", "i8"),
        ("version", "i4"),
        ("context", "u2", 200),
        *candidates._OCCURRENCE_FIELDS.items(),
    ]
    positions = np.ones(len(contexts), np.dtype(fields, align=True))
    positions["doc"], positions["context"], positions["tile"] = (
        range(len(contexts)),
        contexts,
        tiles,
    )
    return positions


def test_unique_text_shuffles_few_bytes(spark):
    num_docs, num_words = 100, 3_000
    docs_df = documents(
        spark, [(i, generate_text(i, num_words)) for i in range(num_docs)]
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: remove_repeated_passages(docs_df))
        < 18 * num_docs * num_words
    )


def test_finds_repeat_within_single_shard(spark, setting):
    setting("spark.sql.shuffle.partitions", "1")
    rows = [
        (-(2**40), generate_text(1, 60)),
        (2**40, f"{generate_text(2, 10)} {generate_text(1, 60)}"),
    ]
    results = check_and_collect_results(
        remove_repeated_passages(documents(spark, rows)), "text"
    )
    assert sorted(results) == [rows[0], (2**40, f"{generate_text(2, 10)} ")]


def test_short_repeated_word_runs_skip_word_level_comparison(monkeypatch):
    may_align_spy = Mock(wraps=_may_align)
    monkeypatch.setattr(candidates, "_may_align", may_align_spy)
    contexts = [[3 + i] * 100 + [2] * 36 + [3 + i] * 64 for i in range(50)]
    sources = candidates._find_earliest_sources(
        get_tile_positions([*contexts, contexts[7]]), 50, 0.8, 4
    )
    assert [(row["doc"], row["source_doc"]) for row in sources.to_pylist()] == [(50, 7)]
    assert sum(len(call.args[1]) for call in may_align_spy.call_args_list) < len(
        contexts
    )


@pytest.mark.parametrize("sizes", [[1, 2, 70, 5, 130], [3, 600, 40]])
def test_candidate_pairs_are_preserved_for_any_tile_size(sizes):
    rng = random.Random(0)
    tiles = np.arange(len(sizes)).repeat(sizes)
    pad_widths = [rng.choice([0, 0, 60, 100]) for _ in tiles]
    positions = get_tile_positions(
        [[0] * pad + generate_word_runs(rng, 200 - pad, 40) for pad in pad_widths],
        tiles,
    )
    contexts, expected = positions["context"], []
    codes = _bigram_codes(contexts.copy())
    for source, source_codes in enumerate(codes):
        hits = np.isin(codes, source_codes[source_codes > 0]).sum(axis=1) * (
            tiles == tiles[source]
        )
        expected += [
            [i, source, hits[i]] for i in np.flatnonzero(hits >= 29) if i > source
        ]
    pairs = np.concatenate(
        list(candidates._find_bigram_overlaps(positions, 29, lambda i: i >= 0)), axis=1
    )
    assert sorted(pairs.T.tolist()) == sorted(expected)
    filtered_pairs = candidates._filter_by_word_runs(contexts, 50, 0.8, pairs)
    assert filtered_pairs.shape[1] < pairs.shape[1]
    alignable = [
        p[:, _may_align(contexts, *p, 50, 0.8)].tolist()
        for p in (filtered_pairs, pairs)
    ]
    assert alignable[0] == alignable[1] != [[], [], []]


def test_aligning_noisy_repeats_builds_no_intermediate_passages(monkeypatch):
    rng = random.Random(0)
    passage_spy = Mock(wraps=chaining.Passage)
    monkeypatch.setattr(chaining, "Passage", passage_spy)
    texts = tokenise_pair(
        encode_words(generate_noisy_repeats(rng, 300)),
        encode_words(generate_noisy_repeats(rng, 300)),
    )
    chains = chain_matches(find_maximal_matches(*texts, 5, 0.8, 40), 0.1, 40)
    passages = [
        passage
        for chain in chains
        for passage in chaining.align(*texts, chain, 0.8, 40)
    ]
    assert 0 < len(passages) == passage_spy.call_count


@pytest.mark.parametrize(("similarity", "least"), [(0.8, 40), (0.6, 30), (1.0, 20)])
def test_batched_and_sequential_matching_find_same_passages(
    similarity, least, monkeypatch
):
    rng = random.Random(least)
    texts = [
        encode_words(generate_word_runs(rng, 400, vocab_size))
        for vocab_size in (3, 8, 20)
        for _ in range(6)
    ]
    texts += [encode_words(generate_noisy_repeats(rng, 200)) for _ in range(3)]
    batched = [
        _find_passages(5, least, similarity, 0.1, *pair) for pair in pairwise(texts)
    ]
    monkeypatch.setattr(chaining, "_CROWD", 10**9)
    assert any(passages for passages, _ in batched)
    assert batched == [
        _find_passages(5, least, similarity, 0.1, *pair) for pair in pairwise(texts)
    ]
