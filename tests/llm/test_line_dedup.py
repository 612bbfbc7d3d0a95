import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest

from tallyard.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    sort_by_id,
    make_edge_case_documents,
    generate_text,
    check_and_collect_results,
)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    edit_offsets = [(1, 1), (1, 0), (0, 1)]
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def brute_force_line_dedup(rows, max_edits: int, fuzzy_from: int) -> Counter:
    seen_by_length, results = defaultdict(set), {}
    for doc_id, text in sort_by_id(set(rows)):
        lines = text.split("\n") if text else []
        retained_lines = []
        for raw_line in lines:
            line = raw_line.strip(" \t\r")
            lengths = range(
                max(len(line) - max_edits, fuzzy_from), len(line) + max_edits + 1
            )
            candidates = (
                other
                for length in lengths
                for other in seen_by_length[length]
                if len(line) >= fuzzy_from
            )
            is_duplicate = line in seen_by_length[len(line)] or any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            )
            if not line or not is_duplicate:
                retained_lines.append(raw_line)
            seen_by_length[len(line)].add(line)
        deduped_text = text and "\n".join(retained_lines)
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            len(lines) - len(retained_lines),
        )
    return Counter(results[row] for row in rows)


def apply_random_edits(line: str, rng: random.Random) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice(
            [0, 63, 64, len(line) - 1, len(line), rng.randrange(len(line) + 1)]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_fuzzy_dedup_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("aab", k=length))
        for length in (3, 5, 6, 8, 30, 63, 64, 65, 128)
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng.choice(base_lines), rng) for _ in range(5)
            ),
        )
        for doc_id in rng.sample(range(-20, 100), 40)
    ]
    result_df = dedup_lines(documents(spark, rows), max_edits, fuzzy_from=5)
    expected = brute_force_line_dedup(rows, max_edits, fuzzy_from=5)
    assert (
        Counter(check_and_collect_results(result_df, "text", "n_lines", "n_removed"))
        == expected
    )


def test_handles_edge_cases_and_very_long_lines(spark, written_plans):
    long_line = generate_text(94, 30_000)
    repeated_chars = "x" * 20_000
    rows = [
        *make_edge_case_documents(),
        (1, "head\r\n\n head\n\ntail\nhead"),
        (
            950,
            f"{long_line[:90_000]}!{long_line[90_000:]}\n{repeated_chars}\n{repeated_chars}x\nend",
        ),
    ]
    actual = check_and_collect_results(
        dedup_lines(documents(spark, rows)), "text", "n_lines", "n_removed"
    )
    expected_subset = {
        (1, "head\r\n\n\ntail", 6, 2),
        (950, f"{repeated_chars}\nend", 4, 2),
        (None, "", 1, 1),
    }
    assert expected_subset < set(actual)
    assert Counter(actual) == brute_force_line_dedup(rows, 1, 20)
    assert_no_python_udfs(written_plans)
    assert dedup_lines(documents(spark, [])).collect() == []
