"""Tests for benchmark decontamination. All questions here are synthetic."""

import pytest

from tallyard.llm import decontamination
from tallyard.llm.decontamination import find_contamination
from tallyard.llm.queries import benchmark_leaks
from tallyard.sources.readers import literal_table
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    generate_text,
    check_and_collect_results,
    read_source_table,
    read_documents,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to school and meets {1} at the gate. Later {4} gives {1} {5} of the "
    "apples and walks home again. How far did {0} walk that morning?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Lea", 3, "miles", "Tom", "four")
ITEMS_SCHEMA = "item_id bigint, text string"


def test_detects_benchmark_items_quoted_in_sample(spark, sample, written_plans):
    items = read_source_table(sample, "benchmark")
    actual = {row.doc_id: row for row in benchmark_leaks(spark, sample).collect()}
    for doc_id, text in read_documents(sample):
        quoted_ids = [item["item_id"] for item in items if item["text"] in text]
        assert [leak.item_id for leak in actual[doc_id].leaks] == quoted_ids
        assert actual[doc_id].contaminated == bool(quoted_ids)
    assert_no_python_udfs(written_plans)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_detects_only_consistent_slot_substitutions(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    template = "{} asks {} whether {} owes {} more than {} owes {} for the old boat"
    items = [
        (1, ORIGINAL_QUESTION),
        (2, QUESTION_TEMPLATE.format("Kim", "Joe", 8, "km", "Kim", 2)),
        (3, "what do bees make from nectar"),
        (4, "primes: 2 3 5 7 11 13 17 19"),
        (5, template.format(*"Ann Bob Ann Bob Bob Ann".split())),
        (6, None),
        (7, "why not"),
        (None, generate_text(7, 20)),
    ]
    cases = {
        f"{generate_text(94, 30_000)} {ORIGINAL_QUESTION} {generate_text(2, 9)}": [
            (1, 0)
        ],
        QUESTION_TEMPLATE.format("Zoë", "Max", "12.5", "km", "Zoë", 7): [(1, 5)],
        ORIGINAL_QUESTION.upper().replace(" ", "!! "): [(1, 0)],
        "So, what do bees make from nectar?": [(3, 0)],
        "Primes 2, 3, 5, 7, 11, 13, 17, 19".lower(): [(4, 0)],
        "primes: 23 29 31 37 41 43 47 53": [],
        template.format(*"Eva Ian Eva Ian Ian Eva".split()): [(5, 2)],
        template.format(*"Eva Ian Joy Kai Lou Mia".split()): [],
        template.format(*["Eva"] * 6): [],
        "of the apples and walks home again. How far, why not": [],
        generate_text(7, 14): [(None, 0)],
    }
    rows = [*enumerate(cases), *make_edge_case_documents()]
    result_df = find_contamination(
        documents(spark, rows), literal_table(spark, ITEMS_SCHEMA, items * 2)
    )
    actual = check_and_collect_results(result_df, "contaminated", "leaks")
    expected = dict(enumerate(cases.values()))
    assert len(actual) == len(rows)
    for doc_id, contaminated, leaks in actual:
        matches = [(leak["item_id"], leak["changed_slots"]) for leak in leaks]
        assert (matches, contaminated) == (
            expected.get(doc_id, []),
            bool(matches),
        ), doc_id


def test_empty_tables(spark):
    items_df = literal_table(spark, ITEMS_SCHEMA, [(1, ORIGINAL_QUESTION)])
    empty_items_df = literal_table(spark, ITEMS_SCHEMA)
    assert find_contamination(documents(spark, []), items_df).collect() == []
    result_df = find_contamination(
        documents(spark, [(1, ORIGINAL_QUESTION)]), empty_items_df
    )
    assert check_and_collect_results(result_df, "contaminated", "leaks") == [
        (1, False, [])
    ]


def test_detects_substitutions_in_short_questions_with_many_slots(spark):
    speed_template = "{} runs {} {} in {} minutes. How fast does {} run?"
    sum_template = "add up all of the numbers that stand in the list shown here {}"
    items = [
        (1, speed_template.format("Tom", 5, "miles", 40, "Tom")),
        (2, sum_template.format("1 1 1 1 1 1 1 1 1")),
    ]
    cases = {
        speed_template.format("Ann", 7, "km", 35, "Ann"): [(1, 12, 4)],
        "Ann runs 7 km in 35 minutes. How nice for all of us!": [],
        sum_template.format("1 1 1 1 2 3 4 5 6"): [(2, 17, 0)],
        "9 " * 30: [],
    }
    docs_df = documents(spark, enumerate(cases))
    actual = check_and_collect_results(
        find_contamination(docs_df, literal_table(spark, ITEMS_SCHEMA, items)), "leaks"
    )
    assert {
        doc_id: [
            (leak["item_id"], leak["tokens"], leak["changed_slots"]) for leak in leaks
        ]
        for doc_id, leaks in actual
    } == dict(enumerate(cases.values()))


def test_items_sharing_a_template_are_reported_under_their_own_ids(spark):
    variant = QUESTION_TEMPLATE.format("Kim", "Joe", 8, "km", "Kim", 2)
    cases = {
        variant: [(2, 0, [1, 2])],
        variant.upper(): [(2, 0, [1, 2])],
        variant.lower(): [(2, 0, [1, 2])],
        f"{ORIGINAL_QUESTION} {variant}": [(1, 0, [1, 2]), (2, 0, [1, 2])],
        QUESTION_TEMPLATE.format("Eva", "Max", 9, "feet", "Eva", 7): [(1, 5, [1, 2])],
    }
    items_df = literal_table(
        spark, ITEMS_SCHEMA, [(1, ORIGINAL_QUESTION), (2, variant)]
    )
    actual = dict(
        check_and_collect_results(
            find_contamination(documents(spark, enumerate(cases)), items_df), "leaks"
        )
    )
    for doc_id, expected in enumerate(cases.values()):
        assert [leak["item_id"] for leak in actual[doc_id]] == [
            item_id for item_id, *_ in expected
        ]
        assert [
            (x["item_id"], x["changed_slots"], x["family"]) for x in actual[doc_id]
        ] == expected
