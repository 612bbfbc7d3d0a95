import os
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from tallyard.llm.queries import token_counts
from tallyard.llm.token_counts import count_tokens, concat_fields
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    check_and_collect_results,
    read_documents,
)

TIKTOKEN_RANKS_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER_JSON_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_JSON_PATH)
TOKENIZER.encode_special_tokens = True


def count_tokens_per_line(text: str | None) -> Counter:
    """Count tokens per line, using Hugging Face tokenizer offsets as an independent reference.

    Each token is assigned to the line that contains most of its characters.
    """
    text, line_by_offset = text or "", []
    for line_number, line in enumerate(text.split("\n") if text else [], start=1):
        line_by_offset += [str(line_number)] * (len(line) + 1)
    offsets = TOKENIZER.encode(text, add_special_tokens=False).offsets
    return Counter(
        Counter(line_by_offset[start:end]).most_common(1)[0][0]
        for start, end in offsets
    )


def assert_counts(actual, input_rows):
    def normalise_counts(doc_id, total, line_counts):
        return doc_id, total, frozenset((+Counter(line_counts)).items())

    expected = [(doc_id, count_tokens_per_line(text)) for doc_id, text in input_rows]
    assert Counter(
        normalise_counts(
            doc_id, total, {section["name"]: section["tokens"] for section in sections}
        )
        for doc_id, total, sections in actual
    ) == Counter(
        normalise_counts(doc_id, counts.total(), counts) for doc_id, counts in expected
    )


def test_sample_per_line_counts_match_reference(spark, sample):
    results = (
        token_counts(spark, sample).select("doc_id", "n_tokens", "sections").collect()
    )
    assert_counts(results, read_documents(sample))


@pytest.mark.parametrize("vocabulary", [TIKTOKEN_RANKS_PATH, TOKENIZER_JSON_PATH])
def test_handles_edge_case_documents(spark, vocabulary):
    rows = [
        *make_edge_case_documents(),
        (1, "one\n\n\ntwo\n"),
        (2, "a <|endoftext|> b"),
    ]
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert_counts(check_and_collect_results(counts_df, "n_tokens", "sections"), rows)
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_counts_tokens_in_very_long_whitespace_run(spark):
    counts_df = count_tokens(
        documents(spark, [(1, " " * 1_100_000 + "a")]), TIKTOKEN_RANKS_PATH
    )
    assert check_and_collect_results(counts_df, "n_tokens") == [(1, 1_100_000)]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("majority", [1, 0, 1]),
        ("first", [2, 0, 0]),
        ("proportional", [1 + 2 / 6, 0, 4 / 6]),
    ],
)
def test_token_crossing_section_boundary_is_assigned_by_rule(spark, rule, expected):
    # The tokens are "hello", " world" and " again"; the last section overlaps the first.
    sections_col = expr(
        "array(('a', -3, 7), ('e', 5, 5), ('b', 6, 11), ('x', null, 4), null)"
    )
    counts_df = count_tokens(
        documents(spark, [(1, "hello world again")]),
        TIKTOKEN_RANKS_PATH,
        sections_col,
        rule,
    )
    ((_, *totals, sections),) = check_and_collect_results(
        counts_df, "n_tokens", "n_crossing", "n_outside", "sections"
    )
    assert totals == [3, 1, 1]
    assert [(section["start"], section["end"]) for section in sections] == [
        (0, 7),
        (7, 7),
        (7, 11),
    ]
    assert [section["tokens"] for section in sections] == pytest.approx(expected)


def test_concatenated_fields_are_tokenised_as_one_text(spark):
    docs_df = documents(spark, [(1, "big world")], title=["hello"], note=[None])
    text_col, sections_col = concat_fields(["title", "text", "note"], " ")
    concatenated_df = docs_df.withColumns({"text": text_col, "parts": sections_col})
    ((_, n_outside, sections),) = check_and_collect_results(
        count_tokens(concatenated_df, TIKTOKEN_RANKS_PATH, col("parts")),
        "n_outside",
        "sections",
    )
    assert {section["name"]: section["tokens"] for section in sections} == {
        "title": 1,
        "text": 2,
        "note": 0,
    }
    assert n_outside == 1
