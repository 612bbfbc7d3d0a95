"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import re
from collections import Counter

from tallyard.llm.pii import DETECTORS, Detector, sanitise
from tallyard.llm.queries import personal_data
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    generate_text,
    check_and_collect_results,
    read_documents,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in value if digit.isdigit()]


def is_card(value: str) -> bool:
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def detect_entities(text: str | None) -> tuple:
    return tuple(
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_sample_entities_match_regex_reference(spark, sample, written_plans):
    results_by_id = {row.doc_id: row for row in personal_data(spark, sample).collect()}
    for doc_id, text in read_documents(sample):
        row, expected = results_by_id[doc_id], detect_entities(text)
        serialised_spans = ",".join("{}:{}:{}".format(*span) for span in expected)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and (row.text == text) == (
            not expected
        )
        counts = Counter(pii_type for pii_type, *_ in expected)
        assert all(
            row[f"n_{pii_type}"] == counts[pii_type] for pii_type in REFERENCE_DETECTORS
        )
        assert not detect_entities(row.text)
    assert any(row.n_term for row in results_by_id.values())
    assert_no_python_udfs(written_plans)


def test_handles_ambiguous_matches_and_edge_cases(spark):
    texts = [
        "🙂é a@b.c_d@e.f x@y @z.org a@b@c.de ..a@b.c.",
        "1.2.3.4.5.6.7.8 256.1.1.1.1 0001.02.3.255 1.2.3",
        "4111 1111 1111 1111, 4111-1111-1111-1112, 1 4111111111111111, 4111  1111",
        "+1 (555) 555-0100) +12345678 +4222222222222 ++49.30.5550100-",
        "1 " * 20_000 + "a@" + "b." * 20_000 + "c",
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    results = check_and_collect_results(
        sanitise(documents(spark, rows)), "spans", "text"
    )
    assert Counter(
        (doc_id, tuple(tuple(span.values())[:3] for span in spans))
        for doc_id, spans, _ in results
    ) == Counter((doc_id, detect_entities(text)) for doc_id, text in rows)
    masked_texts = {doc_id: text for doc_id, _, text in results}
    assert masked_texts[3] == "[PHONE]) +12345678 [PHONE] +[PHONE]-"
    assert (masked_texts[900], masked_texts[901]) == (None, "")
    assert sanitise(documents(spark, [])).collect() == []


def test_quasi_identifiers_are_generalised_or_removed(spark):
    filler = generate_text(1, 60)
    texts = [
        f"the harpist of Zyxville is Ann@example.org {filler} harpist",
        "ann@example.org, the Zyxville harpist, once",
        "a harpist with malaria takes quinine",
        "quinine helps with malaria",
        *(f"the harbour of x{i} is with quiet" for i in range(96)),
    ]
    detectors = [*DETECTORS, Detector("illness", "malaria")]
    docs_df = documents(spark, enumerate(texts))
    masked_df = sanitise(docs_df, max_disclosure=0.85, detectors=detectors)
    # Disclosure of the email address by "harpist": log(100 * 2 / (2 * 3)) / log(100 / 2) = 0.896.
    assert [
        text
        for _, _, text in sorted(check_and_collect_results(masked_df, "spans", "text"))
    ] == [
        f"the har* of [REMOVED] is [EMAIL] {filler} har*",
        "[EMAIL], the [REMOVED] har*, once",
        "a harpist with [ILLNESS] takes qui*",
        "qui* helps with [ILLNESS]",
        *texts[4:],
    ]
    default_result = sanitise(docs_df).filter("doc_id = 1").first()
    assert default_result.text == "[EMAIL], the [REMOVED] harpist, once"


def test_quasi_identifiers_are_masked_regardless_of_distance_to_entity(spark):
    letters = [f"Dear Zyx, {generate_text(i, 80)} from a@example.org" for i in range(2)]
    duplicate_row = (2, f"Dear Qov, {'from ' * 80}b@example.net")
    non_pii_rows = [(i, f"Dear x{i}, from me") for i in range(3, 99)]
    docs_df = documents(
        spark, [*enumerate(letters), duplicate_row, duplicate_row, *non_pii_rows]
    )
    masked_texts = {
        doc_id: text
        for doc_id, _, text in check_and_collect_results(
            sanitise(docs_df), "spans", "text"
        )
    }
    assert masked_texts == {
        **{i: f"Dear [REMOVED], {generate_text(i, 80)} from [EMAIL]" for i in range(2)},
        2: f"Dear [REMOVED], {'from ' * 80}[EMAIL]",
        **dict(non_pii_rows),
    }
