"""Tests comparing JSON extraction with Python's parser. The malformed payloads are synthetic."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyard.operators.payloads import (
    json_type,
    may_contain_text,
    explode_payload_entries,
    with_payload_fields,
)
from tallyard.sources.readers import literal_table
from tests.comparing import get_physical_plan, collect_rows

NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"event"',
    '[{"event":"a"}]',
    '{"event":"a"',
    '{"event":"a",}',
    '{"event":"a"} junk',
    '{"event":"a"}}',
    '{"event":"a"}]',
    '{"event":"a"},{"event":"b"}',
    '{"event":"a"},{"event":"b"}]',
    '{"event":"search"},{"_end_of_payload":""}]} junk',
    "{'event':'a'}",
    '{event:"a"}',
    '{"event":[,],"other":1}',
    '{"event":NaN}',
    '{"event":01}',
    '{"event":"tab\there"}',
    '{"event":"\\q"}',
    '{"event":"a"} // note',
]

_words = st.sampled_from(["event", "Event", "a", "é😀", 'q"\\', "", " "])
_values = st.recursive(
    st.none() | st.booleans() | st.integers() | _words,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(_words, inner, max_size=2),
    max_leaves=4,
)


@st.composite
def damaged_payloads(draw) -> str:
    content = draw(st.dictionaries(_words, _values, max_size=3))
    text = json.dumps(
        content, ensure_ascii=False, indent=draw(st.sampled_from([None, 1]))
    )
    offset = draw(st.integers(0, len(text)))
    inserted = draw(st.sampled_from(["", "", ",", "]", "}", '"', " ", "x"]))
    return (
        text[:offset] + inserted + text[offset + draw(st.sampled_from([0, 0, 1, 99])) :]
    )


def make_payloads_df(spark, texts):
    return literal_table(spark, "payload string", [(text,) for text in texts])


def test_malformed_and_non_object_payloads_yield_no_fields(spark):
    parsed_df = with_payload_fields(
        make_payloads_df(spark, NON_OBJECT_PAYLOADS), "payload", ["event"]
    )
    assert collect_rows(parsed_df) == [
        (text, None, False) for text in NON_OBJECT_PAYLOADS
    ]
    assert explode_payload_entries(
        make_payloads_df(spark, NON_OBJECT_PAYLOADS), "payload", "key", "value"
    ).isEmpty()


def test_extracts_values_as_strings(spark):
    expected = {
        ' {"event" : " A\\u00e9\\n" }\n': " Aé\n",
        '{"event":108}': "108",
        '{"event":"null"}': "null",
        '{"event":null}': None,
        '{"Event":"a","cause":{"event":"b"}}': None,
        '{"event":{"b": 1, "a": [true, 2]}}': '{"b":1,"a":[true,2]}',
    }
    parsed_df = with_payload_fields(
        make_payloads_df(spark, expected), "payload", ["event"]
    )
    assert collect_rows(parsed_df) == [
        (text, event, True) for text, event in expected.items()
    ]


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_payloads(), min_size=30, max_size=30))
def test_agrees_with_the_standard_parser(spark, texts):
    for row in with_payload_fields(
        make_payloads_df(spark, texts), "payload", ["event"]
    ).collect():
        try:
            content = json.loads(row.payload)
        except ValueError:
            content = None
        assert row.is_object == isinstance(content, dict)
        event = content.get("event") if row.is_object else None
        assert event == (
            row.event if isinstance(event, str | None) else json.loads(row.event)
        )


def test_number_formats(spark):
    expected = {
        "7": "7",
        "-7": "-7",
        "9" * 50: "9" * 50,
        "2.50": "2.5",
        "1e3": "1000.0",
    }
    df = literal_table(
        spark, "form string, text string", [(n, f'{{"n":{n}}}') for n in expected]
    )
    assert (
        dict(with_payload_fields(df, "text", ["n"])["form", "n"].collect()) == expected
    )


def test_explodes_entries_and_infers_json_types(spark):
    text = '{"a":"1","b":1,"c":1.5e300,"d":false,"e":null,"f":[],"g":{"h":1},"":0.5}'
    entries_df = explode_payload_entries(
        make_payloads_df(spark, [text]), "payload", "key", "value"
    )
    assert dict(entries_df.select("key", json_type(col("value"))).collect()) == {
        "a": "string",
        "b": "number",
        "c": "number",
        "d": "boolean",
        "e": "null",
        "f": "array",
        "g": "object",
        "": "number",
    }


def test_prefilter_keeps_payloads_with_unicode_escapes(spark):
    texts = ['{"event":"search"}', '{"event":"s\\u0065arch"}', '{"event":"checkout"}']
    filtered_df = make_payloads_df(spark, texts).filter(
        may_contain_text("payload", ["search"])
    )
    assert [row.payload for row in filtered_df.collect()] == texts[:2]


def test_prefilter_keeps_payloads_with_two_character_escapes(spark):
    assert (
        make_payloads_df(spark, ['{"event":"a\\/b"}'])
        .filter(may_contain_text("payload", ["a/b"]))
        .count()
    )


def test_field_filters_do_not_reparse_json(spark):
    df = spark.range(3).select(col("id").cast("string").alias("payload"))
    filtered_df = with_payload_fields(df, "payload", ["a", "b"]).filter(
        "a = 'x' and b is not null"
    )
    assert get_physical_plan(filtered_df).count("from_json") == 1
