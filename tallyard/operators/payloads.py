"""Extract fields from JSON payloads using strict, standards-compliant parsing."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    lower,
    schema_of_variant,
    size,
    substring_index,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Spark keeps parsing after an error inside a field; only the corrupt record column reports it.
    "columnNameOfCorruptRecord": "_damaged",
}
# Randomly generated per process so that it cannot collide with payload content.
_END_SENTINEL = f"_{token_hex(8)}"


def with_payload_fields(
    df: DataFrame, payload_col: str, fields: Sequence[str], data_type: str = "string"
) -> DataFrame:
    """Add one column per top-level field, and ``is_object``: whether the payload is a JSON object.

    When read as text, strings are unquoted and other values are compact JSON. A field is null if it
    is missing or JSON null, or if the payload is null, invalid or not an object. Field names are
    case-sensitive. Integers keep all their digits; numbers with a fraction or exponent are parsed
    as floating point, so ``1e3`` becomes ``1000.0``.
    """
    fields_ddl = ",".join(f"`{name}`:{data_type}" for name in [*fields, _END_SENTINEL])
    content = col("_content")
    return _with_parsed_payload(df, payload_col, f"struct<{fields_ddl}>").select(
        *df.columns,
        *[content[name].alias(name) for name in fields],
        content.isNotNull().alias("is_object"),
    )


def explode_payload_entries(
    df: DataFrame, payload_col: str, key: str, value: str
) -> DataFrame:
    """Explode each JSON object payload into one row per top-level entry, with a variant value."""
    parsed = _with_parsed_payload(df, payload_col, "map<string,variant>")
    return parsed.select(*df.columns, explode("_content").alias(key, value))


def may_contain_text(payload_col: str, texts: Sequence[str]) -> Column:
    """Return a cheap prefilter matching every payload that has one of ``texts`` as a JSON string.

    A string either appears literally or uses an escape sequence, so all other rows can skip
    parsing. Identifiers can only use Unicode escapes, which avoids false positives on long payloads
    with many escaped newlines.
    """
    escape = "\\u" if all(text.isidentifier() for text in texts) else "\\"
    return reduce(or_, [col(payload_col).contains(text) for text in [*texts, escape]])


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(type_name.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(type_name))
        .when(type_name != "VOID", "number")
        .otherwise("null")
    )


def _with_parsed_payload(df: DataFrame, payload_col: str, data_type: str) -> DataFrame:
    """Add ``_content``: the payload as a struct or map, or null if it is not a JSON object."""
    # Spark stops parsing after the first value and would accept `{"a": 1} junk`. Wrap the payload
    # in an array ending in a sentinel, which is only reached if the payload is exactly one value.
    wrapped = concat(
        lit('{"_values":['), payload_col, lit(f',{{"{_END_SENTINEL}":""}}]}}')
    )
    parsed = from_json(
        wrapped, f"_values array<{data_type}>, _damaged string", _STRICT_JSON_OPTIONS
    )
    values = col("_parsed._values")
    is_complete = (size(values) == 2) & get(values, 1)[_END_SENTINEL].isNotNull()
    is_valid = is_complete & isnull("_parsed._damaged")
    # The generator blocks predicate pushdown, which would make each filter reparse the payload.
    content = explode(array(when(is_valid, get(values, 0))))
    return df.withColumn("_parsed", parsed).withColumn("_content", content)
