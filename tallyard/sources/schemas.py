"""Expected column names and types for each source table."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tallyard.functions.dates import timestamp_to_utc_ntz
from tallyard.functions.numbers import parse_grouped_number

SCHEMAS = {
    "customer_data": "customer_id bigint, first_name string, last_name string, email string",
    "customer_address": (
        "address_id bigint, customer_id bigint, street string, customer_city string, "
        "customer_state string, updated_at timestamp_ntz"
    ),
    "customer_survey": "customer_id bigint, tag_id bigint, is_active boolean",
    "supplier_info": (
        "supplier_id bigint, supplier_name string, supplier_city string, supplier_state string"
    ),
    "us_cities": (
        "city_id bigint, city_name string, state_abbr string, "
        "geo_location struct<lon:double,lat:double>"
    ),
    "recipe": "recipe_id string, recipe_name string, tag_list array<string>",
    "recipe_tags": "tag_id bigint, tag_property string",
    "website_activity": (
        "event_id bigint, session_id string, user_id bigint, event_timestamp timestamp_ntz, "
        "event_details string, received_at timestamp_ntz"
    ),
    "session_labels": "label_id bigint, session_id string, label string",
    "app_user": (
        "user_id bigint, created_at timestamp_ntz, confirmed_at timestamp_ntz, "
        "deleted_at timestamp_ntz, is_staff boolean, signup_source string"
    ),
    "event_rollup_table": (
        "user_id bigint, event_date date, created_at timestamp_ntz, event_name string"
    ),
    "hosted_databases": (
        "id bigint, actor_id bigint, state string, created_at timestamp_ntz, "
        "deleted_at timestamp_ntz"
    ),
    "billing": (
        "billing_id bigint, billable_id bigint, billable_type string, plan string, "
        "updated_at timestamp_ntz, synced_at timestamp_ntz"
    ),
    "customer": "c_custkey bigint, c_mktsegment string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz, "
        "o_orderpriority string"
    ),
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double",
}

# Maps each declared type to the compatible source types that are cast to it.
_CASTABLE = {
    LongType(): IntegralType,
    DoubleType(): NumericType,
    TimestampNTZType(): DateType,
    DateType(): TimestampNTZType,
}
# Key and price columns that are exported as strings with thousands separators.
GROUPED_NUMBER_COLUMNS = frozenset(
    "c_custkey o_orderkey o_custkey o_totalprice l_orderkey l_partkey l_extendedprice".split()
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


@cache
def parse_schema(columns: str) -> StructType:
    return StructType.fromDDL(columns)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``, dropping any extra columns.

    Raises a single ``SchemaError`` listing every missing or incompatible column.
    """
    if df.schema.simpleString() == parse_schema(SCHEMAS[table]).simpleString():
        return df
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    columns, errors = [], []
    for field in parse_schema(SCHEMAS[table]):
        name = field.name
        declared = field.dataType
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"{name} is missing")
        elif actual.simpleString() == declared.simpleString():
            columns.append(name)
        elif name in GROUPED_NUMBER_COLUMNS and isinstance(actual, StringType):
            columns.append(_parse_number(name, declared).alias(name))
        elif (
            converted := _cast_to_declared_type(col(name), actual, declared)
        ) is not None:
            columns.append(converted.alias(name))
        else:
            errors.append(
                f"{name} is {actual.simpleString()}, not {declared.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))
    return df.select(*columns)


def _parse_number(col_name: str, declared: DataType) -> Column:
    """Parse a numeric string. Blanks become null; invalid values raise to avoid losing rows."""
    parse_error = raise_error(concat(lit(f"{col_name} holds no number: "), col_name))
    number = parse_grouped_number(col_name, declared.simpleString())
    return when(trim(col_name) != "", coalesce(number, parse_error))


def _cast_to_declared_type(
    column: Column, actual: DataType, declared: DataType
) -> Column | None:
    if isinstance(actual, _CASTABLE.get(declared, ())):
        return column.cast(declared)
    if isinstance(actual, TimestampType) and declared == TimestampNTZType():
        return timestamp_to_utc_ntz(column)
    if isinstance(actual, (StringType, VariantType)) and isinstance(
        declared, ArrayType
    ):
        return from_json(column.cast("string"), declared)
    return None
