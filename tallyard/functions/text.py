"""Free-text cleaning and normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    lit,
    lower,
    ltrim,
    nullif,
    replace,
    sort_array,
    transform,
    trim,
)

from tallyard.functions import ColumnOrName


def clean(text: ColumnOrName) -> Column:
    """Lowercase and trim spaces, preserving tabs, non-breaking spaces and accents."""
    return trim(lower(text))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def strip_leading(text: ColumnOrName, characters: str) -> Column:
    """Remove all leading characters that appear in ``characters``."""
    return ltrim(text, lit(characters))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def clean_tag(tag: ColumnOrName) -> Column:
    """Remove double quotes and surrounding spaces from a tag, preserving case."""
    return trim(replace(tag, lit('"'), lit("")))


def normalise_tags(tags: ColumnOrName) -> Column:
    """Return sorted, distinct, non-empty lowercase tags, or an empty array for null input."""
    cleaned_tags = transform(coalesce(tags, array()), lambda tag: lower(clean_tag(tag)))
    return sort_array(array_except(cleaned_tags, array(lit(""), lit(None))))
