"""Checksums for comparing table contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, xxhash64


def content_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum string that is sensitive to duplicates."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return concat_ws("/", count("*"), F.sum(row_hash.cast("decimal(38,0)")))
