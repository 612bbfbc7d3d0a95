"""Column expressions that use only built-in Spark functions, avoiding Python UDF overhead."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(*column_names: str) -> Column:
    """Return true if no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, [col(name).isNotNull() for name in column_names], lit(True))
