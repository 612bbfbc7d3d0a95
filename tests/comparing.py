"""Helpers to compare results with DuckDB SQL over the same tables or rows computed in Python."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``source``."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"create view {path.stem} as from '{files}'")
    return connection


def query(source: str, sql: str) -> list[tuple]:
    with connect(source) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, source: str, sql: str) -> None:
    """Assert that the schema and rows match the DuckDB query result, ignoring row order."""
    with connect(source) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records it writes."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> Iterator:
    context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def get_stages_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return (stages.apply(index) for index in range(stages.size()))

    last_stage_id = next((stage.stageId() for stage in get_stages_newest_first()), -1)
    action()
    return takewhile(
        lambda stage: stage.stageId() > last_stage_id, get_stages_newest_first()
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def read_scores(table_path: str) -> dict[str, float | None]:
    return dict(
        duckdb.sql(f"select measure, value from '{table_path}/*.parquet'").fetchall()
    )


def miles(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the haversine distance in miles between two (lon, lat) points."""
    delta_lat = math.radians(b[1] - a[1])
    delta_lon = math.radians(b[0] - a[0])
    cos_lat_product = math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371008.8 * math.asin(math.sqrt(min(haversine, 1))) / 1609


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.5f}" for value in row if isinstance(value, float)]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
