"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = "doc version key found row others _key0 _found0 first size score spans kept rows".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t\n"),
        (None, generate_text(90, 70)),
        (903, generate_text(90, 70)),
        (904, generate_text(91, 70)),
        (904, generate_text(91, 70)),
        (905, generate_text(92, 20)),
        (905, "größer 世界 🙂 " + generate_text(93, 20)),
        (906, generate_text(94, 30_000)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], **extra_columns: list
) -> DataFrame:
    """Build a DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS`` and any extra columns."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["mine"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns))


def check_and_collect_results(
    result_df: DataFrame, *output_columns: str
) -> list[tuple]:
    """Assert that pass-through columns are intact and return ``doc_id`` and ``output_columns``."""
    rows = result_df.toArrow().to_pylist()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in output_columns
    )
    return [tuple(row[name] for name in ("doc_id", *output_columns)) for row in rows]


def read_source_table(source: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def read_documents(source: str) -> list[Document]:
    return [(row["doc_id"], row["text"]) for row in read_source_table(source)]


def sort_by_id(rows: Iterable[Document]) -> list[Document]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))


def assert_no_python_udfs(plans: list[str]) -> None:
    assert plans and not any(
        marker in plan for plan in plans for marker in ("Python", "InArrow")
    )
