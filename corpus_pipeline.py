"""Build a training mix from raw documents in five stages.

Each stage is materialized to the cluster's shared storage and read back by the next, so losing an
executor only recomputes the current stage. See the operators' docstrings for how null, empty and
duplicate rows are handled. Every stage except the last returns the same columns as its input.

    spark-submit corpus_pipeline.py <folder with documents and benchmark> <output folder>
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tallyard.llm.decontamination import find_contamination
from tallyard.llm.language import filter_by_language_score, train_language_model
from tallyard.llm.line_dedup import dedup_lines
from tallyard.llm.mixing import mix_sources
from tallyard.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from tallyard.llm.simhash import drop_near_duplicates
from tallyard.session import build_session
from tallyard.sources.scratch import materialize_with_cleanup


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and filter by language score."""
    model = train_language_model(docs)
    return _apply_to_text(docs, lambda df: filter_by_language_score(df, model))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that become blank as a result."""
    should_keep = (col("n_removed") == 0) | col("text").rlike(r"\S")
    deduped_df = _apply_to_text(docs, lambda df: dedup_lines(df).filter(should_keep))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    is_clean = ~col("contaminated")
    return _apply_to_text(
        docs, lambda df: find_contamination(df, benchmark_df).filter(is_clean)
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; ``copy`` is 1-based."""
    packed_df = docs.select("doc_id", "text", "source", "lang", _pack_other_columns())
    mixed_df = mix_sources(packed_df, SOURCE_WEIGHTS, preserve=["lang"])
    return mixed_df.select(*_unpack_other_columns(docs.drop("copy").columns), "copy")


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``."""

    def apply_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(apply_stages)


def _apply_to_text(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to ``doc_id`` and ``text``, packing other columns to avoid name clashes."""
    return operator(docs.select("doc_id", "text", _pack_other_columns())).select(
        _unpack_other_columns(docs.columns)
    )


def _pack_other_columns() -> Column:
    return struct("*").dropFields("text").alias("others")


def _unpack_other_columns(column_names: list[str]) -> list[Column | str]:
    return [
        name if name == "text" else col("others")[name].alias(name)
        for name in column_names
    ]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixed corpus")
    options = parser.parse_args()
    with build_session("corpus pipeline") as session:
        run(session, options.source).write.parquet(options.output)
