"""Queries that run each operator on a full table in a source directory with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallyard.llm.corpus import text_bytes
from tallyard.llm.decontamination import find_contamination
from tallyard.llm.language import identify_language, train_language_model
from tallyard.llm.line_dedup import dedup_lines
from tallyard.llm.mixing import plan_mix
from tallyard.llm.passages import remove_repeated_passages
from tallyard.llm.pii import DETECTORS, TERM_KIND, sanitise
from tallyard.llm.repeats import remove_repeats
from tallyard.llm.simhash import simhash_groups
from tallyard.llm.token_counts import count_tokens
from tallyard.llm.top_k import quantise, top_k_search
from tallyard.sources.readers import repartition_small_table

# Weights are assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    return repartition_small_table(spark.read.parquet(f"{source}/{table}.parquet"))


def token_counts(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Count tokens per document and per line. The default vocabulary is read from TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    counts = count_tokens(read_corpus_table(spark, source), vocabulary)
    return counts.select("doc_id", "n_tokens", "n_crossing", "sections")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Plan how many words to sample per document, preserving corpus size and language distribution."""
    mix_plan = plan_mix(
        read_corpus_table(spark, source), SOURCE_WEIGHTS, preserve=["lang"]
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII counts by kind, spans as ``kind:start:end``, and masked text.

    ``base_sha256`` is a hash of the detector spans only, excluding revealing terms.
    """
    kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return sanitise(read_corpus_table(spark, source)).select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(TERM_KIND),
        "text",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of two.
    """
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return simhash_groups(read_corpus_table(spark, source)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that match an earlier line exactly or within an edit distance of one."""
    deduplicated = dedup_lines(read_corpus_table(spark, source))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector ID divisible by 50."""
    vectors = quantise(read_corpus_table(spark, source, "embeddings"))
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents containing benchmark items, verbatim or with changed values, and list the items."""
    benchmark = read_corpus_table(spark, source, "benchmark")
    contamination = find_contamination(read_corpus_table(spark, source), benchmark)
    return contamination.select("doc_id", "contaminated", "leaks")


def exact_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of what remains."""
    n_bytes = length(text_bytes()).cast("bigint")
    return remove_repeats(read_corpus_table(spark, source)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` third."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    documents = read_corpus_table(spark, source).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages that are near-duplicates of text in earlier documents."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, source))
    n_passages = size("passages").cast("bigint").alias("n_passages")
    return cleaned.select("doc_id", n_passages, "passages", "text")
