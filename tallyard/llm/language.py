"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tallyard.llm.batches import batch_by_size, values
from tallyard.llm.corpus import with_struct_fields

UNDETERMINED = "und"

# The matrix is broadcast, so languages times buckets may not exceed this (128 MB).
MAX_MODEL_CELLS = 2**24

_CHARS_PER_BATCH = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihoods`` has a row per language and a column per hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest: int
    bits: int


def train_language_model(
    training_data: DataFrame, max_ngram: int = 3, bits: int = 16, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the rows with non-null ``text`` and ``lang``, without deduplicating them.

    N-grams of 1 to ``max_ngram`` lowercased characters are hashed into ``2 ** bits`` buckets. Each
    task pre-aggregates its counts, so a dominant language causes no skew. Buckets unseen in
    training do not affect any language's score. Empty input gives a model with no languages.
    """
    examples = training_data.select(col("lang").cast("string"), "text").dropna()
    max_languages = MAX_MODEL_CELLS >> bits
    docs_per_language = dict(
        sorted(examples.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"over {max_languages} languages do not fit {bits} bits of buckets; use fewer bits"
        )
    languages = list(docs_per_language)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(2**bits + 1, np.int64))
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                texts = values(batch["text"].filter(pc.equal(batch["lang"], language)))
                for _, _, buckets in _sparse_ngrams(texts, max_ngram, bits):
                    totals[language.as_py()] += np.bincount(
                        buckets, minlength=2**bits + 1
                    )
        for language, total in totals.items():
            seen = np.flatnonzero(total[:-1])
            cells = (languages.index(language) << bits) + seen
            yield pa.record_batch({"cell": cells, "n": total[seen]})

    partial_counts = examples.mapInArrow(count_ngrams, "cell bigint, n bigint")
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), 2**bits))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()

    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    counts[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    doc_counts = np.array(list(docs_per_language.values()), float)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), counts, max_ngram, bits
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its probability ``score``.

    Reads only the ``text`` column and needs no shuffle. Ties go to the language that sorts first.
    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    model has no languages.
    """
    # Add a column of zeros for the padding bucket, which represents no n-gram.
    matrix = np.pad(model.log_likelihoods, ((0, 0), (0, 1)))
    broadcast_matrix = documents.sparkSession.sparkContext.broadcast(matrix)
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors
    max_ngram, bits = model.longest, model.bits

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if len(log_priors):
            log_joint = np.tile(log_priors, (len(texts), 1))
            for text_indices, starts, buckets in _sparse_ngrams(
                values(texts), max_ngram, bits
            ):
                sums = [
                    np.add.reduceat(weights.take(buckets), starts)
                    for weights in broadcast_matrix.value
                ]
                np.add.at(log_joint, text_indices, np.transpose(sums))
            is_valid = has_letters.to_numpy(zero_copy_only=False)
            log_joint = log_joint[is_valid]
            label_ids[is_valid] = log_joint.argmax(axis=1)
            score[is_valid] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        columns = [pa.array(labels[label_ids], pa.string()), pa.array(score)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a downstream filter.
    return with_struct_fields(documents, predict.asNondeterministic()("text"))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Run ``identify_language`` and keep rows with a detected language scoring ``min_score`` or more."""
    predictions = identify_language(documents, model)
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )


def _sparse_ngrams(
    texts: Iterable[str | None], max_ngram: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield n-gram batches as compressed sparse rows: text indices, row offsets and hash buckets.

    Long texts are split across several rows, which overlap so that no n-gram is lost.
    """
    overlap = max_ngram - 1
    padded = (f" {(text or '').lower()}{' ' * overlap}" for text in texts)
    chunks = (
        (text_index, text[start : start + _CHARS_PER_BATCH + overlap])
        for text_index, text in enumerate(padded)
        for start in range(0, len(text) - overlap, _CHARS_PER_BATCH)
    )
    for batch in batch_by_size(chunks, lambda chunk: len(chunk[1]), _CHARS_PER_BATCH):
        text_indices, chunk_texts = zip(*batch)
        bounds = np.cumsum([0, *map(len, chunk_texts)])
        code_points = np.frombuffer(
            ("".join(chunk_texts) + " " * overlap).encode("utf-32-le"), np.uint32
        )
        hashes = np.ones(bounds[-1], np.uint32)
        buckets = np.empty((bounds[-1], max_ngram), np.intp)
        for length in range(max_ngram):
            hashes = (
                (hashes ^ (hashes >> 15)) + code_points[length : length + bounds[-1]]
            ) * _HASH_MULTIPLIER
            buckets[:, length] = hashes >> (32 - bits)
        for offset in range(1, max_ngram):
            buckets[bounds[1:] - offset] = 2**bits
        yield np.array(text_indices), bounds[:-1] * max_ngram, buckets.ravel()
