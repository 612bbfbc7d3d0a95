"""Text feature extraction and k-means segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    log2,
    xxhash64,
)

from tallyard.operators.skew import shuffle_partitions
from tallyard.sources.scratch import materialize_with_count

_SEED = 1
# K-means converges once no centroid moves further than this; hitting the iteration limit raises.
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_ITERATIONS = 1000
_MAX_VOCAB_SIZE = 2**31 - 1


def k_means_segments(
    df: DataFrame, features_col: str, num_segments: int, weight: str | None = None
) -> DataFrame:
    """Run k-means to convergence and replace ``features_col`` with a 1-based ``segment``."""
    # Initial centroids are sampled by row position, so fix partitioning and order for repeatability.
    id_cols = df.drop(features_col).columns
    partitioned = df.repartition(
        shuffle_partitions(df.sparkSession), xxhash64(*id_cols)
    )
    df, row_count = materialize_with_count(partitioned.sortWithinPartitions(*id_cols))
    if row_count == 0 or num_segments == 1:
        return df.select(*id_cols, lit(1).alias("segment"))
    kmeans = KMeans(
        featuresCol=features_col,
        k=num_segments,
        seed=_SEED,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    model = (kmeans.setWeightCol(weight) if weight else kmeans).fit(df)
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise ArithmeticError(f"k-means did not settle in {_MAX_ITERATIONS} iterations")
    return model.transform(df).select(
        *id_cols, (col("prediction") + 1).alias("segment")
    )


def with_indicator_vector(
    df: DataFrame, terms_col: str, features_col: str
) -> DataFrame:
    """Add a multi-hot encoding of ``terms_col``. Intended for small vocabularies."""
    vectorizer = CountVectorizer(
        inputCol=terms_col, outputCol=features_col, vocabSize=_MAX_VOCAB_SIZE
    )
    return vectorizer.setBinary(True).fit(df).transform(df)


def build_tfidf_profiles(df: DataFrame, key: str, term_col: str) -> DataFrame:
    """Build an L2-normalized TF-IDF vector, ``profile``, for each key.

    Term frequencies are log-scaled so that a hot key cannot produce an oversized profile.
    """
    log_tf = (floor(log2("count")) + 1).cast("int")
    terms = flatten(collect_list(array_repeat(term_col, log_tf))).alias("words")
    docs, doc_count = materialize_with_count(
        df.groupBy(key, term_col).count().groupBy(key).agg(terms)
    )
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="counts", vocabSize=_MAX_VOCAB_SIZE
    )
    vectors = vectorizer.fit(docs).transform(docs)
    if doc_count == 0:
        return vectors.select(key, col("counts").alias("profile"))
    tfidf = IDF(inputCol="counts", outputCol="weights").fit(vectors).transform(vectors)
    return Normalizer(inputCol="weights", outputCol="profile").transform(tfidf)[
        key, "profile"
    ]
