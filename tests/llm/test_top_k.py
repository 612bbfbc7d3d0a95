import math
import random
from operator import mul

import duckdb
import numpy as np

from tallyard.llm.queries import nearest_vectors
from tallyard.llm.sql import NEAREST_VECTORS
from tallyard.llm.top_k import SortedLists, quantise, top_k_search
from tests.comparing import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, score string"


def test_sample_matches_sql_reference(spark, sample):
    with duckdb.connect() as conn:
        conn.execute(f"create view embeddings as from '{sample}/embeddings.parquet'")
        expected = conn.sql(NEAREST_VECTORS).fetchall()
    result_df = nearest_vectors(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result_df.collect(), expected)


def test_multi_block_search_handles_ties_and_invalid_vectors(spark):
    rng = random.Random(1)
    valid = {
        n: [rng.randint(-2, 2) / 256 for _ in range(rng.randint(0, 3))]
        for n in range(120)
    }
    invalid = [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf]]
    rows = [*valid.items(), (7, valid[7]), (None, [1.0]), *enumerate(invalid, 200)]
    vectors_df = quantise(
        spark.createDataFrame([(*row, "mine") for row in rows], EMBEDDINGS_SCHEMA)
    )
    expected = []
    for query_id, query in valid.items():
        scores = {
            n: round(sum(map(mul, query, vector)) * 256**2)
            for n, vector in valid.items()
        }
        top_ids = sorted(valid.keys() - {query_id}, key=lambda n: (-scores[n], n))[:5]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    assert_same_rows(
        top_k_search(vectors_df, vectors_df, block_rows=50).collect(), expected
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = quantise(
        spark.createDataFrame([(1, [0.5], ""), (2, [-0.001], "")], EMBEDDINGS_SCHEMA)
    )
    assert_same_rows(
        top_k_search(vectors_df, vectors_df).collect(),
        [(1, 1, 2, -128), (2, 1, 1, -128)],
    )
    assert top_k_search(vectors_df, vectors_df.limit(0)).collect() == []
    assert top_k_search(vectors_df.limit(0), vectors_df).collect() == []


def test_large_components_score_exactly_or_saturate_on_overflow(spark):
    rows = [(1, [2.0**40, 2.0**40, 1.0]), (2, [2.0**40, -(2.0**40), 1.0]), (3, [1e30])]
    vectors_df = quantise(
        spark.createDataFrame([(*row, "") for row in rows], EMBEDDINGS_SCHEMA)
    )
    results = top_k_search(vectors_df.filter("vec_id = 1"), vectors_df).collect()
    assert_same_rows(results, [(1, 1, 3, 2**63 - 1), (1, 2, 2, 256**2)])


def test_search_terminates_early_at_threshold():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    query = np.array([3, -2, 1])
    _, scores, num_scored = SortedLists(np.arange(len(vectors)), vectors).search(
        query, -1, 5
    )
    assert scores.tolist() == sorted((vectors @ query).tolist(), reverse=True)[:5]
    assert num_scored < len(vectors) / 3
