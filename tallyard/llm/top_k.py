"""Exact top-k inner product search using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2003).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tallyard.sources.scratch import materialize_with_count

_INITIAL_DEPTH = 16
_MAX_SCORE = 2**63 - 1


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` value to ``floor(scale * x)``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return valid_embeddings.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` candidates per query as (``query_id``, ``rank``, ``vec_id``, ``score``).

    Both inputs must come from ``quantise``. Self-matches are excluded and ties are broken by the
    smaller id. If there are fewer than ``k`` candidates, all are returned. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the greatest vector. Components and scores
    that overflow are clamped to the 64-bit range.

    Both sides are hash-partitioned by id into blocks of about ``block_rows`` rows, so large numbers
    of identical vectors do not cause skew. A task searches one candidate block for one query block,
    and nothing is broadcast.
    """
    queries, num_query_blocks = _assign_blocks(queries, "query_block", block_rows)
    candidates, num_blocks = _assign_blocks(candidates, "block", block_rows)

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if query_block.num_rows and candidate_block.num_rows:
            cols = query_block["vector"], candidate_block["vector"]
            dim = max(1, *(pc.max(pc.list_value_length(col)).as_py() for col in cols))
            index = SortedLists(
                candidate_block["vec_id"].to_numpy(), _to_matrix(cols[1], dim)
            )
            for query_id, query in zip(
                query_block["vec_id"].to_numpy(), _to_matrix(cols[0], dim)
            ):
                ids, scores, _ = index.search(query, query_id, k)
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    def replicate(df: DataFrame, block_col: str, count: int):
        replicated = df.withColumn(block_col, explode(sequence(lit(0), lit(count - 1))))
        return replicated.groupBy("query_block", "block")

    paired = replicate(queries, "block", num_blocks).cogroup(
        replicate(candidates, "query_block", num_query_blocks)
    )
    hits = paired.applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """Index over a block of vectors, with row indices sorted by each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._largest = np.abs(vectors.astype(float)).max(axis=0)
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids, their scores and the number of rows scored.

        All lists are scanned in lockstep, descending where the query component is positive and
        ascending otherwise. The inner product of the query and the values at the current depth is
        an upper bound on the score of any unseen row, so the search stops once the k-th score
        exceeds it. Equality is not enough, because an unseen row with a smaller id could still tie.
        """
        directions = (query > 0).astype(np.intp)
        dimensions = np.arange(len(query))
        unseen = self._ids != query_id
        ids = scores = np.empty(0, np.int64)
        depth = num_scored = 0
        while depth < len(unseen):
            rows = self._lists[
                directions, dimensions, depth : max(2 * depth, _INITIAL_DEPTH)
            ]
            depth += rows.shape[1]
            in_batch = np.zeros(len(unseen), bool)
            in_batch[rows] = True
            new_rows = np.flatnonzero(in_batch & unseen)
            unseen[new_rows] = False
            num_scored += len(new_rows)
            ids, scores = _select_top_k(
                np.append(ids, self._ids[new_rows]),
                np.append(scores, self._score(new_rows, query)),
                k,
            )
            bound = math.sumprod(
                self._vectors[rows[:, -1], dimensions].tolist(), query.tolist()
            )
            if not unseen.any() or (
                len(ids) == k and int(scores[-1]) > max(bound, -_MAX_SCORE)
            ):
                break
        return ids, scores, num_scored

    def _score(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self._largest @ np.abs(query.astype(float)) < _MAX_SCORE / 2:
            return self._vectors[rows] @ query
        exact_scores = self._vectors[rows].astype(object) @ query.astype(object)
        return exact_scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    unique = vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    unique, num_rows = materialize_with_count(unique)
    num_blocks = max(1, math.ceil(num_rows / block_rows))
    return (
        unique.withColumn(
            block_col, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )
