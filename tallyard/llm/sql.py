"""DuckDB equivalents of the queries that can be expressed in SQL."""

NEAREST_VECTORS = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) vector
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored as (
    select q.vec_id query_id, c.vec_id, list_inner_product(q.vector, c.vector)::bigint score
    from vectors q join vectors c on q.vec_id <> c.vec_id
    where q.vec_id % 50 = 0
)
select query_id, (row_number() over best_first)::int as "rank", vec_id, score
from scored
window best_first as (partition by query_id order by score desc, vec_id)
qualify "rank" <= 5
"""
