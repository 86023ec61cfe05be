"""Reference queries in DuckDB SQL, used to verify the Spark implementations in tests."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.steps, v.steps)]), 0)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) q
    JOIN vectors v ON v.vec_id != q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 5
"""
