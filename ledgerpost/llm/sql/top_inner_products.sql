-- The five highest inner products of every fiftieth vector, with all components in steps of 1/256.
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, sum(query.steps * other.steps)::BIGINT AS score
    FROM components AS query
    JOIN components AS other USING (place)
    WHERE query.vec_id % 50 = 0 AND other.vec_id <> query.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
