-- The true ten nearest embeddings of each query, against which the index's recall is measured.
WITH usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
      AND len([value FOR value IN embedding IF value <> 0]) > 0
), pairs AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_distance(query.vector, other.vector) AS score
    FROM usable AS query JOIN usable AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM pairs
QUALIFY rank <= 10
