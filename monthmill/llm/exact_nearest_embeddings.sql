SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY cosine DESC, v.vec_id)::INTEGER AS rank,
       v.vec_id, cosine AS score
FROM embeddings q, embeddings v,
     LATERAL (SELECT list_cosine_similarity(q.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS cosine)
WHERE q.vec_id % 50 = 0 AND v.vec_id <> q.vec_id
QUALIFY rank <= 5
