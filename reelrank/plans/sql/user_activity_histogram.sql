-- Users and rows per power-of-two bucket of rows per user.
WITH counts AS (SELECT user_id, count(*) AS n FROM movie_ratings GROUP BY user_id),
b AS (SELECT floor(log2(n))::INT AS bucket, n FROM counts)
SELECT bucket, (1::BIGINT << bucket) AS min_rows, ((1::BIGINT << (bucket + 1)) - 1) AS max_rows,
       count(*) AS n_users, sum(n)::BIGINT AS n_rows
FROM b GROUP BY bucket
