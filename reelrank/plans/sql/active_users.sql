-- Users with strictly more rows than 500 and than 100.
WITH counts AS (SELECT user_id, count(*) AS n_ratings FROM movie_ratings GROUP BY user_id)
SELECT t.threshold::INT AS threshold, c.user_id, c.n_ratings
FROM counts c JOIN (VALUES (500), (100)) AS t(threshold) ON c.n_ratings > t.threshold
