-- Every row of users above each threshold, tagged with the threshold.
WITH counts AS (SELECT user_id, count(*) AS n FROM movie_ratings GROUP BY user_id)
SELECT t.threshold::INT AS threshold, r.user_id, r.movie_id, r.rating, r.rated_at, r.ingested_at
FROM movie_ratings r JOIN counts c USING (user_id)
JOIN (VALUES (500), (100)) AS t(threshold) ON c.n > t.threshold
