-- 'found' when a requested user has a valid row.
WITH valid AS (
  SELECT * FROM movie_ratings
  WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
    AND user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND movie_id IN (SELECT movie_id FROM movies)
)
SELECT query_id, CASE WHEN user_id IN (SELECT user_id FROM valid) THEN 'found' ELSE 'User not found' END AS status
FROM user_queries
