-- Distinct movies each requested user rated in valid rows.
WITH valid AS (
  SELECT * FROM movie_ratings
  WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
    AND user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND movie_id IN (SELECT movie_id FROM movies)
)
SELECT DISTINCT q.query_id, v.movie_id FROM user_queries q JOIN valid v ON v.user_id = q.user_id
