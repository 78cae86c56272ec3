-- Movies rated and catalog movies left, per request of a known user.
WITH valid AS (
  SELECT * FROM movie_ratings
  WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
    AND user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND movie_id IN (SELECT movie_id FROM movies)
), rated AS (SELECT user_id, count(DISTINCT movie_id) AS n_rated FROM valid GROUP BY user_id)
SELECT q.query_id, r.n_rated, (SELECT count(*) FROM movies) - r.n_rated AS n_candidates
FROM user_queries q JOIN rated r ON r.user_id = q.user_id
