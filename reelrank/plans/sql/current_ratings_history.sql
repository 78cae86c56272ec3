-- The current rating of each pair at every time a row arrived; equal neighbours are one period.
WITH valid AS (
  SELECT * FROM movie_ratings
  WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
    AND user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND movie_id IN (SELECT movie_id FROM movies)
), times AS (
  SELECT DISTINCT user_id, movie_id, ingested_at AS at FROM valid
), states AS (
  SELECT t.user_id, t.movie_id, t.at, v.rating, v.rated_at, v.ingested_at
  FROM times t JOIN valid v ON v.user_id = t.user_id AND v.movie_id = t.movie_id AND v.ingested_at <= t.at
  QUALIFY row_number() OVER (PARTITION BY t.user_id, t.movie_id, t.at
                             ORDER BY v.rated_at DESC, v.ingested_at DESC, v.rating DESC) = 1
), starts AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_at, ingested_at AS valid_from FROM states
)
SELECT *, lead(valid_from) OVER (PARTITION BY user_id, movie_id ORDER BY valid_from) AS valid_to FROM starts
