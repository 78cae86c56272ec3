-- Current ratings: valid rows, latest per (user, movie) by rated_at, ingested_at, rating.
WITH valid AS (
  SELECT * FROM movie_ratings
  WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
    AND user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND movie_id IN (SELECT movie_id FROM movies)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
  FROM valid
)
SELECT user_id, movie_id, rating, rated_at, ingested_at AS updated_at FROM ranked WHERE rn = 1
