-- Every catalog movie ranked by its number of current ratings.
WITH valid AS (
  SELECT * FROM movie_ratings
  WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
    AND user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND movie_id IN (SELECT movie_id FROM movies)
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                 ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn FROM valid) WHERE rn = 1
), pop AS (
  SELECT m.movie_id, m.title, count(c.user_id) AS n_ratings, avg(c.rating) AS mean_rating,
         (row_number() OVER (ORDER BY count(c.user_id) DESC, m.movie_id))::INT AS popularity_rank
  FROM movies m LEFT JOIN cur c USING (movie_id) GROUP BY m.movie_id, m.title
)
SELECT movie_id, title, n_ratings, mean_rating, popularity_rank FROM pop
