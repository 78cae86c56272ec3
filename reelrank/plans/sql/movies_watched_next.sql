-- Each viewer's views in order, and the number of viewers of every step.
WITH views AS (
  SELECT DISTINCT view_id, user_id, movie_id, viewed_at FROM movie_views
  WHERE user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)
), steps AS (
  SELECT user_id, movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY viewed_at, view_id) AS next_movie_id FROM views
), counts AS (
  SELECT movie_id, next_movie_id, count(DISTINCT user_id) AS n_viewers
  FROM steps WHERE movie_id <> next_movie_id GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY n_viewers DESC, next_movie_id) AS rank FROM counts
)
SELECT r.movie_id, rank::INT AS rank, next_movie_id, title AS next_title, n_viewers
FROM ranked r JOIN movies m ON m.movie_id = next_movie_id WHERE rank <= 10
