-- The same count over the whole view log at once.
WITH counted AS (
  SELECT date_trunc('week', viewed_at) AS week_start, movie_id, count(DISTINCT view_id) AS n_views
  FROM movie_views WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_views DESC, movie_id) AS rank FROM counted
)
SELECT week_start::TIMESTAMP AS week_start, rank::INT AS rank, movie_id, title, n_views
FROM ranked JOIN movies USING (movie_id) WHERE rank <= 10
