-- Per movie id in the catalog or the log: catalog membership and log rows.
WITH ids AS (SELECT movie_id FROM movies UNION SELECT movie_id FROM movie_ratings)
SELECT i.movie_id,
       i.movie_id IN (SELECT movie_id FROM movies) AS in_catalog,
       (SELECT count(*) FROM movie_ratings r WHERE r.movie_id = i.movie_id) AS n_rating_rows
FROM ids i
