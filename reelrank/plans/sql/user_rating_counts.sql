-- Rows per user, every row counting.
SELECT user_id, count(*) AS n_ratings FROM movie_ratings GROUP BY user_id
