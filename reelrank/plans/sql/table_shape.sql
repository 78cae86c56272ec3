-- Row and column counts of the input tables.
SELECT 'movies' AS table_name, (SELECT count(*) FROM movies) AS n_rows, 3 AS n_columns
UNION ALL SELECT 'movie_content', (SELECT count(*) FROM movie_content), 5
UNION ALL SELECT 'movie_ratings', (SELECT count(*) FROM movie_ratings), 5
UNION ALL SELECT 'rating_files', (SELECT count(*) FROM rating_files), 3
UNION ALL SELECT 'title_queries', (SELECT count(*) FROM title_queries), 3
UNION ALL SELECT 'user_queries', (SELECT count(*) FROM user_queries), 4
UNION ALL SELECT 'favourite_lists', (SELECT count(*) FROM favourite_lists), 4
UNION ALL SELECT 'stop_words', (SELECT count(*) FROM stop_words), 1
