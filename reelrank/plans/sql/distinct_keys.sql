-- Distinct users, rated movies, catalog movies and catalog titles.
SELECT (SELECT count(DISTINCT user_id) FROM movie_ratings) AS n_users,
       (SELECT count(DISTINCT movie_id) FROM movie_ratings) AS n_rated_movies,
       (SELECT count(DISTINCT movie_id) FROM movies) AS n_catalog_movies,
       (SELECT count(DISTINCT title) FROM movies) AS n_titles
