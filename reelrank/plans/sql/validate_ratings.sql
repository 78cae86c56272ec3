-- Every rating-log row with the first failed check, or NULL when valid.
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.ingested_at,
       CASE WHEN r.rating IS NULL THEN 'null_rating'
            WHEN NOT (r.rating BETWEEN 0.5 AND 5.0 AND r.rating * 2 = floor(r.rating * 2)) THEN 'bad_rating'
            WHEN NOT (r.user_id BETWEEN 1 AND 2147483647) THEN 'bad_user_id'
            WHEN NOT (r.movie_id BETWEEN 1 AND 2147483647) THEN 'bad_movie_id'
            WHEN r.movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
       END AS reason
FROM movie_ratings r
