-- The three catalog rows with the smallest ids.
SELECT row_number() OVER (ORDER BY movie_id)::INT AS rank, movie_id, title, genres
FROM (SELECT * FROM movies ORDER BY movie_id LIMIT 3)
