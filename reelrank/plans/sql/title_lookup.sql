-- Each title request resolved by case-insensitive equality, lowest id winning.
SELECT t.query_id, t.title, min(c.movie_id) AS movie_id, count(c.movie_id)::INT AS n_matches
FROM title_queries t LEFT JOIN movie_content c ON lower(c.original_title) = lower(t.title)
GROUP BY t.query_id, t.title
