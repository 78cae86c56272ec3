-- Lower-cased titles shared by two or more catalog ids.
SELECT lower(original_title) AS title_key, count(*)::INT AS n_movies,
       list_sort(list(movie_id)) AS movie_ids, min(movie_id) AS resolved_movie_id
FROM movie_content GROUP BY lower(original_title) HAVING count(*) >= 2
