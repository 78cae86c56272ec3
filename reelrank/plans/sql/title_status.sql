-- 'found' when a title request matches a catalog title case-insensitively.
SELECT t.query_id,
       CASE WHEN EXISTS (SELECT 1 FROM movie_content c WHERE lower(c.original_title) = lower(t.title))
            THEN 'found' ELSE 'Movie not in Database' END AS status
FROM title_queries t
