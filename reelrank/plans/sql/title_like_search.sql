-- Fragments used as LIKE '%fragment%' patterns with no escape character.
WITH frags AS (SELECT DISTINCT request_id, unnest(fragments) AS fragment FROM favourite_lists)
SELECT DISTINCT f.request_id, m.movie_id
FROM frags f JOIN movies m ON f.fragment IS NOT NULL AND m.title LIKE '%' || f.fragment || '%'
