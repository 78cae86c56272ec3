-- New users' rating rows: every favourite at the highest valid rating.
WITH frags AS (
  SELECT DISTINCT request_id, unnest(fragments) AS fragment FROM favourite_lists
), fav AS (
  SELECT DISTINCT f.request_id, m.movie_id FROM frags f JOIN movies m
    ON f.fragment IS NOT NULL AND f.fragment <> '' AND contains(m.title, f.fragment)
), valid AS (
  SELECT * FROM movie_ratings
  WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
    AND user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND movie_id IN (SELECT movie_id FROM movies)
), ids AS (
  SELECT request_id, (SELECT max(user_id) FROM valid) + row_number() OVER (ORDER BY request_id) AS new_user_id
  FROM favourite_lists
)
SELECT f.request_id, i.new_user_id AS user_id, f.movie_id, (SELECT max(rating) FROM valid) AS rating
FROM fav f JOIN ids i USING (request_id)
