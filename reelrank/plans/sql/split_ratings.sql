-- Current ratings with their seeded md5 bucket and split.
WITH valid AS (
  SELECT * FROM movie_ratings
  WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
    AND user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND movie_id IN (SELECT movie_id FROM movies)
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                 ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn FROM valid) WHERE rn = 1
), b AS (
  SELECT user_id, movie_id, rating,
         (('0x' || substr(md5(concat_ws(':', 99, user_id, movie_id)), 1, 8))::BIGINT % 10)::INT AS bucket
  FROM cur
)
SELECT *, CASE WHEN bucket <= 5 THEN 'train' WHEN bucket <= 7 THEN 'validation' ELSE 'test' END AS split FROM b
