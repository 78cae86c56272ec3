-- Term counts per movie and block, stop words removed.
WITH blocks AS (
  SELECT movie_id, 'meta' AS block, concat_ws(',', cast_names, genres) AS text FROM movie_content
  UNION ALL
  SELECT movie_id, 'plot' AS block, coalesce(plot, '') AS text FROM movie_content
), toks AS (
  SELECT movie_id, block, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM blocks
), terms AS (
  SELECT movie_id, block, term, count(*) AS n FROM toks
  WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY movie_id, block, term
), idf AS (
  SELECT term, ln((1.0 + (SELECT count(*) FROM movie_content)) / (1.0 + count(*))) + 1.0 AS idf
  FROM terms WHERE block = 'plot' GROUP BY term
), plot AS (
  SELECT t.movie_id, t.term, t.n * i.idf AS raw FROM terms t JOIN idf i USING (term) WHERE t.block = 'plot'
), weighted AS (
  SELECT movie_id, 'meta' AS block, term, n::DOUBLE AS weight FROM terms WHERE block = 'meta'
  UNION ALL
  SELECT movie_id, 'plot' AS block, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight FROM plot
), features AS (
  SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY movie_id)) AS norm FROM weighted
), units AS (
  SELECT movie_id, block, term, weight / norm AS u FROM features
)
SELECT movie_id, block, term, n FROM terms
