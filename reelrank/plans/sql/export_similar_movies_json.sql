-- Brute force similar movies as serving records.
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
), q AS (
  SELECT t.query_id, min(c.movie_id) AS qid FROM title_queries t
  JOIN movie_content c ON lower(c.original_title) = lower(t.title) AND t.title <> ''
  GROUP BY t.query_id
), pos AS (
  SELECT a.movie_id AS qid, b.movie_id AS mid, sum(a.u * b.u) AS dot
  FROM units a JOIN units b USING (block, term)
  WHERE a.movie_id IN (SELECT qid FROM q) GROUP BY a.movie_id, b.movie_id
), every_pair AS (
  SELECT q.query_id, q.qid, c.movie_id AS mid, round(coalesce(p.dot, 0.0), 6) AS score
  FROM q CROSS JOIN movie_content c LEFT JOIN pos p ON p.qid = q.qid AND p.mid = c.movie_id
  WHERE c.movie_id <> q.qid
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, mid) AS rank FROM every_pair
)
SELECT r.query_id, r.rank::INT AS rank, r.mid AS Movie_Id, lower(c.original_title) AS Name, c.genres AS Genres
FROM ranked r JOIN movie_content c ON c.movie_id = r.mid WHERE r.rank <= 20
