-- Parsed lines of every delivered file, fields located by header name.
WITH lines AS (
  SELECT file_name, line_number, line, regexp_replace(line, '\r$', '') AS text FROM rating_files
), headers AS (
  SELECT file_name, text AS header, list_transform(string_split(text, ','), lambda x: trim(x, ' ')) AS names
  FROM lines WHERE line_number = 1
), fields AS (
  SELECT l.*, h.header, h.names, len(h.names) AS n_fields, h.names[1] = '' AS has_index,
         list_position(h.names, 'userId') AS pu, list_position(h.names, 'movieId') AS pm,
         list_position(h.names, 'rating') AS pr, list_position(h.names, 'timestamp') AS pt,
         list_transform(string_split(l.text, ','), lambda x: trim(x, ' ')) AS f
  FROM lines l LEFT JOIN headers h USING (file_name)
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(f[pu], '-?[0-9]+') THEN TRY_CAST(f[pu] AS BIGINT) END AS uid,
         CASE WHEN regexp_full_match(f[pm], '-?[0-9]+') THEN TRY_CAST(f[pm] AS BIGINT) END AS mid,
         CASE WHEN regexp_full_match(f[pr], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[pr] AS DOUBLE) END AS rv,
         CASE WHEN pt IS NOT NULL AND regexp_full_match(f[pt], '-?[0-9]+') THEN TRY_CAST(f[pt] AS BIGINT) END AS tv
  FROM fields
), kinds AS (
  SELECT *, CASE WHEN header IS NOT NULL AND text = header THEN 'header'
                 WHEN header IS NOT NULL AND len(f) = n_fields AND pu IS NOT NULL AND pm IS NOT NULL AND pr IS NOT NULL
                      AND uid IS NOT NULL AND mid IS NOT NULL AND rv IS NOT NULL AND isfinite(rv)
                      AND (pt IS NULL OR tv IS NOT NULL) THEN 'parsed'
                 ELSE 'rejected' END AS kind
  FROM typed
)
SELECT file_name, line_number, uid AS user_id, mid AS movie_id, rv AS rating,
       CASE WHEN pt IS NOT NULL THEN make_timestamp(tv * 1000000) END AS rated_at
FROM kinds WHERE kind = 'parsed'
