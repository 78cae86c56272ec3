-- Metadata text: cast names and genres joined by ',' skipping nulls.
SELECT movie_id, concat_ws(',', cast_names, genres) AS combined FROM movie_content
