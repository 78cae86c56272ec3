-- A lossless round trip returns the catalog unchanged.
SELECT movie_id, original_title, cast_names, genres, plot FROM movie_content
