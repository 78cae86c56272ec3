-- Rows that arrived more than a day after the rating, with the delay in days.
SELECT user_id, movie_id, rating, rated_at, ingested_at,
       (epoch_us(ingested_at) - epoch_us(rated_at)) / 86400000000.0 AS delay_days
FROM movie_ratings
WHERE epoch_us(ingested_at) - epoch_us(rated_at) > 86400000000
