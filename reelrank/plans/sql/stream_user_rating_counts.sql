-- Distinct rating events per user, each counted once whatever its redeliveries.
WITH ev AS (SELECT user_id, movie_id, rated_at, min(ingested_at) AS first_at
            FROM movie_ratings GROUP BY user_id, movie_id, rated_at)
SELECT user_id, count(*) AS n_events, max(rated_at) AS last_rated_at FROM ev GROUP BY user_id
