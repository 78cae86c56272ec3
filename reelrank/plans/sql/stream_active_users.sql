-- The event that took each user past 100 events, in arrival order, and the final count.
WITH ev AS (SELECT user_id, movie_id, rated_at, min(ingested_at) AS first_at
            FROM movie_ratings GROUP BY user_id, movie_id, rated_at),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_at, rated_at, movie_id) AS rn,
                  count(*) OVER (PARTITION BY user_id) AS n_events FROM ev)
SELECT user_id, first_at AS activated_at, n_events FROM ranked WHERE rn = 101
