WITH gaps AS (
    SELECT *, epoch_us(reviewed_at) - epoch_us(lag(reviewed_at) OVER (PARTITION BY user_id ORDER BY reviewed_at)) AS gap
    FROM on_time_reviews WHERE user_id <> '' AND business_id <> ''
), sittings AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_id ORDER BY reviewed_at) AS sitting FROM gaps
)
SELECT user_id, min(reviewed_at) AS session_start, max(reviewed_at) AS session_end,
       count(DISTINCT business_id) AS n_businesses
FROM sittings GROUP BY user_id, sitting
