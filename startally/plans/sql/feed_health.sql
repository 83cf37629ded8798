WITH arrivals AS (
    SELECT received_at, epoch_us(received_at) - epoch_us(reviewed_at) AS delay,
           review_id <> '' AND business_id IS NOT NULL AND isfinite(stars) AND reviewed_at IS NOT NULL AS usable,
           row_number() OVER (
               PARTITION BY review_id, user_id, business_id, stars, reviewed_at ORDER BY received_at
           ) AS attempt
    FROM review_feed
)
SELECT make_timestamp(epoch_us(received_at))::DATE AS day, count(*) AS n_deliveries,
       count(*) FILTER (usable IS NOT TRUE) AS n_unusable, count(*) FILTER (delay > 72 * 3600000000) AS n_late,
       count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (attempt > 1) AS n_redelivered
FROM arrivals GROUP BY day
