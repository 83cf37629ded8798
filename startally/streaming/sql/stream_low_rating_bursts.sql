SELECT business_id, to_timestamp((floor(epoch(reviewed_at) / 21600) - slides_back) * 21600) AS window_start,
       count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (stars <= 2) AS n_low
FROM (SELECT *, unnest([0, 1, 2, 3]) AS slides_back FROM on_time_reviews)
WHERE user_id <> '' AND business_id <> '' AND isfinite(stars)
GROUP BY ALL HAVING n_low >= 5 AND 2 * n_low > n_users
