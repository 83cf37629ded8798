SELECT business_id, make_timestamp(epoch_us(reviewed_at))::DATE AS day, count(*) AS n_ratings, avg(stars) AS avg_rating
FROM on_time_reviews WHERE business_id IS NOT NULL AND isfinite(stars) GROUP BY ALL
