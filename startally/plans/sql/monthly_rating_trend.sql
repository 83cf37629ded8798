WITH months AS (
    SELECT business_id, date_trunc('month', make_timestamp(epoch_us(reviewed_at)))::DATE AS month,
           count(*) AS n, sum(stars) AS total
    FROM current_reviews GROUP BY ALL
)
SELECT own.business_id, own.month, own.n AS n_reviews, own.total / own.n AS avg_rating,
       max(past.total / past.n) FILTER (past.month + INTERVAL 1 MONTH = own.month) AS previous_rating,
       sum(past.total) / sum(past.n) AS running_rating
FROM months own JOIN months past ON own.business_id = past.business_id AND past.month <= own.month
GROUP BY ALL
