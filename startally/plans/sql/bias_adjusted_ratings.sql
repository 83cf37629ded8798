WITH RECURSIVE centered AS (
    SELECT user_id, business_id, stars, avg(stars) OVER () AS mean FROM attributed_reviews
), offsets AS (
    SELECT 1 AS iteration, business_id, sum(stars - mean) / (count(*) + 5) AS shift FROM centered GROUP BY business_id
    UNION ALL
    SELECT iteration + 1, business_id, sum(stars - mean - user_shift) / (count(*) + 5)
    FROM centered JOIN (
        SELECT iteration, user_id, sum(stars - mean - shift) / (count(*) + 5) AS user_shift
        FROM centered JOIN offsets USING (business_id) WHERE iteration < 10 GROUP BY iteration, user_id
    ) USING (user_id)
    GROUP BY iteration, business_id
)
SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_rating, any_value(mean + shift) AS adjusted_rating
FROM centered JOIN offsets USING (business_id) WHERE iteration = 10 GROUP BY business_id
