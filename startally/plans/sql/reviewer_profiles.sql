WITH compared AS (
    SELECT *, avg(stars) OVER (
        PARTITION BY business_id ORDER BY user_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS consensus
    FROM attributed_reviews
)
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses, avg(stars) AS avg_stars,
       avg(consensus) AS avg_consensus,
       count(*) FILTER (stars > consensus) AS n_above, count(*) FILTER (stars < consensus) AS n_below
FROM compared GROUP BY user_id
