WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', reviewed_at)::DATE AS month
    FROM review_feed WHERE user_id <> '' AND reviewed_at IS NOT NULL
), members AS (
    SELECT user_id, min(month) AS cohort_month,
           NOT EXISTS (FROM reviews WHERE reviews.user_id = active.user_id) AS newcomer
    FROM active GROUP BY user_id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, newcomer) AS cohort_size FROM members
)
SELECT cohort_month, newcomer, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       count(*) AS n_active, count(*) / cohort_size AS share_active
FROM active JOIN sized USING (user_id) GROUP BY cohort_month, newcomer, month, cohort_size
