WITH liked AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_liked
    FROM (SELECT DISTINCT user_id, business_id FROM attributed_reviews WHERE stars >= 4)
)
SELECT user_id, category, count(*) AS n_in_category, n_liked
FROM liked JOIN business_categories USING (business_id) GROUP BY user_id, category, n_liked
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
