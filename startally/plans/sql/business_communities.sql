WITH RECURSIVE labelled AS (
    SELECT DISTINCT 0 AS iteration, business_id, business_id AS label FROM links
    UNION ALL
    SELECT iteration + 1, business_id, label
    FROM links JOIN (
        SELECT iteration, user_id, label FROM links JOIN labelled USING (business_id) WHERE iteration < 5
        GROUP BY iteration, user_id, label
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, label) = 1
    ) USING (user_id)
    GROUP BY iteration, business_id, label
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY count(*) DESC, label) = 1
)
SELECT business_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labelled WHERE iteration = 5
