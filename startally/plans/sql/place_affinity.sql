WITH RECURSIVE nodes AS (
    SELECT *, CASE WHEN in_place THEN 1 / count(*) FILTER (in_place) OVER () ELSE 0 END AS restart
    FROM (SELECT business_id, count(*) AS degree, business_id IN (FROM stanford_ids) AS in_place
          FROM links GROUP BY business_id)
), scores AS (
    SELECT 0 AS iteration, business_id, restart AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, business_id, 0.85 * sum(portion) + 0.15 * restart
    FROM links JOIN nodes USING (business_id) JOIN (
        SELECT iteration, user_id, sum(score / degree) / count(*) AS portion
        FROM links JOIN nodes USING (business_id) JOIN scores USING (business_id) WHERE iteration < 10
        GROUP BY iteration, user_id
    ) USING (user_id)
    GROUP BY iteration, business_id, restart
)
SELECT business_id, in_place, score FROM scores JOIN nodes USING (business_id) WHERE iteration = 10
