WITH stored AS (
    SELECT business_id, max([coalesce(full_address, ''), coalesce(categories, '')]) AS was
    FROM businesses WHERE business_id IS NOT NULL GROUP BY business_id
), dumped AS (
    SELECT business_id, max([full_address, categories]) AS now FROM parsed_businesses GROUP BY business_id
)
SELECT business_id,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
            WHEN was[1] = now[1] THEN 'categories' WHEN was[2] = now[2] THEN 'address' ELSE 'both' END AS difference,
       was[1] AS old_address, was[2] AS old_categories, now[1] AS new_address, now[2] AS new_categories
FROM stored FULL JOIN dumped USING (business_id)
WHERE was IS DISTINCT FROM now
