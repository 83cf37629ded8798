WITH states AS (
    SELECT business_id, changed_at, CASE WHEN change_type = 'upsert' THEN [full_address, categories] END AS listing
    FROM valid_changes QUALIFY row_number() OVER (PARTITION BY business_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL SELECT business_id, NULL, [full_address, categories] FROM listings
), effective AS (
    SELECT * FROM states
    QUALIFY listing IS DISTINCT FROM lag(listing) OVER (PARTITION BY business_id ORDER BY changed_at NULLS FIRST)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY business_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM effective
)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY changed_at NULLS FIRST)::INTEGER AS version,
       listing[1] AS full_address, listing[2] AS categories, changed_at AS valid_from, valid_to
FROM periods WHERE listing IS NOT NULL
