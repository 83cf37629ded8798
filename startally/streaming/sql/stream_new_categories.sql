SELECT place, category, changed_at AS first_seen_at, business_id
FROM valid_changes JOIN list_items USING (categories) JOIN places ON contains(full_address, place)
ANTI JOIN (
    SELECT place, category
    FROM businesses JOIN list_items USING (categories) JOIN places ON contains(full_address, place)
) USING (place, category)
WHERE change_type = 'upsert'
QUALIFY row_number() OVER (PARTITION BY place, category ORDER BY changed_at, change_id) = 1
