SELECT business_id, full_address, categories, changed_at FROM valid_changes
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type = 'upsert'
UNION ALL
SELECT business_id, full_address, categories, NULL FROM listings ANTI JOIN valid_changes USING (business_id)
