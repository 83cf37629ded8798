SELECT f.delivery_id, f.business_id,
       CASE WHEN c.change_type = 'delete' THEN 'closed'
            WHEN c.change_type = 'upsert' OR l.business_id IS NOT NULL THEN 'open' ELSE 'unknown' END AS status,
       CASE WHEN c.change_type = 'upsert' THEN c.full_address
            WHEN c.change_type IS NULL THEN l.full_address END AS full_address
FROM review_feed f
LEFT JOIN valid_changes c ON c.business_id = f.business_id AND c.changed_at <= f.reviewed_at
LEFT JOIN listings l ON l.business_id = f.business_id
WHERE f.business_id IS NOT NULL AND f.reviewed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.delivery_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1
