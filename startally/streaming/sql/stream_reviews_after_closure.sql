SELECT change_id, delivery_id, business_id, review_id, changed_at, reviewed_at
FROM valid_changes JOIN review_feed USING (business_id)
WHERE change_type = 'delete' AND epoch_us(reviewed_at) - epoch_us(changed_at) BETWEEN 1 AND 720 * 3600000000
