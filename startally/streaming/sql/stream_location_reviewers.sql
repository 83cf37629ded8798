SELECT DISTINCT review_id, user_id, business_id, stars, reviewed_at
FROM review_feed SEMI JOIN stanford_ids USING (business_id) WHERE isfinite(stars)
