SELECT user_id, stars FROM reviews SEMI JOIN stanford_ids USING (business_id)
