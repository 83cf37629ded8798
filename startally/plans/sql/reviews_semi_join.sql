SELECT review_id, user_id, business_id, stars FROM reviews SEMI JOIN stanford_ids USING (business_id)
