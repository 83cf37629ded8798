SELECT review_id, user_id, business_id, stars, reviewed_at, delivery_id, first_reviewed_at FROM current_reviews
