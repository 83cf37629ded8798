SELECT file_id, review_id, user_id, business_id, stars FROM parsed_reviews
