SELECT review_id, user_id, business_id, stars, stars_raw FROM parsed_reviews
