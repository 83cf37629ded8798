SELECT category, row_number() OVER (PARTITION BY category ORDER BY avg_rating DESC, business_id)::INTEGER AS rank,
       business_id, avg_rating, n_reviews
FROM business_categories JOIN means USING (business_id) QUALIFY rank <= 10
