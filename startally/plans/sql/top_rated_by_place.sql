SELECT place, row_number() OVER (PARTITION BY place ORDER BY avg_rating DESC, business_id)::INTEGER AS rank,
       business_id, avg_rating, n_reviews
FROM business_places JOIN means USING (business_id) QUALIFY rank <= 10
