SELECT business_id, avg_rating FROM means ORDER BY avg_rating DESC, business_id LIMIT 10
