SELECT business_id, full_address, categories, avg_rating FROM top_details
