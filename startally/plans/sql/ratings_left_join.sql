SELECT business_id, coalesce(full_address, '') AS full_address, coalesce(categories, '') AS categories, avg_rating
FROM means LEFT JOIN listings USING (business_id)
