SELECT business_id, 'rating' AS source, avg_rating, NULL AS full_address, NULL AS categories FROM means
UNION ALL
SELECT business_id, 'details', NULL, full_address, categories FROM businesses
