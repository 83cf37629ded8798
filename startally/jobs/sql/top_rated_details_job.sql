SELECT business_id, address AS full_address, packed AS categories, avg_rating, line FROM details_report
