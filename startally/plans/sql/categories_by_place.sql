SELECT place, category, count(DISTINCT business_id) AS n_businesses
FROM businesses JOIN list_items USING (categories) JOIN places ON contains(full_address, place)
WHERE business_id IS NOT NULL GROUP BY place, category
