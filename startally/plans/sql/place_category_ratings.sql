SELECT level, place, category, count(DISTINCT business_id) AS n_businesses, count(*) AS n_reviews,
       avg(stars) AS avg_rating
FROM counted_reviews JOIN (
    SELECT business_id, 'place_category' AS level, place, category
    FROM business_places JOIN business_categories USING (business_id)
    UNION ALL SELECT business_id, 'place', place, '' FROM business_places
    UNION ALL SELECT business_id, 'category', '', category FROM business_categories
    UNION ALL SELECT business_id, 'all', '', '' FROM means
) USING (business_id)
GROUP BY level, place, category
