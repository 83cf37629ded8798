SELECT place, regexp_replace(coalesce(user_id, ''), '[\t\r\n]', ' ', 'g') AS user_id, stars
FROM counted_reviews JOIN business_places USING (business_id)
