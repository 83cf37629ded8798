SELECT 'business' AS source, coalesce(business_id, '') AS business_id, coalesce(full_address, '') AS full_address,
       categories, NULL AS review_id, NULL AS user_id, NULL AS stars
FROM businesses b
WHERE categories <> '' AND NOT regexp_matches(categories, '::|[\r\n]')
  AND NOT regexp_matches(concat(b.business_id, ': ', b.full_address, ':'), '::|[\r\n]')
UNION ALL
SELECT 'review', coalesce(business_id, ''), NULL, NULL, coalesce(review_id, ''), coalesce(user_id, ''), stars
FROM reviews
WHERE isfinite(stars) AND NOT regexp_matches(concat(review_id, ': ', user_id, ': ', business_id, ':'), '::|[\r\n]')
