SELECT review_id, user_id, business_id, stars,
       CASE WHEN bool_and(delivered) OVER (PARTITION BY review_id) THEN 'inserted'
            WHEN delivered THEN 'replaced' ELSE 'kept' END AS outcome
FROM (
    SELECT *, false AS delivered FROM reviews WHERE isfinite(stars)
    UNION ALL BY NAME SELECT *, true AS delivered FROM parsed_reviews
)
WHERE review_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY delivered DESC, file_id DESC, stars DESC, business_id DESC NULLS LAST, user_id DESC NULLS LAST
) = 1
