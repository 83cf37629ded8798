SELECT source, file_id, line,
       CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
            WHEN complete THEN 'bad_rating' ELSE 'missing_field' END AS reason,
       count(*) AS n
FROM (
    SELECT 'business' AS source, file_id, line, complete FROM business_fields WHERE NOT complete
    UNION ALL SELECT 'review', file_id, line, complete FROM review_fields WHERE isfinite(stars) IS NOT TRUE
)
GROUP BY ALL
