SELECT *, first(category) OVER (PARTITION BY folded ORDER BY n_businesses DESC, category) AS preferred
FROM (
    SELECT category, count(*) AS n_businesses,
           trim(regexp_replace(lower(category), '[\x00-\x20\x{00A0}]+', ' ', 'g'), ' ') AS folded
    FROM business_categories GROUP BY category
)
