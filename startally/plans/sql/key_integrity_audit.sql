WITH listed AS (
    SELECT business_id, count(*) AS n, count(DISTINCT [full_address, categories]) AS n_distinct FROM businesses
    GROUP BY business_id
), reviewed AS (
    SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id
)
SELECT business_id,
       coalesce(listed.n, 0) AS business_rows, coalesce(n_distinct, 0) AS n_listings,
       coalesce(reviewed.n, 0) AS review_rows,
       business_rows = 0 AS orphaned, review_rows = 0 AS unreviewed,
       business_rows > n_listings AS repeated, n_listings > 1 AS conflicting
FROM listed FULL JOIN reviewed USING (business_id)
WHERE business_id IS NOT NULL AND (orphaned OR unreviewed OR repeated OR conflicting)
