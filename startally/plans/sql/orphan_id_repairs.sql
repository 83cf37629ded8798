WITH ids AS (
    SELECT business_id, lower(regexp_replace(business_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS bare,
           bool_or(listed) AS listed, count(*) AS n_rows
    FROM (SELECT business_id, true AS listed FROM businesses UNION ALL SELECT business_id, false FROM reviews)
    GROUP BY business_id
)
SELECT orphan.business_id, min(known.business_id) AS listed_id, orphan.n_rows AS review_rows
FROM ids orphan JOIN ids known USING (bare)
WHERE known.listed AND NOT orphan.listed AND bare <> ''
GROUP BY ALL HAVING count(*) = 1
