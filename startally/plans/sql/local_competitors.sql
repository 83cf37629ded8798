WITH entries AS (
    SELECT DISTINCT business_id, category, regexp_extract(full_address, ' ([0-9]{5})(-[0-9]{4})? *$', 1) AS postal_code,
           avg_rating
    FROM listings JOIN list_items USING (categories) JOIN means USING (business_id) WHERE postal_code <> ''
)
SELECT own.*, count(rival.business_id) AS n_rivals, count(*) FILTER (rival.avg_rating > own.avg_rating) AS n_better,
       avg(rival.avg_rating) AS rival_rating
FROM entries own LEFT JOIN entries rival
    ON own.postal_code = rival.postal_code AND own.category = rival.category AND own.business_id <> rival.business_id
GROUP BY ALL
