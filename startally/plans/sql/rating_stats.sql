SELECT business_id,
       sum(stars) FILTER (isfinite(stars)) AS total,
       count(*) FILTER (isfinite(stars)) AS n,
       avg(stars) FILTER (isfinite(stars)) AS avg_rating
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
