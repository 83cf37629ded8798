SELECT business_id, count(*) AS n, sum(stars) AS total, avg(stars) AS avg_rating
FROM (SELECT business_id, stars FROM counted_reviews UNION ALL SELECT business_id, stars FROM parsed_reviews)
GROUP BY business_id
