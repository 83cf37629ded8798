SELECT business_id, count(*) AS n_reviews,
       count(*) FILTER (star = 1) AS n_1, count(*) FILTER (star = 2) AS n_2, count(*) FILTER (star = 3) AS n_3,
       count(*) FILTER (star = 4) AS n_4, count(*) FILTER (star = 5) AS n_5,
       count(*) FILTER (star IS NULL) AS n_outside,
       median(stars) AS median_stars, stddev_pop(stars) AS stddev_stars
FROM (SELECT *, CASE WHEN stars BETWEEN 1 AND 5 THEN floor(stars + 0.5) END AS star FROM counted_reviews)
GROUP BY business_id
