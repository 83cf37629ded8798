SELECT business_id, avg_rating, row_number() OVER (ORDER BY avg_rating DESC, business_id) AS rank,
       (rank() OVER (ORDER BY avg_rating) - 1) / count(*) OVER () AS share_below
FROM means
