SELECT business_id, row_number() OVER (ORDER BY avg(stars) DESC, business_id)::INTEGER AS rank,
       avg(stars) AS avg_rating, count(*) AS n_reviews
FROM current_reviews GROUP BY business_id QUALIFY rank <= 10
