SELECT business_id, avg_rating, row_number() OVER (ORDER BY avg_rating DESC, business_id)::INTEGER AS rank,
       count(*) OVER ()::INTEGER AS list_size, line
FROM top_report
