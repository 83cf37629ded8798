SELECT concat_ws(chr(9), business_id, full_address, categories, printed) AS line
FROM top_details JOIN printed_means USING (avg_rating)
