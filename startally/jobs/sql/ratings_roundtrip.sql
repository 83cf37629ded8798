SELECT business_id, printed::DOUBLE AS avg_rating, business_id || '::' || printed AS line
FROM parsed_means JOIN printed_means USING (avg_rating)
