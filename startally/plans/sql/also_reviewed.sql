SELECT a.business_id,
       row_number() OVER (PARTITION BY a.business_id ORDER BY count(*) DESC, b.business_id)::INTEGER AS rank,
       b.business_id AS other_id, count(*) AS n_shared
FROM links a JOIN links b ON a.user_id = b.user_id AND a.business_id <> b.business_id
GROUP BY a.business_id, b.business_id HAVING count(*) >= 2 QUALIFY rank <= 10
