WITH votes AS (
    SELECT business_id, avg(stars) AS vote FROM attributed_reviews GROUP BY business_id, user_id
), scores AS (
    SELECT business_id, (sum(vote) + 20 * (SELECT avg(vote) FROM votes)) / (count(*) + 20) AS score,
           count(*) AS n_voters
    FROM votes GROUP BY business_id
)
SELECT business_id, row_number() OVER (ORDER BY round(score, 9) DESC, business_id)::INTEGER AS rank,
       score, n_voters, coalesce(full_address, '') AS full_address
FROM scores LEFT JOIN listings USING (business_id) QUALIFY rank <= 10
