WITH homes AS (
    SELECT user_id, place FROM links JOIN business_places USING (business_id) GROUP BY user_id, place
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, place) = 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, business_id)::INTEGER AS rank,
       place, business_id, avg_rating
FROM homes JOIN business_places USING (place) JOIN means USING (business_id)
ANTI JOIN links USING (user_id, business_id)
WHERE n_reviews >= 5 QUALIFY rank <= 3
