WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY place) AS n
    FROM (SELECT DISTINCT user_id, place FROM links JOIN business_places USING (business_id))
)
SELECT a.place AS place_a, b.place AS place_b, count(*) AS n_both, a.n - count(*) AS n_only_a,
       b.n - count(*) AS n_only_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.place < b.place
GROUP BY a.place, b.place, a.n, b.n
