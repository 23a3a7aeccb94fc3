-- uses: watchlist_rules
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY watchlist_id) AS size FROM watchlist_rules)
SELECT a.watchlist_id AS watchlist_a, b.watchlist_id AS watchlist_b, count(*) AS shared_rules,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (origin_iso3, hs_code)
WHERE a.watchlist_id < b.watchlist_id
GROUP BY a.watchlist_id, b.watchlist_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
