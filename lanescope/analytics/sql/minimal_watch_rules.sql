-- uses: watchlist_rules
SELECT watchlist_id, origin_iso3, r.hs_code,
       count(*) FILTER (starts_with(other.hs_code, r.hs_code)) - 1 AS covered_rules
FROM watchlist_rules r JOIN watchlist_rules other USING (watchlist_id, origin_iso3)
GROUP BY ALL
HAVING count(*) FILTER (starts_with(r.hs_code, other.hs_code)) = 1
