-- Each watchlist's distinct pairs of origin and code key.
SELECT DISTINCT watchlist_id, origin_iso3, left(regexp_replace(hs_code, '[^0-9]', '', 'g'), 6) AS hs_code
FROM watch_rules
WHERE origin_iso3 IS NOT NULL AND regexp_matches(hs_code, '[0-9]')
