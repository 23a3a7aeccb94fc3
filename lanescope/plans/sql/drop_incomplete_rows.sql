SELECT * FROM watch_rules WHERE origin_iso3 IS NOT NULL AND hs_code IS NOT NULL
