-- uses: lanes, watchlist_rules
SELECT exporter_iso3, importer_iso3, k, value_usd, at_risk AS on_risk_list,
       count(DISTINCT watchlist_id) AS watchlist_count,
       arg_max(hs_code, length(hs_code)) AS longest_watch_code
FROM lanes LEFT JOIN watchlist_rules ON origin_iso3 = exporter_iso3 AND starts_with(k, hs_code)
GROUP BY ALL
HAVING at_risk OR watchlist_count > 0
