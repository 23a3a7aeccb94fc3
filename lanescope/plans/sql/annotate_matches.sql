-- uses: prefix_join
SELECT * EXCLUDE origin_iso3, 'exporter' AS match_side, origin_iso3 AS matched_country_iso3 FROM prefix_join
