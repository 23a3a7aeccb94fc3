-- uses: annotate_matches
SELECT t, i, j, k, value_usd, weight_metric_tons, exporter_iso3, importer_iso3,
       match_side, matched_country_iso3, good, hs_code
FROM annotate_matches, unnest(range(listings))
